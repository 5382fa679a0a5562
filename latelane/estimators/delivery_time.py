"""An order's delivery time and a promise it will usually meet, predicted at purchase time.

Delays multiply rather than add, so the regression is on log days. The median of its errors gives the
forecast and a high percentile of them the promise.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from latelane.estimators import purchase_features as features
from latelane.functions.columns import named_columns
from latelane.session import materialize
from latelane.sources.releases import Release, create_draft

# Upper bound on the interval between two valid timestamps, in log days.
_LONGEST_LOG_DAYS = 16


def score(model: Release, purchases: DataFrame) -> DataFrame:
    """Return each order's `predicted_days` and `promise_days` from a published model, with its actual duration."""

    def predicted_days_sql(residual_key: str) -> str:
        log_days = f"{features.linear_predictor_sql(model.notes['coefficients'])} + {model.notes[residual_key]!r}D"
        return f"round(expm1(least(greatest({log_days}, 0), {_LONGEST_LOG_DAYS})), 6)"

    durations = named_columns(
        predicted_days=predicted_days_sql("median_error"),
        promise_days=predicted_days_sql("promise_error"),
    )
    return features.with_features(purchases, model).select(
        "order_id", "delivery_days", *durations
    )


def quality(model: Release, predictions: DataFrame) -> DataFrame:
    """Compute model MAE, the MAE of a training-median baseline, and promise coverage over eligible orders."""
    return predictions.agg(
        *named_columns(
            eligible_orders="count(delivery_days)",
            mean_absolute_error="avg(abs(delivery_days - predicted_days))",
            baseline_error=f"avg(abs(delivery_days - expm1({model.notes['median_log_days']!r}D)))",
            promises_kept="avg(int(delivery_days <= promise_days))",
        )
    )


def train(
    purchases: DataFrame, cutoff: date, output: str, coverage: float = 0.9
) -> Release:
    """Train on orders delivered before `cutoff` and score orders purchased on or after it.

    The returned release can be passed to `score` as the model, and includes the `predictions` and `quality` tables.
    """
    if not 0.5 <= coverage < 1:
        raise ValueError(
            "A promise must cover at least half of the orders, and cannot cover all."
        )
    draft = create_draft(purchases.sparkSession, output)
    purchases = materialize(purchases)
    training = features.fit_features(draft, purchases, cutoff)
    features.fit_coefficients(
        draft,
        training,
        LinearRegression(labelCol="log_days", regParam=1e-4, solver="normal"),
    )

    def percentile_sql(value_sql: str, quantile: float) -> str:
        # Rounding leaves a few thousand distinct values, keeping the exact percentile memory-efficient and reproducible.
        return f"coalesce(percentile(rint(1000 * ({value_sql})), {quantile}) / 1000, 0)"

    residual = (
        f"log_days - {features.linear_predictor_sql(draft.notes['coefficients'])}"
    )
    percentiles = named_columns(
        median_error=percentile_sql(residual, 0.5),
        promise_error=percentile_sql(residual, coverage),
        median_log_days=percentile_sql("log_days", 0.5),
    )
    draft.notes.update(training.agg(*percentiles).first().asDict())
    predictions = draft.replace(
        "predictions", score(draft, features.filter_purchased_since(purchases, cutoff))
    )
    draft.replace("quality", quality(draft, predictions))
    return draft.publish()
