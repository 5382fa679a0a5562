"""Logistic regression that predicts, at purchase time, the probability of late delivery."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from latelane.estimators import purchase_features as features
from latelane.functions.columns import named_columns
from latelane.functions.measures import ratio, total
from latelane.session import materialize
from latelane.sources.releases import Release, create_draft


def score(model: Release, purchases: DataFrame) -> DataFrame:
    """Return each order's predicted `risk` from a published model, with its label where known."""
    risk = f"round(1 / (1 + exp(-{features.linear_predictor_sql(model.notes['coefficients'])})), 6)"
    return features.with_features(purchases, model).selectExpr(
        "order_id", "is_late", f"{risk} AS risk"
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration over eligible orders, using a 10,000-bin histogram of risk scores."""
    bins = predictions.filter("is_late IS NOT NULL").groupBy(
        *named_columns(step="int(risk * 10000)")
    )
    histogram = bins.agg(
        *named_columns(
            late="sum(is_late)", on_time="sum(1 - is_late)", risk="sum(risk)"
        )
    )
    ranked = histogram.selectExpr(
        "*", "sum(on_time) OVER (ORDER BY step) - on_time / 2 AS outranked"
    )
    return ranked.agg(
        *named_columns(
            eligible_orders=total("late + on_time"),
            roc_auc=ratio("sum(late * outranked)", "double(sum(late)) * sum(on_time)"),
            mean_risk=ratio("sum(risk)", "sum(late + on_time)"),
            late_share=ratio("sum(late)", "sum(late + on_time)"),
        )
    )


def train(purchases: DataFrame, cutoff: date, output: str) -> Release:
    """Train on orders delivered before `cutoff` and score orders purchased on or after it.

    The returned release can be passed to `score` as the model, and includes the `predictions` and `quality` tables.
    """
    draft = create_draft(purchases.sparkSession, output)
    purchases = materialize(purchases)
    training = features.fit_features(draft, purchases, cutoff)
    features.fit_coefficients(
        draft,
        training,
        LogisticRegression(labelCol="is_late", regParam=1e-4, maxIter=50),
    )
    predictions = draft.replace(
        "predictions", score(draft, features.filter_purchased_since(purchases, cutoff))
    )
    draft.replace("quality", quality(predictions))
    return draft.publish()
