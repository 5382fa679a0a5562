"""Numeric order features available at purchase time, for use in linear models.

Routes and sellers are target encoded as the mean residual of their past delivery times, on a log
scale. The encodings are joined from lookup tables rather than one-hot encoded, so the model stays small
regardless of seller cardinality. Unseen routes and sellers are encoded as 0, the baseline.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE, days_between
from latelane.operators import facts
from latelane.operators.facts import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from latelane.operators.skew import hot_keys, salted_join, auto_salted_join
from latelane.session import materialize
from latelane.sources.releases import Draft, Release
from latelane.sources.schemas import Tables

# Nullable purchase-time features. Missing values are imputed with the training mean.
ORDER_FEATURES = (
    "log_promised_days",
    "log_weight",
    "log_items",
    "several_sellers",
    "within_state",
)
FEATURES = (*ORDER_FEATURES, "route_record", "seller_record")
# Prior weight, in deliveries, that shrinks target encodings with few observations towards the baseline.
PRIOR_DELIVERIES = 5


def build_purchase_features(sources: Tables) -> DataFrame:
    """Return one row per order with a valid purchase time, with features and labels for training and evaluation."""
    grams = r"if(product_weight_g RLIKE r'\A\d{1,9}(\.\d+)?\z', nullif(double(product_weight_g), 0), NULL)"
    weights = sources["products"].selectExpr("product_id", f"{grams} AS grams")
    basket_aggs = named_columns(
        seller_id="min(seller_id)",
        several_sellers="double(min(seller_id) <> max(seller_id))",
        log_items="ln(count(*))",
        log_weight="ln(max(grams))",
    )
    items = facts.join_parent(
        sources["order_items"], weights, "left", sources, "order_items"
    )
    valid_orders = facts.orders_with(sources, facts.with_customer).filter(
        f"{PURCHASED_AT} IS NOT NULL"
    )
    with_baskets = valid_orders.join(
        items.groupBy("order_id").agg(*basket_aggs), "order_id", "left"
    )
    orders = facts.join_seller(
        with_baskets,
        sources["sellers"].select("seller_id", "seller_state"),
        "left",
        sources,
    )
    promised_days = (
        days_between(
            PURCHASED_AT, f"cast(date({ESTIMATED_DELIVERY_AT}) AS timestamp_ntz)"
        )
        + " + 1"
    )
    return orders.select(
        "order_id",
        "is_late",
        "delivery_days",
        "log_weight",
        "log_items",
        "several_sellers",
        *named_columns(
            bought_on=f"date({PURCHASED_AT})",
            arrived_on=f"if({ELIGIBLE}, date({DELIVERED_AT}), NULL)",
            log_days="ln(1 + delivery_days)",
            log_promised_days=f"if({promised_days} > 0, ln(1 + {promised_days}), NULL)",
            within_state="double(seller_state = customer_state)",
            route="concat_ws(' ', customer_state, if(seller_state = customer_state, 'local', 'inbound'))",
            seller="seller_id",
        ),
    )


def filter_purchased_since(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the scoring set: orders purchased on or after `cutoff`, which cannot have been delivered before it."""
    return orders.filter(f"bought_on >= DATE '{cutoff.isoformat()}'")


def _aggregate_target_stats(training: DataFrame, key: str, baseline: str) -> DataFrame:
    agg_exprs = {
        f"{key}_excess": f"sum(log_days - ({baseline}))",
        f"{key}_deliveries": "count(*)",
    }
    return (
        training.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(**agg_exprs))
    )


def _target_encoding_sql(key: str, row_residual: str | None = None) -> str:
    """Return SQL for a route's or seller's smoothed mean residual. Pass `row_residual` for leave-one-out encoding."""
    residual_sum = f"{key}_excess"
    smoothed_count = f"{key}_deliveries + {PRIOR_DELIVERIES}"
    if row_residual:
        residual_sum = f"{residual_sum} - ({row_residual})"
        smoothed_count = f"{smoothed_count} - 1"
    return f"coalesce(({residual_sum}) / ({smoothed_count}), 0)"


def with_features(
    orders: DataFrame, model: Release, training: bool = False
) -> DataFrame:
    """Populate all `FEATURES` with non-null values, using the model's imputation means and target encodings."""
    means = model.notes["means"]
    joined = orders
    for key in ("route", "seller"):
        joined = salted_join(
            joined,
            model[f"{key}_records"],
            key,
            "left",
            hot_keys(orders, key),
            ["order_id"],
        )
    residual = f"log_days - {means['log_days']!r}D"
    features = {
        **{name: f"coalesce({name}, {means[name]!r}D)" for name in ORDER_FEATURES},
        "route_record": _target_encoding_sql("route", residual if training else None),
        "seller_record": _target_encoding_sql(
            "seller",
            f"{residual} - {_target_encoding_sql('route')}" if training else None,
        ),
    }
    return joined.withColumns({name: expr(sql) for name, sql in features.items()})


def fit_features(draft: Draft, orders: DataFrame, cutoff: date) -> DataFrame:
    """Store the means and target statistics of orders delivered before `cutoff`, and return those orders' features."""
    training = orders.filter(f"arrived_on < DATE '{cutoff.isoformat()}'")
    mean_exprs = {
        name: f"round(coalesce(avg({name}), 0), 6)"
        for name in ("log_days", *ORDER_FEATURES)
    }
    count, *means = training.agg(
        *named_columns(orders="count(*)", **mean_exprs)
    ).first()
    draft.notes.update(
        cutoff=cutoff.isoformat(),
        training_orders=count,
        means=dict(zip(mean_exprs, means)),
    )

    baseline = f"{draft.notes['means']['log_days']!r}D"
    route_stats = draft.replace(
        "route_records", _aggregate_target_stats(training, "route", baseline)
    )
    with_route_stats = auto_salted_join(
        training, route_stats, "route", spread_by=["order_id"]
    )
    draft.replace(
        "seller_records",
        _aggregate_target_stats(
            with_route_stats, "seller", f"{baseline} + {_target_encoding_sql('route')}"
        ),
    )
    return materialize(
        with_features(training, draft, training=True).select(
            "is_late", "log_days", *FEATURES
        )
    )


def fit_coefficients(
    draft: Draft, training: DataFrame, estimator: LinearRegression | LogisticRegression
) -> None:
    """Fit a linear model and store its coefficients in `draft`; all are 0 if the training set is empty.

    Coefficients are rounded so that they do not depend on the cluster's floating-point summation order.
    """
    coefficients = [0.0] * (len(FEATURES) + 1)
    if draft.notes["training_orders"]:
        model = estimator.fit(
            training.withColumn("features", array_to_vector(array(*FEATURES)))
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    # Clip the values, since the intercept is infinite if the training set has only one class.
    clipped = (round(min(max(value, -1e6), 1e6), 6) for value in coefficients)
    draft.notes["coefficients"] = dict(zip(("intercept", *FEATURES), clipped))


def linear_predictor_sql(coefficients: Mapping[str, float]) -> str:
    """Return SQL for the linear predictor, so that scoring runs as plain arithmetic in the JVM."""
    terms = (f"{coefficients[name]!r}D * {name}" for name in FEATURES)
    return f"({coefficients['intercept']!r}D + {' + '.join(terms)})"
