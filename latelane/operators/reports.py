"""Marketplace-wide reports built from the fact tables.

Each metric has its own population: order counts and cancellations cover all orders, sales cover
delivered orders, and punctuality and reviews cover eligible orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import (
    DELIVERED,
    DELIVERY_GROUP,
    ELIGIBLE,
    cents_to_brl,
    exact_sum,
    if_delivered,
    percent,
    ratio,
    total,
)
from latelane.operators.facts import PURCHASED_AT, SINGLE_SELLER, join_known_sellers
from latelane.operators.frames import null_safe_join, combine_single_rows
from latelane.operators.ranking import sort_descending

# Minimum eligible orders for a group to be ranked. This is a screening threshold, not a significance test.
MINIMUM_SAMPLE = 100
QUEUE_LENGTH = 15

_LATE_PCT = percent("sum(is_late)", "sum(eligible_delivery)")
_DELIVERED_SALES = if_delivered("item_sales_cents")


def aggregate_punctuality(
    orders: DataFrame, *group_keys: str, minimum: int = 1, **measures: str
) -> DataFrame:
    """Aggregate eligible orders, late orders, late rate and `measures` per group with at least `minimum` eligible orders."""
    base_measures = named_columns(
        eligible_orders="sum(eligible_delivery)",
        late_orders="sum(is_late)",
        late_pct=_LATE_PCT,
    )
    return (
        orders.groupBy(*group_keys)
        .agg(*base_measures, *named_columns(**measures))
        .filter(f"eligible_orders >= {minimum:d}")
    )


def headline_kpis(orders: DataFrame, **measures: str) -> DataFrame:
    """Return a single row of marketplace-wide KPIs, with any additional `measures` as trailing columns.

    Sales exclude freight, and the average order value includes only orders that have priced items.
    """
    sales_expr = cents_to_brl(exact_sum(_DELIVERED_SALES))
    return orders.agg(
        *named_columns(
            all_orders="count(*)",
            first_purchase=f"date(min({PURCHASED_AT}))",
            last_purchase=f"date(max({PURCHASED_AT}))",
            delivered_orders=f"count_if({DELIVERED})",
            delivered_sales_brl=sales_expr,
            aov_brl=ratio(sales_expr, f"count({_DELIVERED_SALES})"),
            eligible_orders=total("eligible_delivery"),
            late_orders="sum(is_late)",
            late_pct=_LATE_PCT,
            avg_delivery_days="avg(delivery_days)",
            **measures,
        )
    )


def late_rate(orders: DataFrame) -> DataFrame:
    """Return a single row with the counts and late rate of the given orders."""
    return orders.agg(
        *named_columns(
            all_orders="count(*)",
            eligible_orders="sum(eligible_delivery)",
            late_orders="sum(is_late)",
            late_pct=_LATE_PCT,
        )
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per status, sorted by count descending."""
    status_counts = orders.groupBy("order_status").agg(
        *named_columns(orders="count(*)")
    )
    return sort_descending(status_counts, "orders", "order_status")


def cancellation_rate(orders: DataFrame) -> DataFrame:
    """Return canceled orders as a percentage of all orders."""
    return orders.agg(
        *named_columns(
            cancellation_pct=percent("count_if(order_status = 'canceled')", "count(*)")
        )
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Aggregate volume, delivered sales and late rate by purchase month. A month without sales has null, not 0."""
    measures = named_columns(
        all_orders="count(*)",
        sales_brl=cents_to_brl(exact_sum(_DELIVERED_SALES)),
        late_pct=_LATE_PCT,
    )
    return orders.groupBy("purchase_month").agg(*measures).orderBy("purchase_month")


def state_priority(orders: DataFrame, minimum: int = MINIMUM_SAMPLE) -> DataFrame:
    """Rank customer states by late order count to show where the most customers are affected."""
    return sort_descending(
        aggregate_punctuality(orders, "customer_state", minimum=minimum),
        "late_orders",
        "customer_state",
    )


def state_priority_by_rate(
    orders: DataFrame, minimum: int = MINIMUM_SAMPLE
) -> DataFrame:
    """Rank customer states by late rate, alongside their rank by late volume. The windows process one row per state."""
    ranked_states = aggregate_punctuality(
        orders, "customer_state", minimum=minimum
    ).selectExpr(
        "*",
        "row_number() OVER (ORDER BY late_pct DESC, customer_state NULLS LAST) AS rate_position",
        "row_number() OVER (ORDER BY late_orders DESC, customer_state NULLS LAST) AS volume_position",
    )
    return ranked_states.orderBy("rate_position")


def seller_delivery_metrics(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = 1, **measures: str
) -> DataFrame:
    """Return `aggregate_punctuality` metrics over single-seller orders for each known seller, with its location."""
    seller_metrics = aggregate_punctuality(
        seller_orders, "sole_seller_id", minimum=minimum, **measures
    )
    return join_known_sellers(seller_metrics, sellers).selectExpr(
        "sole_seller_id AS seller_id",
        "seller_city",
        "seller_state",
        *seller_metrics.columns[1:],
    )


def seller_priority(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = MINIMUM_SAMPLE
) -> DataFrame:
    """Build the investigation queue: sellers with at least `minimum` eligible orders, ranked by late order count."""
    return sort_descending(
        seller_delivery_metrics(seller_orders, sellers, minimum),
        "late_orders",
        "seller_id",
    )


def seller_top_k(
    seller_orders: DataFrame,
    sellers: DataFrame,
    minimum: int = MINIMUM_SAMPLE,
    k: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the top `k` sellers in the investigation queue."""
    top_sellers = seller_priority(seller_orders, sellers, minimum).limit(k)
    return top_sellers.withColumnRenamed("seller_id", "sole_seller_id")


def seller_rank_in_state(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = MINIMUM_SAMPLE
) -> DataFrame:
    """Compute each seller's dense rank by late order count within its state.

    The window ranks only a state's distinct late counts, at most sqrt(2N) values for N late orders,
    so a state that contains most sellers does not cause skew.
    """
    seller_counts = seller_delivery_metrics(seller_orders, sellers, minimum).selectExpr(
        "seller_id AS sole_seller_id", "seller_state", "late_orders", "eligible_orders"
    )
    join_keys = ["seller_state", "late_orders"]
    ranks = (
        seller_counts.select(*join_keys)
        .distinct()
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY seller_state ORDER BY late_orders DESC) AS state_rank",
        )
    )
    return null_safe_join(seller_counts, ranks, join_keys).orderBy(
        "seller_state", "state_rank", "sole_seller_id"
    )


def category_priority(
    category_orders: DataFrame, minimum: int = MINIMUM_SAMPLE, k: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top `k` categories by late order count, with their delivered sales."""
    sales_expr = cents_to_brl(exact_sum(if_delivered("category_sales_cents")))
    category_metrics = aggregate_punctuality(
        category_orders, "category", minimum=minimum, sales_brl=sales_expr
    )
    return sort_descending(category_metrics, "late_orders", "category").limit(k)


def reviews_by_delivery(orders: DataFrame) -> DataFrame:
    """Compute mean review scores for on-time and late orders. The difference is an association, not a causal effect."""
    grouped = orders.filter(ELIGIBLE).groupBy(
        *named_columns(delivery_group=DELIVERY_GROUP)
    )
    return grouped.agg(
        *named_columns(
            eligible_orders="count(*)",
            reviewed_orders="count(review_score)",
            mean_review="avg(review_score)",
        )
    )


def executive_summary(
    orders: DataFrame, sellers: DataFrame, minimum: int = MINIMUM_SAMPLE
) -> DataFrame:
    """Return the management memo metrics in one row. Scans the order fact four times, so materialize it first."""
    headline_df = headline_kpis(orders)
    top_state = state_priority(orders, minimum).limit(1)
    top_seller = seller_priority(orders.filter(SINGLE_SELLER), sellers, minimum).limit(
        1
    )
    review_metrics = orders.agg(
        *named_columns(
            on_time_reviewed="count(review_score) FILTER (WHERE is_late = 0)",
            on_time_mean_review="avg(review_score) FILTER (WHERE is_late = 0)",
            late_reviewed="count(review_score) FILTER (WHERE is_late = 1)",
            late_mean_review="avg(review_score) FILTER (WHERE is_late = 1)",
        )
    )
    metric_names = ("eligible", "late", "late_pct")
    summary_df = combine_single_rows(
        headline_df,
        top_state.toDF("top_state", *(f"top_state_{name}" for name in metric_names)),
        top_seller.toDF(
            *(f"top_seller_{name}" for name in ("id", "city", "state", *metric_names))
        ),
        review_metrics,
    )
    return summary_df.selectExpr(
        "*", "delivered_orders - eligible_orders AS excluded_delivered"
    )
