"""Drill-down reports on the seller queue that attribute delays to the seller, route, season or carrier.

The reports take single-seller orders (`facts.with_sole_seller`, or the seller fact) and the sellers table.
Orders are aggregated before the join to sellers, so a high-volume seller does not cause skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE, days_between, percent, ratio
from latelane.operators.facts import (
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    join_known_sellers,
)
from latelane.operators.frames import null_safe_join
from latelane.operators.ranking import with_running_totals
from latelane.operators.reports import seller_delivery_metrics
from latelane.session import run_in_parallel

SMALL_SAMPLE_THRESHOLD = 30
QUEUE_SORT_ORDER = ("-late_orders", "seller_id")


def aggregate_seller_deliveries(
    seller_orders: DataFrame, sellers: DataFrame, **group_keys: str
) -> DataFrame:
    """Aggregate eligible orders, late orders and total delivery days by known seller and the `group_keys` expressions."""
    measures = named_columns(
        eligible="count(*)", late="sum(is_late)", days_sum="sum(delivery_days)"
    )
    delivery_totals = (
        seller_orders.filter(ELIGIBLE)
        .groupBy("sole_seller_id", *named_columns(**group_keys))
        .agg(*measures)
    )
    return join_known_sellers(delivery_totals, sellers).withColumnRenamed(
        "sole_seller_id", "seller_id"
    )


def lane_priority(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Rank shipping lanes (seller state to customer state) by late order count."""
    measures = named_columns(
        eligible_orders="sum(eligible)",
        late_orders="sum(late)",
        late_pct=percent("sum(late)", "sum(eligible)"),
        avg_delivery_days=ratio("sum(days_sum)", "sum(eligible)"),
    )
    delivery_totals = aggregate_seller_deliveries(
        seller_orders, sellers, customer_state="customer_state"
    )
    lanes = delivery_totals.groupBy("seller_state", "customer_state").agg(*measures)
    return lanes.filter(f"eligible_orders >= {minimum:d}").orderBy(
        "late_orders", ascending=False
    )


def handoff_breakdown(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Each seller's delivery time split into dispatch and transit, and its missed handoff deadlines.

    Counts eligible orders whose handoff lies between purchase and delivery. Needs `handoff_deadline`.
    """
    missed_deadline = f"{SHIPPED_AT} > handoff_deadline"
    measures = {
        "orders": "count(*)",
        "mean_dispatch_days": f"avg({days_between(PURCHASED_AT, SHIPPED_AT)})",
        "mean_transit_days": f"avg({days_between(SHIPPED_AT, DELIVERED_AT)})",
        "missed_deadline": f"count_if({missed_deadline})",
        "late_orders": "sum(is_late)",
        "late_after_missed": f"count_if(is_late = 1 AND {missed_deadline})",
    }
    valid_handoffs = seller_orders.filter(
        f"{ELIGIBLE} AND {SHIPPED_AT} BETWEEN {PURCHASED_AT} AND {DELIVERED_AT}"
    )
    seller_metrics = (
        valid_handoffs.groupBy("sole_seller_id")
        .agg(*named_columns(**measures))
        .filter(f"orders >= {minimum:d}")
    )
    return join_known_sellers(seller_metrics, sellers).selectExpr(
        "sole_seller_id AS seller_id", *measures
    )


def mix_adjusted_late_ratio(
    seller_orders: DataFrame, sellers: DataFrame, minimum: int = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Compute each seller's ratio of observed to expected late orders, adjusted for destination and purchase month.

    A ratio above 1 means that the seller performs worse than others shipping to the same states in the same months.
    """
    segment_keys = ["customer_state", "purchase_month"]
    delivery_totals = aggregate_seller_deliveries(
        seller_orders, sellers, **{name: name for name in segment_keys}
    )
    baseline_rates = delivery_totals.groupBy(*segment_keys).agg(
        *named_columns(rate=ratio("sum(late)", "sum(eligible)"))
    )
    measures = named_columns(
        eligible_orders="sum(eligible)",
        late_orders="sum(late)",
        expected_late="sum(eligible * rate)",
        late_ratio=ratio("sum(late)", "sum(eligible * rate)"),
    )
    return (
        null_safe_join(delivery_totals, baseline_rates, segment_keys)
        .groupBy("seller_id")
        .agg(*measures)
        .filter(f"eligible_orders >= {minimum:d}")
    )


def rolling_late_rate(
    seller_orders: DataFrame, sellers: DataFrame, days: int = 90
) -> DataFrame:
    """Compute each seller's late rate over a trailing window of `days` ending on each of its delivery dates.

    The window runs over one row per seller and day, regardless of order volume.
    """
    daily_totals = aggregate_seller_deliveries(
        seller_orders, sellers, delivery_date=f"date({DELIVERED_AT})"
    )
    trailing_window = f"PARTITION BY seller_id ORDER BY unix_date(delivery_date) RANGE {days - 1:d} PRECEDING"
    eligible_column = f"eligible_{days}d"
    late_column = f"late_{days}d"
    return daily_totals.selectExpr(
        "seller_id",
        "delivery_date",
        f"sum(eligible) OVER ({trailing_window}) AS {eligible_column}",
        f"sum(late) OVER ({trailing_window}) AS {late_column}",
    ).selectExpr("*", f"{percent(late_column, eligible_column)} AS late_pct_{days}d")


def late_concentration(seller_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers that have late orders by descending late count, with their cumulative share of all late orders."""
    late_counts = seller_delivery_metrics(
        seller_orders.filter("is_late = 1"), sellers
    ).select("seller_id", "late_orders")
    return with_running_totals(
        late_counts, QUEUE_SORT_ORDER, position="1", cumulative_late="late_orders"
    ).selectExpr(
        "seller_id",
        "late_orders",
        "position",
        "cumulative_late",
        f"{percent('cumulative_late', 'cumulative_late_total')} AS cumulative_pct",
    )


def compare_seller_queues(old_queue: DataFrame, new_queue: DataFrame) -> DataFrame:
    """Return each seller's rank change between two investigation queues with `seller_id` and `late_orders` columns."""

    def rank_queue(prefix: str, queue: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            queue.select("seller_id", "late_orders"), QUEUE_SORT_ORDER, position="1"
        )
        return ranked_df.selectExpr(
            "seller_id",
            f"position AS {prefix}_position",
            f"late_orders AS {prefix}_late_orders",
        )

    old_ranks, new_ranks = run_in_parallel(
        old_queue.sparkSession,
        [partial(rank_queue, "old", old_queue), partial(rank_queue, "new", new_queue)],
    )
    movement_expr = """CASE
        WHEN old_position IS NULL THEN 'entered'
        WHEN new_position IS NULL THEN 'left'
        WHEN new_position < old_position THEN 'up'
        WHEN new_position > old_position THEN 'down'
        ELSE 'same'
    END"""
    return old_ranks.join(new_ranks, "seller_id", "full").selectExpr(
        "*", f"{movement_expr} AS movement"
    )
