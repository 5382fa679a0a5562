"""Build order status history (SCD Type 2 validity periods) from order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from latelane.functions.columns import named_columns
from latelane.operators.ranking import with_range_buckets
from latelane.session import staged
from latelane.sources.schemas import MESSAGE_VERSION_COLUMNS

# An order with more messages than this is treated as a hot key and split across tasks.
HOT_ORDER_MESSAGE_THRESHOLD = 100_000


def _group_status_runs(bucketed_df: DataFrame) -> DataFrame:
    """Group consecutive messages with the same status into runs, numbered from 1 within each order and bucket."""
    version_window = (
        f"PARTITION BY order_id, slice ORDER BY {', '.join(MESSAGE_VERSION_COLUMNS)}"
    )
    flagged_df = bucketed_df.selectExpr(
        "*",
        f"lag(struct(order_status)) OVER ({version_window}) IS DISTINCT FROM struct(order_status) AS starts_run",
    )
    return (
        flagged_df.selectExpr(
            "*",
            f"sum(int(starts_run)) OVER ({version_window} ROWS UNBOUNDED PRECEDING) AS run",
        )
        .groupBy("order_id", "slice", "run", "order_status")
        .agg(*named_columns(started="min(changed_at)", messages="count(*)"))
        .selectExpr(
            "*",
            "lead(started) OVER (PARTITION BY order_id, slice ORDER BY run) AS next_run",
        )
    )


def _compute_boundary_offsets(runs: DataFrame) -> DataFrame:
    """For orders that span buckets, compute each segment's run number offset (`shift`) and the next segment's start time.

    A bucket boundary splits at most one order, so there are at most two rows per bucket.
    """
    segments = runs.groupBy("order_id", "slice").agg(
        *named_columns(
            runs="max(run)",
            started="min(started)",
            first_status="min_by(struct(order_status), run)",
            last_status="max_by(struct(order_status), run)",
        )
    )
    order_window = "PARTITION BY order_id ORDER BY slice"
    return (
        segments.selectExpr(
            "*",
            f"int(lag(last_status) OVER ({order_window}) <=> first_status) AS continued",
        )
        .selectExpr(
            "order_id",
            "slice",
            f"sum(runs - continued) OVER ({order_window}) - runs AS shift",
            f"lead(started) OVER ({order_window}) AS next_piece",
        )
        .filter("shift > 0 OR next_piece IS NOT NULL")
    )


def _build_unskewed_periods(messages: DataFrame) -> DataFrame:
    """Build periods with a single shuffle. Each order is in one bucket, so its runs map directly to periods."""
    runs = _group_status_runs(
        messages.repartition("order_id").distinct().selectExpr("*", "0 AS slice")
    )
    return runs.selectExpr(
        "order_id",
        "int(run) AS version",
        "order_status",
        "started AS valid_from",
        "next_run AS valid_to",
        "messages",
    )


def _build_skewed_periods(messages: DataFrame) -> DataFrame:
    """Build periods by range-partitioning messages into even buckets and merging runs that span a boundary."""
    runs = _group_status_runs(
        with_range_buckets(messages.distinct(), ["order_id", *MESSAGE_VERSION_COLUMNS])
    )
    return (
        runs.join(
            broadcast(_compute_boundary_offsets(runs)), ["order_id", "slice"], "left"
        )
        .groupBy(
            "order_id",
            *named_columns(version="int(run + coalesce(shift, 0))"),
            "order_status",
        )
        .agg(
            *named_columns(
                valid_from="min(started)",
                valid_to="max_by(coalesce(next_run, next_piece), slice)",
                messages="sum(messages)",
            )
        )
    )


def status_periods(
    order_feed: DataFrame, hot_order_threshold: int = HOT_ORDER_MESSAGE_THRESHOLD
) -> DataFrame:
    """Deduplicate each order's messages and return one row per consecutive run of the same status, in version order.

    Each period ends when the next begins; the latest period has a null `valid_to`.
    """
    messages = order_feed.filter("order_id IS NOT NULL").select(
        "order_id", *MESSAGE_VERSION_COLUMNS, "order_status"
    )
    hot_orders = staged(
        messages.groupBy("order_id").count().filter(f"count > {hot_order_threshold:d}")
    )
    if hot_orders.isEmpty():
        return _build_unskewed_periods(messages)
    unskewed_periods = _build_unskewed_periods(
        messages.join(hot_orders, "order_id", "left_anti")
    )
    return unskewed_periods.union(
        _build_skewed_periods(messages.join(hot_orders, "order_id", "left_semi"))
    )
