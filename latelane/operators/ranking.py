"""Ranking and row numbering that stay parallel regardless of group size.

A regular window processes each group in one task, and an unpartitioned window moves all rows to a
single task. Here rows are range-partitioned into evenly sized buckets, each bucket is numbered
independently, and per-bucket offsets convert the local results to global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr

from latelane.functions.columns import named_columns
from latelane.session import materialize


def sort_descending(df: DataFrame, sort_column: str, tiebreaker: str) -> DataFrame:
    """Sort by `sort_column` descending, then by `tiebreaker` ascending with nulls last."""
    return df.orderBy(desc(sort_column), asc_nulls_last(tiebreaker))


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `slice`, the ID of an evenly sized range bucket, which is non-decreasing in `order_by` order.

    Range boundaries are sampled, so the result is materialized to give every consumer the same buckets.
    """
    partitioned_df = df.repartitionByRange(*map(expr, order_by))
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS slice"))


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **expressions: str
) -> DataFrame:
    """Add a running sum, `<name>`, and a grand total, `<name>_total`, for each named integer expression.

    `order_by` lists ascending sort expressions and must produce no ties. The running sum of `1` is the row number.
    """
    bucketed_df = with_range_buckets(df, order_by)
    bucket_totals = bucketed_df.groupBy("slice").agg(
        *named_columns(**{name: f"sum({sql})" for name, sql in expressions.items()})
    )
    bucket_offsets = bucket_totals.selectExpr(
        "slice",
        *(
            f"sum({name}) OVER (ORDER BY slice) - {name} AS {name}_before"
            for name in expressions
        ),
        *(f"sum({name}) OVER () AS {name}_total" for name in expressions),
    )
    running_window = (
        f"PARTITION BY slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    # Safe to broadcast: `bucket_offsets` has one row per shuffle partition, regardless of data size.
    return bucketed_df.join(broadcast(bucket_offsets), "slice").selectExpr(
        *df.columns,
        *(
            f"{name}_before + sum({sql}) OVER ({running_window}) AS {name}"
            for name, sql in expressions.items()
        ),
        *(f"{name}_total" for name in expressions),
    )
