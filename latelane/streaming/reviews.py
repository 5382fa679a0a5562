"""Identify customer care cases by incrementally joining late deliveries with poor reviews."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latelane.functions.measures import DELAY_DAYS
from latelane.functions.parsing import parse_score
from latelane.operators.deliveries import POOR_SCORE
from latelane.operators.facts import with_delivery_outcomes
from latelane.operators.frames import null_safe_semi_join, union_all
from latelane.operators.skew import hot_keys, salted_join
from latelane.sources.releases import Draft
from latelane.streaming.runner import day_range_filter, start

MATCH_WINDOW_HOURS = 168


def _max_days_apart(hours: int) -> int:
    """Return an upper bound on the calendar days between two events at most `hours` apart."""
    return max(math.ceil(hours / 24), 1)


def _join_within_window(
    deliveries_df: DataFrame, reviews_df: DataFrame, hours: int
) -> DataFrame:
    """Join each order's deliveries and reviews within `hours`, comparing only the same or adjacent time buckets."""
    bucket_expr = f"unix_date(day) DIV {_max_days_apart(hours)}"
    late_deliveries_df = deliveries_df.filter("feed = 'order_feed'").selectExpr(
        "order_id",
        f"{bucket_expr} AS period",
        "message_id AS order_message_id",
        "changed_at AS reported",
        "days_late",
    )
    poor_reviews_df = reviews_df.filter("feed = 'review_feed'").selectExpr(
        "order_id",
        f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS period",
        "message_id AS review_message_id",
        "changed_at AS reviewed",
        "review_score",
    )
    joined_df = salted_join(
        poor_reviews_df,
        late_deliveries_df,
        "order_id",
        "inner",
        hot_keys(poor_reviews_df, "order_id"),
        ["review_message_id"],
        ["period"],
    )
    matches_df = joined_df.filter(
        f"abs(reviewed - reported) <= INTERVAL {hours:d} HOURS"
    )
    return matches_df.select(
        "order_message_id", "review_message_id", "order_id", "review_score", "days_late"
    )


def _append_matches(hours: int, draft: Draft, batch: DataFrame) -> None:
    existing_df = batch.limit(0)
    if "candidates" in draft:
        in_range_df = draft["candidates"].filter(
            day_range_filter(batch, _max_days_apart(hours))
        )
        existing_df = null_safe_semi_join(
            in_range_df, batch.select("order_id").distinct()
        )
    deduplicated_df = batch.distinct().join(
        existing_df, ["feed", "message_id"], "left_anti"
    )
    new_df = draft.append("candidates", deduplicated_df.sortWithinPartitions("day"))
    # Every new match has a new message on at least one side and comes from exactly one of these joins.
    matches_df = _join_within_window(
        new_df, existing_df.unionByName(new_df), hours
    ).unionByName(_join_within_window(existing_df, new_df, hours))
    draft.append("late_review_matches", matches_df)


def match_late_reviews(
    order_feed: DataFrame,
    review_feed: DataFrame,
    output: str,
    hours: int = MATCH_WINDOW_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each pair of a late delivery and a poor review within `hours` to `late_review_matches` exactly once.

    Only those messages are stored in `candidates`, and each batch reads back just the ones near its date range.
    """
    common_columns = ("message_id", "changed_at", "order_id")
    late_deliveries_df = with_delivery_outcomes(order_feed).filter("is_late = 1")
    reviews_df = review_feed.selectExpr(
        "'review_feed' AS feed",
        *common_columns,
        f"{parse_score('review_score')} AS review_score",
    )
    candidates_df = union_all(
        [
            late_deliveries_df.selectExpr(
                "'order_feed' AS feed", *common_columns, f"{DELAY_DAYS} AS days_late"
            ),
            reviews_df.filter(f"review_score <= {POOR_SCORE}"),
        ]
    )
    dated_candidates_df = candidates_df.filter("order_id IS NOT NULL").selectExpr(
        "*", "date(changed_at) AS day"
    )
    return start(dated_candidates_df, output, partial(_append_matches, hours), every)
