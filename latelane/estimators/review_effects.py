"""Bootstrap confidence interval for the review score gap, and a regression controlling for state and month."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE, ratio, total

REVIEWED = f"{ELIGIBLE} AND review_score IS NOT NULL"
# Relative tolerance: variation below this fraction of a regressor's magnitude is floating-point noise.
_EPSILON = 1e-10


def bootstrap_review_gap(
    orders: DataFrame, num_replicates: int = 2000, seed: int = 1
) -> DataFrame:
    """Estimate the difference in mean review score (late minus on-time) with a 95% bootstrap confidence interval.

    A Poisson bootstrap gives each order a Poisson(1) weight, so n orders with the same score have a
    combined Poisson(n) weight. Resampling therefore runs on the score histogram, and its cost is
    independent of the number of orders. Replicate 0 is the original sample.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            draws = np.random.default_rng(row["seed"] % 2**64).poisson(
                row["orders"], num_replicates
            )
            yield pa.record_batch(
                {
                    "replicate": np.arange(num_replicates + 1),
                    "late": np.full(num_replicates + 1, row["is_late"] == 1),
                    "score": np.full(num_replicates + 1, row["review_score"]),
                    "drawn": np.append(row["orders"], draws),
                }
            )

    def mean_score(condition: str) -> str:
        # Decimal sums are independent of row order, which keeps the interval deterministic across runs.
        weighted_sum = (
            f"sum(cast(score AS decimal(16, 15)) * drawn) FILTER (WHERE {condition})"
        )
        return ratio(weighted_sum, f"sum(drawn) FILTER (WHERE {condition})")

    histogram = (
        orders.filter(REVIEWED)
        .groupBy("is_late", "review_score")
        .agg(*named_columns(orders="count(*)"))
    )
    resampled = histogram.selectExpr(
        "*", f"xxhash64({seed:d}, is_late, review_score) AS seed"
    ).mapInArrow(resample, "replicate bigint, late boolean, score double, drawn bigint")
    gaps = resampled.groupBy("replicate").agg(
        *named_columns(
            late_drawn="sum(drawn) FILTER (WHERE late)",
            on_time_drawn="sum(drawn) FILTER (WHERE NOT late)",
            gap=f"{mean_score('late')} - {mean_score('NOT late')}",
        )
    )
    observed_gap = "max(if(replicate = 0, gap, NULL))"
    return gaps.agg(
        *named_columns(
            late_reviewed=total("if(replicate = 0, late_drawn, 0)"),
            on_time_reviewed=total("if(replicate = 0, on_time_drawn, 0)"),
            gap=observed_gap,
            gap_low=f"least({observed_gap}, percentile(gap, 0.025))",
            gap_high=f"greatest({observed_gap}, percentile(gap, 0.975))",
        )
    )


def fit_review_score_regression(orders: DataFrame) -> DataFrame:
    """Fit an OLS regression of review score on lateness and delivery days, with state-month fixed effects.

    Demeaning within each state-month group absorbs its intercept, so one aggregation of co-moments and a
    2x2 linear system give the exact fit. Coefficients are null if they are not identifiable.
    """
    column_pairs = {
        "late_late": "is_late, is_late",
        "late_days": "is_late, delivery_days",
        "days_days": "delivery_days, delivery_days",
        "late_score": "is_late, review_score",
        "days_score": "delivery_days, review_score",
    }
    moments = {
        name: f"count(*) * covar_pop({pair})" for name, pair in column_pairs.items()
    }
    moments.update(orders="count(*)", days_size="sum(delivery_days * delivery_days)")
    group_moments = (
        orders.filter(REVIEWED)
        .groupBy("customer_state", "purchase_month")
        .agg(*named_columns(**moments))
    )
    pooled = group_moments.agg(
        *named_columns(**{name: total(name) for name in moments})
    )

    determinant = "(late_late * days_days - late_days * late_days)"
    is_full_rank = f"""late_late > {_EPSILON**2} * orders AND days_days > {_EPSILON**2} * days_size
        AND {determinant} > {_EPSILON} * late_late * days_days"""
    late_coef = f"if({is_full_rank}, (days_days * late_score - late_days * days_score) / {determinant}, NULL)"
    days_coef = f"if({is_full_rank}, (late_late * days_score - late_days * late_score) / {determinant}, NULL)"
    return pooled.selectExpr(
        f"stack(2, 'is_late', {late_coef}, 'delivery_days', {days_coef}) AS (term, coefficient)",
        "orders",
    )
