"""Approximate non-additive metrics (percentiles and distinct customer counts) using mergeable sketches.

Each metric has one small sketch per purchase year and customer state, containing no order or customer
IDs. Results for every filter scope are computed by merging these sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE
from latelane.operators.dashboard import SCOPE_COLUMNS, explode_scopes

# A KLL sketch of this size has a rank error of about 0.15%.
KLL_SIZE = 2000
# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
HLL_PRECISION = 15
PERCENTILES = (50, 90, 95)


def _aggregate_by_year_and_state(orders: DataFrame, /, **aggregates: str) -> DataFrame:
    return orders.groupBy(
        *named_columns(year="purchase_year", state="customer_state")
    ).agg(*named_columns(**aggregates))


def duration_sketches(orders: DataFrame) -> DataFrame:
    """Count eligible orders and build a quantile sketch of their delivery days, per year and state."""
    sketch_expr = f"kll_sketch_agg_double(delivery_days, {KLL_SIZE})"
    return _aggregate_by_year_and_state(
        orders.filter(ELIGIBLE), eligible="count(*)", durations=sketch_expr
    )


def delivery_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate median and tail percentiles of delivery days for every scope that has an eligible order."""
    merge_aggregates = named_columns(
        eligible="sum(eligible)",
        durations=f"kll_merge_agg_double(durations, {KLL_SIZE})",
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(durations, {percentile / 100}D) AS p{percentile}_days"
        for percentile in PERCENTILES
    )
    return (
        explode_scopes(sketches)
        .groupBy(*SCOPE_COLUMNS)
        .agg(*merge_aggregates)
        .selectExpr(*SCOPE_COLUMNS, "eligible", *quantile_exprs)
    )


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build distinct-count sketches of all buyers and those with a late delivery, per year and state."""

    def build_sketch_expr(condition: str) -> str:
        customer_hash = f"if(customer_unique_id IS NOT NULL AND {condition}, xxhash64(customer_unique_id), NULL)"
        return f"hll_sketch_agg({customer_hash}, {HLL_PRECISION})"

    return _aggregate_by_year_and_state(
        orders,
        orders="count(*)",
        buyers=build_sketch_expr("true"),
        late_buyers=build_sketch_expr("is_late = 1"),
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for every scope. A buyer who appears in multiple years or states is counted once."""
    estimates = named_columns(
        orders="sum(orders)",
        unique_customers="hll_sketch_estimate(hll_union_agg(buyers))",
        late_customers="hll_sketch_estimate(hll_union_agg(late_buyers))",
    )
    return explode_scopes(sketches).groupBy(*SCOPE_COLUMNS).agg(*estimates)
