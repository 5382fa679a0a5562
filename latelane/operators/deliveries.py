"""Actual versus promised delivery: estimate accuracy, backlog, review scores and frequently late products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import (
    DELAY_DAYS,
    ELIGIBLE,
    PENDING,
    percent,
    ratio,
    total,
)
from latelane.functions.parsing import parse_time
from latelane.operators.facts import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from latelane.operators.reports import MINIMUM_SAMPLE
from latelane.operators.skew import auto_salted_join
from latelane.session import materialize

# Band -> inclusive upper bound on the delay in days; longer delays fall in LAST_DELAY_BAND.
DELAY_BANDS = {"on_time": 0, "1-3": 3, "4-7": 7, "8-14": 14}
LAST_DELAY_BAND = "15+"
POOR_SCORE = 2


def latest_purchase_time(market_orders: DataFrame) -> Column:
    """Return the latest valid purchase timestamp, which marks the export's cutoff, as a scalar subquery."""
    return market_orders.agg(
        *named_columns(latest=f"max({parse_time(PURCHASED_AT)})")
    ).scalar()


def promise_accuracy(
    orders: DataFrame, min_sample_size: int = MINIMUM_SAMPLE
) -> DataFrame:
    """Compare promised and actual delivery times in calendar days per customer state, with exact percentiles.

    Shifting every promised date by `p95_delay_days` would leave at most 5% of the state's orders late.
    Percentiles are computed from histograms of whole days to avoid sorting each state's orders.
    """
    actual_days = f"datediff(date({DELIVERED_AT}), date({PURCHASED_AT}))"
    histograms = (
        orders.filter(ELIGIBLE)
        .selectExpr(
            "customer_state",
            f"stack(2, false, {actual_days}, true, {DELAY_DAYS}) AS (is_delay, days)",
        )
        .groupBy("customer_state", "is_delay", "days")
        .agg(*named_columns(orders="count(*)"))
    )
    window = "PARTITION BY customer_state, is_delay"
    cumulative = histograms.repartition("customer_state").selectExpr(
        "*",
        f"sum(orders) OVER ({window} ORDER BY days) AS up_to",
        f"sum(orders) OVER ({window}) AS total",
    )

    def build_percentile_expr(condition: str, percentile: int) -> str:
        return f"min(days) FILTER (WHERE {condition} AND 100 * up_to >= {percentile} * total)"

    measures = named_columns(
        eligible_orders="max(total)",
        mean_promised_days=ratio(
            "sum(orders * if(is_delay, -days, days))", "max(total)"
        ),
        mean_actual_days=ratio("sum(orders * if(is_delay, 0, days))", "max(total)"),
        p50_actual_days=build_percentile_expr("NOT is_delay", 50),
        p90_actual_days=build_percentile_expr("NOT is_delay", 90),
        p95_delay_days=build_percentile_expr("is_delay", 95),
    )
    return (
        cumulative.groupBy("customer_state")
        .agg(*measures)
        .filter(f"eligible_orders >= {min_sample_size:d}")
    )


def review_by_delay(orders: DataFrame) -> DataFrame:
    """Compute the mean review score and the percentage of low scores per delivery delay band."""
    when_clauses = " ".join(
        f"WHEN {DELAY_DAYS} <= {days} THEN '{band}'"
        for band, days in DELAY_BANDS.items()
    )
    measures = named_columns(
        eligible_orders="count(*)",
        reviewed_orders="count(review_score)",
        mean_review="avg(review_score)",
        low_review_pct=percent(
            f"count_if(review_score <= {POOR_SCORE})", "count(review_score)"
        ),
    )
    band = f"CASE {when_clauses} ELSE '{LAST_DELAY_BAND}' END"
    return (
        orders.filter(ELIGIBLE).groupBy(*named_columns(delay_band=band)).agg(*measures)
    )


def daily_backlog(orders: DataFrame, as_of: Column) -> DataFrame:
    """Count open and overdue orders per customer state at the end of each day up to `as_of`.

    Unlike the late rate, this includes undelivered orders. Each order emits deltas only on the days it
    opens, becomes overdue and closes; running sums of those deltas give the counts for all other days.
    """
    intervals = orders.filter(
        f"{ELIGIBLE} OR ({PENDING} AND {PURCHASED_AT} IS NOT NULL AND {ESTIMATED_DELIVERY_AT} IS NOT NULL)"
    ).select(
        "customer_state",
        *named_columns(
            opened=f"date({PURCHASED_AT})",
            due=f"date(greatest({ESTIMATED_DELIVERY_AT}, {PURCHASED_AT}))",
            closed=f"if({ELIGIBLE}, date({DELIVERED_AT}), NULL)",
        ),
    )
    # An on-time order emits its overdue and close events on the same day, so its overdue deltas cancel out.
    events = "stack(3, opened, 1, 0, least(due, closed), 0, 1, closed, -1, -1) AS (since, opens, overdue)"
    daily_deltas = (
        intervals.selectExpr("customer_state", events)
        .groupBy("customer_state", "since")
        .agg(*named_columns(opens="sum(opens)", overdue="sum(overdue)"))
        .withColumn("last_day", as_of.cast("date"))
        .filter("since <= last_day")
    )
    window = "PARTITION BY customer_state ORDER BY since"
    running_totals = daily_deltas.selectExpr(
        "customer_state",
        "since",
        f"coalesce(date_sub(lead(since) OVER ({window}), 1), last_day) AS through",
        f"sum(opens) OVER ({window}) AS open_orders",
        f"sum(overdue) OVER ({window}) AS overdue_orders",
    )
    return (
        running_totals.filter("open_orders > 0")
        .selectExpr("*", "explode(sequence(0, datediff(through, since))) AS elapsed")
        .selectExpr(
            "customer_state",
            "date_add(since, elapsed) AS day",
            "open_orders",
            "overdue_orders",
        )
    )


def delivery_survival(orders: DataFrame, as_of: Column) -> DataFrame:
    """Compute the Kaplan-Meier percentage of orders delivered within each number of calendar days, per customer state.

    Pending orders are right-censored at `as_of`. Excluding them, as the delivery metrics do,
    underestimates delivery times. The window input is only one row per state and day.
    """
    observations = orders.filter(
        f"{ELIGIBLE} OR ({PENDING} AND {PURCHASED_AT} IS NOT NULL)"
    ).withColumn("as_of", as_of)
    wait_days = (
        f"datediff(date(if({ELIGIBLE}, {DELIVERED_AT}, as_of)), date({PURCHASED_AT}))"
    )
    wait_counts = observations.groupBy(
        "customer_state", *named_columns(wait_days=wait_days)
    ).agg(*named_columns(ended="count(*)", delivered=f"count_if({ELIGIBLE})"))
    window = "PARTITION BY customer_state ORDER BY wait_days"
    risk_table = wait_counts.selectExpr(
        "customer_state",
        "wait_days",
        f"sum(ended) OVER ({window} DESC) AS at_risk",
        "delivered",
    )
    survival_probability = f"if(delivered = at_risk, 0, exp(sum(log1p(-delivered / at_risk)) OVER ({window})))"
    return risk_table.filter("delivered > 0").selectExpr(
        "*", f"100 * (1 - {survival_probability}) AS delivered_pct"
    )


def frequent_late_products(
    orders: DataFrame, items: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the products that account for at least 1 / `support_denominator` of the items in late orders.

    Exact counts are affordable because late items are a small share of all items and are aggregated before the shuffle.
    """
    product_items = items.filter("product_id IS NOT NULL")
    late_orders = orders.filter("is_late = 1")
    late_items = auto_salted_join(
        product_items, late_orders, "order_id", "left_semi", ["order_item_id"]
    )
    counts = materialize(
        late_items.groupBy("product_id").agg(*named_columns(late_items="count(*)"))
    )
    [total_late_items] = counts.selectExpr(total("late_items")).first()
    return counts.filter(
        f"late_items * {support_denominator:d} >= {total_late_items}"
    ).selectExpr("*", f"{total_late_items}L AS total_late_items")
