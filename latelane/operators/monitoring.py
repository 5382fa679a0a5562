"""Late rate monitoring: exclusions, bounds, change decomposition, spike detection and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import (
    DELIVERED,
    ELIGIBLE,
    PENDING,
    if_delivered,
    percent,
)
from latelane.operators.facts import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT

# Reasons a delivered order is ineligible; the first matching condition is reported.
EXCLUSION_REASONS = {
    "unusable_purchase_time": f"{PURCHASED_AT} IS NULL",
    "unusable_delivery_time": f"{DELIVERED_AT} IS NULL",
    "unusable_estimate": f"{ESTIMATED_DELIVERY_AT} IS NULL",
    "delivered_before_purchase": f"{DELIVERED_AT} < {PURCHASED_AT}",
    "promised_before_purchase": f"date({ESTIMATED_DELIVERY_AT}) < date({PURCHASED_AT})",
}


def delivery_exclusions(orders: DataFrame) -> DataFrame:
    """Count delivered orders excluded from the delivery metrics by purchase month and reason, to guide data fixes."""
    reason = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in EXCLUSION_REASONS.items()
        )
        + " END"
    )
    counts = (
        orders.filter(DELIVERED)
        .groupBy("purchase_month", *named_columns(reason=reason))
        .agg(*named_columns(orders="count(*)"))
    )
    share = percent("orders", "sum(orders) OVER (PARTITION BY purchase_month)")
    return counts.selectExpr("*", f"{share} AS pct_of_delivered").filter(
        "reason IS NOT NULL"
    )


def late_rate_bounds(orders: DataFrame, as_of: Column) -> DataFrame:
    """Compute bounds on each purchase month's final late rate, once its open orders are delivered.

    Recent months understate the late rate because their slow deliveries are still pending. The best case counts
    open orders as late only if they are already overdue at `as_of`; the worst case counts all of them as late.
    """
    is_open = f"{PENDING} AND date({ESTIMATED_DELIVERY_AT}) >= date({PURCHASED_AT})"
    counts = named_columns(
        eligible_orders="count(is_late)",
        late_orders="count_if(is_late = 1)",
        open_orders=f"count_if({is_open})",
        overdue_orders=f"count_if({is_open} AND date({ESTIMATED_DELIVERY_AT}) < today)",
    )
    monthly_counts = (
        orders.withColumn("today", as_of.cast("date"))
        .groupBy("purchase_month")
        .agg(*counts)
    )
    return monthly_counts.filter("purchase_month IS NOT NULL").selectExpr(
        "*",
        f"{percent('late_orders', 'eligible_orders')} AS late_pct",
        f"{percent('late_orders + overdue_orders', 'eligible_orders + open_orders')} AS best_late_pct",
        f"{percent('late_orders + open_orders', 'eligible_orders + open_orders')} AS worst_late_pct",
    )


def decompose_late_rate_change(monthly: DataFrame) -> DataFrame:
    """Decompose the month-over-month late rate change, in percentage points, into mix and performance effects.

    The mix effect comes from orders shifting among customer states, the performance effect from
    rate changes within states; the two sum to the total change (Kitagawa decomposition). A state present
    in only one of the two months is attributed to mix. Expects the monthly components as input.
    """
    next_month = "left(string(add_months(date(label), 1)), 7)"
    shares = monthly.filter("eligible > 0").selectExpr(
        "state",
        "label",
        "100D * late / eligible AS rate",
        "eligible / sum(eligible) OVER (PARTITION BY label) AS share",
    )
    periods = shares.selectExpr(
        "*",
        f"stack(2, label, true, {next_month}, false) AS (purchase_month, is_current)",
    )
    state_comparisons = periods.groupBy("purchase_month", "state").agg(
        *named_columns(
            share="sum(if(is_current, share, 0))",
            share_before="sum(if(is_current, 0, share))",
            rate="max_by(rate, is_current)",
            rate_before="min_by(rate, is_current)",
        )
    )
    monthly_effects = state_comparisons.groupBy("purchase_month").agg(
        *named_columns(
            late_pct="sum(share * rate)",
            previous_late_pct="sum(share_before * rate_before)",
            mix_effect="sum((share - share_before) * (rate + rate_before) / 2)",
            performance_effect="sum((rate - rate_before) * (share + share_before) / 2)",
            comparable="max(share) > 0 AND max(share_before) > 0",
        )
    )
    return monthly_effects.filter("comparable").drop("comparable")


def detect_late_rate_spikes(
    orders: DataFrame,
    baseline_weeks: int = 13,
    min_sample_size: int = 30,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute late rates by customer state and purchase week, flagging spikes against the preceding `baseline_weeks`.

    `z_score` compares the two rates after a variance-stabilizing arcsine transform. A week is
    evaluated only if both periods have at least `min_sample_size` eligible orders.
    """
    week_start = f"date_sub(date({PURCHASED_AT}), weekday(date({PURCHASED_AT})))"
    counts = named_columns(eligible_orders="count(*)", late_orders="sum(is_late)")
    weekly_counts = (
        orders.filter(ELIGIBLE)
        .groupBy("customer_state", *named_columns(week_start=week_start))
        .agg(*counts)
    )
    baseline_window = f"""OVER (PARTITION BY customer_state ORDER BY unix_date(week_start)
        RANGE BETWEEN {7 * baseline_weeks:d} PRECEDING AND 1 PRECEDING)"""
    rates = weekly_counts.selectExpr(
        "*",
        f"{percent('late_orders', 'eligible_orders')} AS late_pct",
        f"sum(eligible_orders) {baseline_window} AS baseline_orders",
        f"{percent(f'sum(late_orders) {baseline_window}', f'sum(eligible_orders) {baseline_window}')} AS baseline_late_pct",
    )
    effect_size = (
        "2 * (asin(sqrt(late_pct / 100)) - asin(sqrt(baseline_late_pct / 100)))"
    )
    return rates.filter(
        f"eligible_orders >= {min_sample_size:d} AND baseline_orders >= {min_sample_size:d}"
    ).selectExpr(
        "*",
        f"{effect_size} / sqrt(1 / eligible_orders + 1 / baseline_orders) AS z_score",
        f"z_score >= {threshold:f} AS is_spike",
    )


def monthly_restatement(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Reconcile sales and total, eligible and late orders between two order facts, by purchase month and cause.

    Each changed order is attributed to the first matching cause. A month's old totals plus its deltas equal its new totals.
    """
    measures = {
        "orders": "1",
        "eligible": "eligible_delivery",
        "late": "is_late",
        "sales_cents": if_delivered("item_sales_cents"),
    }
    measure_fields = ", ".join(
        f"coalesce(bigint({sql}), 0) AS {name}" for name, sql in measures.items()
    )

    def select_measures(fact: DataFrame, version: str) -> DataFrame:
        struct_expr = f"struct(purchase_month, {measure_fields}) AS {version}"
        return fact.selectExpr(
            "order_id", f"order_status AS {version}_status", struct_expr
        )

    cause = """CASE
        WHEN old IS NULL THEN 'new_order'
        WHEN NOT old.purchase_month <=> new.purchase_month THEN 'moved'
        WHEN NOT old_status <=> new_status THEN 'status'
        WHEN old.eligible <> new.eligible OR old.late <> new.late THEN 'dates'
        ELSE 'items' END"""
    changed_orders = (
        select_measures(new_fact, "new")
        .join(select_measures(old_fact, "old"), "order_id", "left")
        .filter("NOT old <=> new")
    )
    signed_entries = changed_orders.selectExpr(
        f"{cause} AS cause", "stack(2, 1, new, -1, old) AS (sign, entry)"
    )
    return (
        signed_entries.filter("entry IS NOT NULL")
        .groupBy(*named_columns(purchase_month="entry.purchase_month"), "cause")
        .agg(
            *named_columns(changed_orders="count_if(sign = 1 OR cause = 'moved')"),
            *named_columns(
                **{f"{name}_change": f"sum(sign * entry.{name})" for name in measures}
            ),
        )
    )
