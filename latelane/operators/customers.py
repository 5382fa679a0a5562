"""Customer analytics. Customers are identified by `customer_unique_id`; `customer_id` is only an order's join key.

Orders are pre-aggregated to one row per customer and day or month before any window function runs. This avoids
skew: even for a business buyer with millions of orders, the window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns
from latelane.functions.measures import DELIVERY_GROUP, percent
from latelane.operators.facts import DELIVERED_AT, PURCHASED_AT

PERSON = "customer_unique_id"


def _valid_purchases(orders: DataFrame) -> DataFrame:
    return orders.filter(f"{PERSON} IS NOT NULL AND {PURCHASED_AT} IS NOT NULL")


def repeat_purchase_after_delay(
    orders: DataFrame, as_of: Column, days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate within `days` of the first order's delivery, split by late and on time.

    Includes only customers whose full observation period has elapsed by `as_of`.
    """
    daily = (
        _valid_purchases(orders)
        .groupBy(PERSON, *named_columns(day=f"date({PURCHASED_AT})"))
        .agg(
            *named_columns(
                earliest=f"min(struct({PURCHASED_AT} AS bought, order_id, {DELIVERED_AT} AS arrived, is_late))",
                latest=f"max({PURCHASED_AT})",
            )
        )
    )
    period_end = f"first_order.arrived + INTERVAL {days:d} DAYS"
    observed = (
        daily.selectExpr(
            "*", f"min(earliest) OVER (PARTITION BY {PERSON}) AS first_order"
        )
        .filter("first_order.is_late IS NOT NULL")
        .filter(expr(period_end) <= as_of)
    )
    # A period of at least one day cannot fit between same-day purchases, so any overlap contains a purchase.
    has_repurchased = (
        f"any(latest > first_order.arrived AND earliest.bought <= {period_end})"
    )
    customers = observed.groupBy(PERSON).agg(
        *named_columns(is_late="max(first_order.is_late)", came_back=has_repurchased)
    )
    return customers.groupBy(*named_columns(delivery_group=DELIVERY_GROUP)).agg(
        *named_columns(
            customers="count(*)",
            returned="count_if(came_back)",
            return_pct=percent("count_if(came_back)", "count(*)"),
        )
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute orders, active customers and retention rate by first-purchase month and months elapsed."""
    activity = (
        _valid_purchases(orders)
        .groupBy(PERSON, "purchase_month")
        .agg(*named_columns(orders="count(*)"))
    )
    with_cohort = activity.selectExpr(
        "*", f"min(purchase_month) OVER (PARTITION BY {PERSON}) AS cohort_month"
    )
    cohort_counts = with_cohort.groupBy("cohort_month", "purchase_month").agg(
        *named_columns(orders="sum(orders)", people="count(*)")
    )
    return cohort_counts.selectExpr(
        "cohort_month",
        "int(months_between(date(purchase_month), date(cohort_month))) AS months_since",
        "orders",
        "people AS active_customers",
        "max(people) OVER (PARTITION BY cohort_month) AS cohort_size",
    ).selectExpr("*", f"{percent('active_customers', 'cohort_size')} AS retention_pct")
