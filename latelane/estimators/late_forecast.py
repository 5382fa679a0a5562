"""Forecast late orders per customer state for the coming weeks, by the week of their promised delivery date.

Most of these orders are already placed, so the forecast uses the open order backlog rather than a trend line:

    open orders due that week  x  historical late rate of orders still open that long before their due date
  + expected new orders due that week, at the recent run rate  x  historical late rate for such lead times

A growing backlog therefore shows in the forecast before any of its orders are late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns
from latelane.functions.measures import ratio, total
from latelane.operators.facts import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from latelane.operators.frames import union_all

WEEKS_AHEAD = 4
# Lookback window for the purchase run rate.
RUN_RATE_WINDOW_DAYS = 56
# Late rates use orders due in a HISTORY_DAYS window ending SETTLING_DAYS before the forecast date.
# The lag allows nearly all late orders to be delivered.
HISTORY_DAYS, SETTLING_DAYS = 112, 21
# Prior weight, in orders, for smoothing each state's late rate towards the marketplace rate.
PRIOR_ORDERS = 100
# Relative standard deviation for week-to-week overdispersion, and the z-score for a roughly 90% interval.
WEEKLY_SPREAD, INTERVAL_WIDTH = 0.2, 1.645


def _build_timeline(
    orders: DataFrame, as_of: Column, days_back: Sequence[int] = (0,)
) -> DataFrame:
    """Return each order with a valid due date once per forecast origin (`today`), with its dates as day offsets.

    Order status has no timestamp, so it is ignored to avoid leaking future information. A canceled order
    therefore counts as open until its due date, in both the backlog and the late rates.
    """
    valid_orders = orders.filter(
        f"date({ESTIMATED_DELIVERY_AT}) >= date({PURCHASED_AT})"
    )
    origin_dates = ", ".join(f"date_sub(as_of, {days})" for days in days_back)
    orders_by_origin = valid_orders.withColumn("as_of", as_of.cast("date")).selectExpr(
        "*", f"explode(array({origin_dates})) AS today"
    )
    return orders_by_origin.select(
        "customer_state",
        "today",
        "is_late",
        *named_columns(
            bought=f"datediff(date({PURCHASED_AT}), today)",
            due=f"datediff(date({ESTIMATED_DELIVERY_AT}), today)",
            arrived=f"if({DELIVERED_AT} >= {PURCHASED_AT}, datediff(date({DELIVERED_AT}), today), NULL)",
        ),
    )


def _week_fraction_within(days: str) -> str:
    """Return SQL for the fraction of days in `week` that are at most `days` away."""
    return f"least(greatest(({days}) - 7 * (week - 1), 0), 7) / 7"


def _smoothed_rate(late_count: str, order_count: str) -> str:
    window = "OVER (PARTITION BY today, week)"
    overall_rate = ratio(f"sum({late_count}) {window}", f"sum({order_count}) {window}")
    return f"({late_count} + {PRIOR_ORDERS} * coalesce({overall_rate}, 0)) / ({order_count} + {PRIOR_ORDERS})"


def _forecast_from_timeline(timeline: DataFrame, weeks: int) -> DataFrame:
    observed = (
        timeline.filter(f"bought <= 0 AND due > {-HISTORY_DAYS - SETTLING_DAYS}")
        .withColumn("arrived", expr("if(arrived <= 0, arrived, NULL)"))
        .selectExpr("*", f"explode(sequence(1, {weeks:d})) AS week")
    )
    # On each day of the nth week before its due date (n = `week`), an order was not yet placed, open or delivered.
    placed_fraction = _week_fraction_within("due - bought")
    open_fraction = (
        f"{placed_fraction} - {_week_fraction_within('coalesce(due - arrived, 0)')}"
    )
    unplaced_fraction = f"1 - {placed_fraction}"
    is_settled = f"due <= {-SETTLING_DAYS}"
    is_late = "arrived > due"
    order_counts = observed.groupBy("customer_state", "today", "week").agg(
        *named_columns(
            open_orders="count_if(arrived IS NULL AND ceil(due / 7) = week)",
            new_orders=f"sum(if(bought > {-RUN_RATE_WINDOW_DAYS}, {unplaced_fraction}, 0)) * 7 / {RUN_RATE_WINDOW_DAYS}",
            past_open=f"sum(if({is_settled}, {open_fraction}, 0))",
            past_open_late=f"sum(if({is_settled} AND {is_late}, {open_fraction}, 0))",
            past_new=f"sum(if({is_settled}, {unplaced_fraction}, 0))",
            past_new_late=f"sum(if({is_settled} AND {is_late}, {unplaced_fraction}, 0))",
        )
    )
    expected_late = (
        f"open_orders * {_smoothed_rate('past_open_late', 'past_open')}"
        f" + new_orders * {_smoothed_rate('past_new_late', 'past_new')}"
    )
    margin = f"{INTERVAL_WIDTH} * sqrt(expected_late + pow({WEEKLY_SPREAD} * expected_late, 2))"
    return order_counts.selectExpr(
        "customer_state",
        "week AS weeks_ahead",
        "date_add(today, 7 * week - 6) AS week_start",
        "open_orders AS open_orders_due",
        "new_orders AS expected_new_orders_due",
        f"{expected_late} AS expected_late",
    ).selectExpr(
        "*",
        f"bigint(rint(greatest(expected_late - {margin}, 0))) AS late_low",
        f"bigint(rint(expected_late + {margin})) AS late_high",
    )


def forecast(orders: DataFrame, as_of: Column, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Forecast late orders per state and week after `as_of`, with a 90% prediction interval. Later events are ignored."""
    return _forecast_from_timeline(_build_timeline(orders, as_of), weeks)


def backtest(
    orders: DataFrame, as_of: Column, weeks: int = WEEKS_AHEAD, forecasts: int = 13
) -> DataFrame:
    """Compare forecasts with actuals over consecutive past windows, the last ending `SETTLING_DAYS` before `as_of`.

    A state with late orders but no history to forecast from is included with a forecast of 0.
    """
    timeline = _build_timeline(
        orders, as_of, [SETTLING_DAYS + 7 * weeks * (i + 1) for i in range(forecasts)]
    )
    actuals = timeline.filter(
        f"is_late = 1 AND due BETWEEN 1 AND {7 * weeks:d}"
    ).select(
        "customer_state",
        *named_columns(
            weeks_ahead="int(ceil(due / 7))",
            week_start="date_add(today, due - (due - 1) % 7)",
            actual_late="1L",
        ),
    )
    combined = union_all([_forecast_from_timeline(timeline, weeks), actuals])
    key_columns = combined.columns[:3]
    metric_columns = combined.columns[3:]
    return combined.groupBy(*key_columns).agg(
        *named_columns(**{name: total(name) for name in metric_columns})
    )
