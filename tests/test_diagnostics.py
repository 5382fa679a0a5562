"""Test boundary conditions of the diagnostics that the sample data rarely covers."""

from datetime import date

from latelane.operators import customers, deliveries, facts, sellers
from latelane.operators.facts import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from tests.support import assert_rows, make_source_dfs


def make_order(
    order_id, bought, arrived=None, promised=None, status="delivered", **columns
):
    timestamps = {
        PURCHASED_AT: bought,
        DELIVERED_AT: arrived,
        ESTIMATED_DELIVERY_AT: promised or arrived,
    }
    return {
        "order_id": order_id,
        "customer_id": order_id[0],
        "order_status": status,
        **timestamps,
        **columns,
    }


def make_sources(spark, *orders, deadline=None):
    """Build source DataFrames with a single seller. The first letter of each order ID is its customer ID."""
    customer_ids = {row["customer_id"] for row in orders}
    item = {"order_item_id": "1", "seller_id": "s", "shipping_limit_date": deadline}
    return make_source_dfs(
        spark,
        market_orders=orders,
        customers=[
            {"customer_id": customer_id, "customer_unique_id": customer_id}
            for customer_id in customer_ids
        ],
        order_items=[{"order_id": row["order_id"], **item} for row in orders],
        sellers=[{"seller_id": "s"}],
    )


def test_repeat_purchase_window_excludes_start_and_includes_end(spark):
    first_orders = [
        make_order(f"{customer_id}1", "2018-01-01", "2018-01-02 12:00")
        for customer_id in "abcde"
    ]
    sources = make_sources(
        spark,
        *first_orders,
        make_order("a2 at the instant of delivery", "2018-01-02 12:00"),
        make_order("b2 before it", "2018-01-02 11:00"),
        make_order("b3 after it on the same day", "2018-01-02 12:00:00.000001"),
        make_order("c2 at the last instant", "2018-01-12 12:00"),
        make_order("d2 just too late", "2018-01-12 12:00:00.000001"),
        make_order("f1 not observed long enough", "2018-01-01", "2018-01-02 12:00:01"),
    )
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    result = customers.repeat_purchase_after_delay(
        facts.orders_with(sources, facts.with_customer), as_of, days=10
    )
    assert result.collect() == [("On time", 5, 2, 40.0)]


def test_daily_backlog_counts(spark):
    sources = make_sources(
        spark,
        make_order("on time", "2018-01-01", "2018-01-02 23:00", promised="2018-01-02"),
        make_order("same day", "2018-01-02 08:00", "2018-01-02 09:00"),
        make_order("late", "2018-01-03", "2018-01-05", promised="2018-01-04"),
        make_order(
            "never arrives",
            "2018-01-04",
            "2018-01-05",
            promised="2017-12-01",
            status="shipped",
        ),
        make_order("the last purchase", "2018-01-06", status="canceled"),
    )
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    backlog = deliveries.daily_backlog(
        facts.orders_with(sources, facts.with_customer), as_of
    )
    expected = [(1, 1, 0), (3, 1, 0), (4, 2, 2), (5, 1, 1), (6, 1, 1)]
    assert_rows(
        backlog.collect(),
        [(None, date(2018, 1, day), *counts) for day, *counts in expected],
    )


def test_rolling_window_spans_exactly_90_days(spark):
    sources = make_sources(
        spark,
        make_order("late", "2017-12-01", "2018-01-01 23:59", promised="2017-12-31"),
        make_order("day 90", "2018-03-01", "2018-03-31 23:59"),
        make_order("day 91", "2018-03-01", "2018-04-01 00:00"),
    )
    rates = sellers.rolling_late_rate(
        facts.orders_with(sources, facts.with_sole_seller), sources["sellers"]
    )
    assert [row[2:] for row in sorted(rates.collect())] == [
        (1, 1, 100),
        (2, 1, 50),
        (2, 0, 0),
    ]


def test_handoff_deadline_is_inclusive(spark):
    handoffs = ["2018-01-03", "2018-01-03 00:00:01", "2017-12-31", "2018-01-10", None]
    orders = [
        make_order(f"o{i}", "2018-01-01", "2018-01-09", **{SHIPPED_AT: ts})
        for i, ts in enumerate(handoffs)
    ]
    sources = make_sources(spark, *orders, deadline="2018-01-03")
    seller_orders = facts.orders_with(sources, facts.with_sole_seller)
    seller = sellers.handoff_breakdown(
        seller_orders, sources["sellers"], minimum=1
    ).first()
    assert (seller.orders, seller.missed_deadline) == (2, 1)


def test_percentiles_are_observed_values(spark):
    orders = [
        make_order(f"o{days}", "2018-01-01", f"2018-01-{1 + days:02d}", "2018-01-11")
        for days in range(1, 21)
    ]
    accuracy = deliveries.promise_accuracy(
        facts.orders_with(make_sources(spark, *orders), facts.with_customer), 20
    )
    assert accuracy.collect() == [(None, 20, 10.0, 10.5, 10, 18, 9)]
