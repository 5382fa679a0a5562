"""Test reports against hand-calculated results for a small marketplace dataset.

    seller (state)   customer state   month     eligible   late
    a (ZU)           KV               2018-03   60         10
    b (ZU)           KV               2018-03   40         10     KV is exactly at the 100-order threshold
    a (ZU)           null             2018-03   40         20
    unlisted         null             2018-03   160        0      the null state ties with KV on late orders
    c (null)         ZU               2017-12   30         3      exactly at the lower, 30-order threshold
    d (KV)           ZU               2018-01   29         29     one order below the lower threshold

Every order has one item priced at 10.00. On-time orders take 5 days; late orders take 10 and arrive 3 days late.
"""

from datetime import date, datetime

import pytest

from latelane.queries import (
    dashboard,
    diagnostics,
    estimates,
    feeds,
    monitoring,
    reports,
)
from tests.support import assert_rows, write_tables

SELLER_STATES = {"a": "ZU", "b": "ZU", "c": None, "d": "KV"}
ORDER_GROUPS = [
    ("a", "KV", "2018-03", 60, 10),
    ("b", "KV", "2018-03", 40, 10),
    ("a", None, "2018-03", 40, 20),
    ("unlisted", None, "2018-03", 160, 0),
    ("c", "ZU", "2017-12", 30, 3),
    ("d", "ZU", "2018-01", 29, 29),
]


def make_order(month="2018-03", arrived=6, **columns):
    """Build a denormalized order record, purchased on the 1st with estimated delivery on the 8th."""
    return {
        "order_status": "delivered",
        "order_purchase_timestamp": f"{month}-01",
        "order_delivered_customer_date": arrived and f"{month}-{arrived:02d}",
        "order_estimated_delivery_date": f"{month}-08",
        "order_item_id": "1",
        "product_id": "p",
        "price": "10.00",
        "freight_value": "0",
        **columns,
    }


def message(number, row, changed=datetime(2018, 10, 1), received=datetime(2018, 10, 1)):
    return {**row, "message_id": number, "changed_at": changed, "received_at": received}


def write_marketplace_tables(folder, orders, **extra_tables):
    rows = [
        {"order_id": str(i), "customer_id": str(i), **row}
        for i, row in enumerate(orders)
    ]
    tables = dict.fromkeys(["market_orders", "customers", "order_items"], rows)
    tables["order_reviews"] = [row for row in rows if row.get("review_score")]
    tables["sellers"] = [
        {"seller_id": seller, "seller_state": state}
        for seller, state in SELLER_STATES.items()
    ]
    return write_tables(
        folder, {**tables, "products": [{"product_id": "p"}], **extra_tables}
    )


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    orders = [
        make_order(
            month, 11 if i < late_count else 6, seller_id=seller, customer_state=state
        )
        for seller, state, month, eligible_count, late_count in ORDER_GROUPS
        for i in range(eligible_count)
    ]
    for i, score in (0, "1"), (1, "2"), (10, "5"):
        orders[i]["review_score"] = score
    # The change feeds cancel one order for seller c and add an on-time order for seller d.
    canceled_order = {
        **orders[310],
        "order_id": "310",
        "customer_id": "310",
        "order_status": "canceled",
    }
    new_order = make_order("2018-01", seller_id="d", order_id="new", customer_id="0")
    change_feeds = {
        "order_feed": [message(1, canceled_order), message(2, new_order)],
        "item_feed": [message(1, new_order)],
    }
    return write_marketplace_tables(
        tmp_path_factory.mktemp("market"), orders, **change_feeds
    )


def kpis(orders, late_orders):
    return (
        orders,
        orders,
        10.0 * orders,
        10.0,
        orders,
        late_orders,
        100 * late_orders / orders,
        5 + 5 * late_orders / orders,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            diagnostics.lane_priority,
            [
                ("ZU", "KV", 100, 20, 20.0, 6.0),
                ("ZU", None, 40, 20, 50.0, 7.5),
                (None, "ZU", 30, 3, 10.0, 5.5),
            ],
        ),
        (
            diagnostics.seller_mix_adjusted,
            [
                ("a", 100, 30, 12.0 + 20, 30 / 32),
                ("b", 40, 10, 8.0, 1.25),
                ("c", 30, 3, 3.0, 1.0),
            ],
        ),
        (
            reports.state_priority_by_rate,
            [("KV", 100, 20, 20.0, 1, 1), (None, 200, 20, 10.0, 2, 2)],
        ),
        (
            reports.executive_findings,
            [
                (
                    359,
                    date(2017, 12, 1),
                    date(2018, 3, 1),
                    359,
                    3590.0,
                    10.0,
                    359,
                    72,
                    7200 / 359,
                    5 + 360 / 359,
                )
                + (
                    "KV",
                    100,
                    20,
                    20.0,
                    "a",
                    None,
                    "ZU",
                    100,
                    30,
                    30.0,
                    1,
                    5.0,
                    2,
                    1.5,
                    0,
                )
            ],
        ),
        (
            dashboard.all_scope_kpis,
            [
                (None, None, *kpis(359, 72)),
                (None, "KV", *kpis(100, 20)),
                (None, "ZU", *kpis(59, 32)),
                ("2017", None, *kpis(30, 3)),
                ("2017", "KV", 0, 0, 0.0, None, 0, 0, None, None),
                ("2017", "ZU", *kpis(30, 3)),
                ("2018", None, *kpis(329, 69)),
                ("2018", "KV", *kpis(100, 20)),
                ("2018", "ZU", *kpis(29, 29)),
            ],
        ),
        (
            dashboard.investigation_focus,
            [
                (None, 30, "ZU", 59, 32, 3200 / 59),
                (None, 100, "KV", 100, 20, 20.0),
                ("2017", 30, "ZU", 30, 3, 10.0),
                ("2018", 30, "KV", 100, 20, 20.0),
                ("2018", 100, "KV", 100, 20, 20.0),
            ],
        ),
        (
            dashboard.filter_domains,
            [("state", "KV"), ("state", "ZU"), ("year", "2017"), ("year", "2018")],
        ),
        (
            feeds.seller_queue_changes,
            [
                ("a", 1, 30, 1, 30, "same"),
                ("b", 2, 10, 3, 10, "down"),
                ("c", 3, 3, None, None, "left"),
                ("d", None, None, 2, 29, "entered"),
            ],
        ),
        (
            feeds.monthly_restatement,
            [
                ("2017-12", "status", 1, 0, -1, 0, -1000),
                ("2018-01", "new_order", 1, 1, 1, 0, 1000),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_hand_calculated_results(spark, market, query, expected):
    assert_rows(query(spark, market).collect(), expected)


def test_review_by_delay_at_bucket_boundaries(spark, tmp_path):
    scores = {0: "5", 1: "2", 3: "3", 4: "6", 7: None, 8: "1", 14: "2", 15: "1"}
    folder = write_marketplace_tables(
        tmp_path,
        [
            make_order(arrived=8 + delay, review_score=score)
            for delay, score in scores.items()
        ],
    )
    expected = [
        ("on_time", 1, 1, 5.0, 0.0),
        ("1-3", 2, 2, 2.5, 50.0),
        ("4-7", 2, 0, None, None),
    ]
    expected += [("8-14", 2, 2, 1.5, 100.0), ("15+", 1, 1, 1.0, 100.0)]
    assert_rows(diagnostics.review_by_delay(spark, folder).collect(), expected)


def test_cohorts_count_unique_customers_across_year_boundary(spark, tmp_path):
    purchases = [
        ("x", "2017-12"),
        ("x", "2018-02"),
        ("x", "2018-02"),
        ("y", "2017-12"),
        ("z", "2018-02"),
    ]
    purchases += [(None, "2017-12"), ("z", "2017-13")]
    folder = write_marketplace_tables(
        tmp_path,
        [
            make_order(month, customer_unique_id=customer)
            for customer, month in purchases
        ],
    )
    expected = [
        ("2017-12", 0, 2, 2, 2, 100.0),
        ("2017-12", 2, 2, 1, 2, 50.0),
        ("2018-02", 0, 1, 1, 1, 100.0),
    ]
    assert_rows(diagnostics.customer_cohorts(spark, folder).collect(), expected)


def test_approx_late_products_includes_product_at_half_percent_threshold(
    spark, tmp_path
):
    product_ids = ["common"] * 397 + ["just enough"] * 2 + ["rare", None]
    late_orders = [
        make_order(arrived=9, product_id=product_id) for product_id in product_ids
    ]
    folder = write_marketplace_tables(
        tmp_path, [*late_orders, make_order(product_id="rare")]
    )
    expected = [("common", 397, 400), ("just enough", 2, 400)]
    assert_rows(estimates.approx_late_products(spark, folder).collect(), expected)


def test_delivery_exclusions_report_first_matching_reason(spark, tmp_path):
    early_dates = {"order_delivered_customer_date": "2018-02-28"}, {
        "order_estimated_delivery_date": "2018-02-28"
    }
    orders = [
        make_order(),
        make_order(order_status="shipped"),
        make_order(arrived=None, order_estimated_delivery_date=None),
    ]
    orders += [
        make_order(order_estimated_delivery_date="soon"),
        make_order(**early_dates[0], **early_dates[1]),
        make_order(**early_dates[1]),
    ]
    reasons = "unusable_delivery_time unusable_estimate delivered_before_purchase promised_before_purchase".split()
    expected = [
        (None, "unusable_purchase_time", 1, 100.0),
        *(("2018-03", reason, 1, 20.0) for reason in reasons),
    ]
    folder = write_marketplace_tables(
        tmp_path, [*orders, make_order(order_purchase_timestamp="2018")]
    )
    assert_rows(monitoring.delivery_exclusions(spark, folder).collect(), expected)


def test_late_rate_bounds_and_delivery_survival_account_for_open_orders(
    spark, tmp_path
):
    # The dataset's cutoff date is the 9th. One open order is already overdue; the other is due that day.
    cutoff_dates = dict.fromkeys(
        ["order_purchase_timestamp", "order_estimated_delivery_date"], "2018-03-09"
    )
    open_orders = [
        make_order(arrived=None, order_status="shipped"),
        make_order(arrived=None, order_status="processing", **cutoff_dates),
    ]
    folder = write_marketplace_tables(
        tmp_path,
        [
            make_order(),
            make_order(),
            make_order(arrived=11),
            make_order(order_status="canceled"),
            *open_orders,
        ],
    )
    assert_rows(
        monitoring.late_rate_bounds(spark, folder).collect(),
        [("2018-03", 3, 1, 2, 1, 100 / 3, 40.0, 60.0)],
    )
    survival_df = diagnostics.delivery_survival(spark, folder)
    assert_rows(survival_df.collect(), [(None, 5, 4, 2, 50.0), (None, 10, 1, 1, 100.0)])


def test_message_counts_as_delayed_only_when_lag_exceeds_one_day(spark, tmp_path):
    received_at = datetime(2018, 10, 3)
    on_time, delayed = (
        message(hour, {}, datetime(2018, 10, 2 - hour // 12, hour), received_at)
        for hour in (0, 12)
    )
    folder = write_tables(
        tmp_path, {"order_feed": [on_time, delayed, delayed], "item_feed": [on_time]}
    )
    expected = [
        ("order_feed", received_at.date(), 2, 1, 1, 1.5),
        ("item_feed", received_at.date(), 1, 0, 0, 1.0),
    ]
    assert_rows(monitoring.feed_health(spark, folder).collect(), expected)


def test_summing_max_prices_does_not_overflow(spark, tmp_path):
    folder = write_marketplace_tables(
        tmp_path, [make_order(price="9999999999999999.99")] * 10
    )
    assert reports.headline_kpis(
        spark, folder
    ).first().delivered_sales_brl == pytest.approx(1e17)
    assert reports.monthly_trend(spark, folder).first().sales_brl == pytest.approx(1e17)
