"""Test the data model's core business rules on a dataset small enough to verify by hand."""

import pytest

from latelane.operators import components, dashboard, facts, reports
from latelane.operators.dashboard import Selection
from latelane.operators.model import Model
from latelane.operators.quality import quality_warnings
from tests.support import assert_rows, make_table_df, make_source_dfs


def make_order(
    order_id,
    arrived,
    status="delivered",
    bought="2018-03-10 12:00",
    promised="2018-03-14",
):
    return {
        "order_id": order_id,
        "customer_id": "ana",
        "order_status": status,
        facts.PURCHASED_AT: bought,
        facts.DELIVERED_AT: arrived,
        facts.ESTIMATED_DELIVERY_AT: promised,
    }


def items(order_id, *line_items):
    columns = (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    return [
        dict(zip(columns, (order_id, str(item_id), *item, "2.50")))
        for item_id, item in enumerate(line_items, 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    sources = make_source_dfs(
        spark,
        market_orders=[
            make_order("last-hour", "2018-03-14 18:00"),
            make_order("shared", "2018-03-15 00:00"),
            make_order("undated", None),
            make_order("backwards", "2018-03-10 06:00"),
            make_order("no-items", "2018-03-11 12:00"),
            make_order("called-off", None, "canceled", bought="2018-04-01"),
        ],
        customers=[
            {
                "customer_id": "ana",
                "customer_unique_id": "person",
                "customer_state": "KV",
            }
        ],
        order_items=[
            *items(
                "last-hour",
                ("lamp", "north", "0.10"),
                ("lamp", "north", "0.20"),
                ("bulb", None, "0.70"),
            ),
            *items("shared", ("lamp", "north", "20"), ("rug", "south", "30")),
            *items("undated", ("mystery", "north", "400")),
            *items("backwards", ("lamp", "unlisted", "5000")),
            *items("called-off", ("lamp", "south", "60000")),
        ],
        order_reviews=[
            {"order_id": order_id, "review_score": score}
            for order_id, score in [
                ("last-hour", "5"),
                ("last-hour", "5"),
                ("last-hour", "2"),
                ("shared", "1"),
            ]
        ],
        sellers=[{"seller_id": "north", "seller_state": "ZU"}, {"seller_id": "south"}],
        products=[
            {"product_id": product, "product_category_name": name}
            for product, name in [
                ("lamp", "luz"),
                ("bulb", "luzes"),
                ("rug", "tapete"),
                ("mystery", None),
            ]
        ],
        category_translation=[
            {"product_category_name": name, "product_category_name_english": "lighting"}
            for name in ("luz", "luzes")
        ],
    )
    return Model(sources)


@pytest.mark.parametrize(
    ("row", "outcome"),
    [
        (make_order("end of the promised day", "2018-03-14 23:59:59.999999"), (1, 0)),
        (make_order("first instant after it", "2018-03-15"), (1, 1)),
        (make_order("at the purchase instant", "2018-03-10T12:00:00"), (1, 0)),
        (
            make_order(
                "promised for the purchase day",
                "2018-03-10 13:00",
                promised="2018-03-10 00:00",
            ),
            (1, 0),
        ),
        (make_order("earlier on the purchase day", "2018-03-10 11:59"), (0, None)),
        (
            make_order(
                "promised for the day before", "2018-03-11", promised="2018-03-09 23:59"
            ),
            (0, None),
        ),
        (
            make_order("impossible promise", "2018-03-11", promised="2018-03-32"),
            (0, None),
        ),
        (make_order("no status", "2018-03-11", status=None), (0, None)),
        (make_order("other case", "2018-03-11", status="Delivered"), (0, None)),
    ],
    ids=lambda value: value["order_id"] if isinstance(value, dict) else "",
)
def test_eligibility_and_lateness(spark, row, outcome):
    result = facts.with_delivery_outcomes(make_table_df(spark, "market_orders", [row]))
    assert result.select("eligible_delivery", "is_late").first() == outcome


def test_delivery_days_ignores_dst_transitions(spark):
    row = make_order(
        "across the change",
        "2017-10-16 00:30",
        bought="2017-10-14 00:30",
        promised="2017-10-15",
    )
    assert (
        facts.with_delivery_outcomes(make_table_df(spark, "market_orders", [row]))
        .first()
        .delivery_days
        == 2
    )


def test_item_and_review_joins_do_not_fan_out(model):
    columns = (
        "order_id",
        "item_count",
        "item_sales_cents",
        "freight_cents",
        "seller_count",
        "review_score",
    )
    assert_rows(
        model["order_fact"].select(*columns).collect(),
        [
            ("last-hour", 3, 100, 750, 1, 4.0),
            ("shared", 2, 5000, 500, 2, 1.0),
            ("undated", 1, 40000, 250, 1, None),
            ("backwards", 1, 500000, 250, 1, None),
            ("no-items", None, None, None, None, None),
            ("called-off", 1, 6000000, 250, 1, None),
        ],
    )


def test_seller_fact_includes_only_orders_with_single_known_seller(model):
    expected = [("last-hour", "ZU"), ("undated", "ZU"), ("called-off", None)]
    assert_rows(
        model["seller_fact"].select("order_id", "seller_state").collect(), expected
    )
    joined_df = facts.join_known_sellers(
        facts.orders_with(model, facts.with_sole_seller), model["sellers"]
    )
    assert_rows(joined_df.select("order_id", "seller_state").collect(), expected)


def test_categories_are_resolved_before_aggregation(model):
    assert_rows(
        model["category_fact"]
        .select("order_id", "category", "category_sales_cents")
        .collect(),
        [
            ("last-hour", "lighting", 100),
            ("shared", "lighting", 2000),
            ("shared", "tapete", 3000),
            ("undated", "Unknown", 40000),
            ("backwards", "lighting", 500000),
            ("called-off", "lighting", 6000000),
        ],
    )


def test_headline_kpis_use_metric_specific_filters(model):
    kpis = reports.headline_kpis(model["order_fact"]).drop(
        "first_purchase", "last_purchase"
    )
    assert_rows(
        kpis.collect(), [(6, 5, 5451.0, 5451 / 4, 3, 1, 100 / 3, (4.25 + 4.5 + 1) / 3)]
    )


def test_month_without_sales_is_null_in_trend_and_zero_on_dashboard(model):
    assert reports.monthly_trend(model["order_fact"]).collect()[-1] == (
        "2018-04",
        1,
        None,
        None,
    )
    assert dashboard.monthly_sales(model["monthly_components"], Selection()).collect()[
        -1
    ] == ("2018-04", 0, 0)


def test_minimum_sample_size_is_inclusive(model):
    assert reports.state_priority(model["order_fact"], minimum=3).count() == 1
    assert reports.state_priority(model["order_fact"], minimum=4).count() == 0


def test_empty_selection_returns_zero_counts_and_null_ratios(model):
    empty_selection = Selection(state="it's nowhere")
    assert dashboard.kpis(model["monthly_components"], empty_selection).first() == (
        0,
        0,
        0,
        None,
        0,
        0,
        None,
        None,
    )
    reviews = dashboard.review_means(
        components.review_components(model["order_fact"]), empty_selection
    )
    assert reviews.collect() == [("On time", 0, None), ("Late", 0, None)]


def test_tied_late_counts_share_dense_rank(spark):
    late_counts = {"a": 5, "b": 5, "c": 3}
    orders = [
        (seller, 1, 1) for seller, count in late_counts.items() for _ in range(count)
    ]
    orders = spark.createDataFrame(
        orders, "sole_seller_id string, eligible_delivery int, is_late int"
    )
    sellers = make_table_df(
        spark, "sellers", [{"seller_id": seller} for seller in late_counts]
    )
    assert [
        row.state_rank
        for row in reports.seller_rank_in_state(orders, sellers, minimum=1).collect()
    ] == [1, 1, 2]


def test_data_quality_warning_counts(model):
    assert dict(quality_warnings(model).collect()) == {
        "orders_with_multiple_reviews": 1,
        "products_without_category": 1,
        "delivered_orders_excluded_from_delivery_kpis": 2,
        "delivered_orders_missing_items": 1,
        "multi_seller_orders_excluded_from_seller_ranking": 1,
        "orders_without_reviews": 4,
        "orders_without_items": 1,
        "missing_customer_states": 0,
    }
