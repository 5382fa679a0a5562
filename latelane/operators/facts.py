"""Order, seller and category fact tables.

Child tables are always aggregated to one row per order before joining: joining items and reviews
directly would fan out rows and inflate sales. Each `with_*` step joins one source to an orders DataFrame,
so a report can call `orders_with` with only the sources it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns, quoted
from latelane.functions.measures import DELIVERED, ELIGIBLE, days_between
from latelane.functions.parsing import parse_cents, parse_score, parse_time
from latelane.operators.skew import hot_keys_for_join, salted_join
from latelane.sources.schemas import MERGE_COLUMNS, SOURCES, Tables

PURCHASED_AT = "order_purchase_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
SINGLE_SELLER = "seller_count = 1"

ORDER_FACT_COLUMNS = (
    *SOURCES["market_orders"].columns,
    "customer_unique_id",
    "customer_state",
    "purchase_year",
    "purchase_month",
    "item_count",
    "item_sales_cents",
    "freight_cents",
    "seller_count",
    "sole_seller_id",
    "review_score",
    "review_records",
    "eligible_delivery",
    "is_late",
    "delivery_days",
)
# Fact columns that no component or standard report reads.
DETAIL_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    "item_count",
    "freight_cents",
    "review_records",
)
# Order-level columns carried into the category fact.
CATEGORY_ORDER_COLUMNS = (
    "order_id",
    "purchase_year",
    "purchase_month",
    "customer_state",
    "order_status",
    "eligible_delivery",
    "is_late",
    "delivery_days",
    "review_score",
)

Step = Callable[[DataFrame, Tables], DataFrame]


def with_delivery_outcomes(orders: DataFrame) -> DataFrame:
    """Parse order timestamps and derive the delivery outcome columns. Other columns pass through.

    A delivery is eligible if the order is delivered and its timeline is complete and chronological.
    Lateness compares calendar dates, so any hour of the promised day is on time; the duration
    compares timestamps. Both are null for an ineligible order.
    """
    timeline_columns = (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    passthrough_columns = [
        quoted(column)
        for column in orders.columns
        if column not in (*timeline_columns, SHIPPED_AT)
    ]
    # Valid timestamps start with an ISO date, so dates are compared as strings, which is cheaper than casting.
    # `inline` blocks predicate pushdown past the parsing; otherwise each filter would parse the timestamps again.
    parsed = orders.selectExpr(
        *passthrough_columns,
        f"left({PURCHASED_AT}, 7) AS month_text",
        f"left({ESTIMATED_DELIVERY_AT}, 10) >= left({PURCHASED_AT}, 10) AS promised_ahead",
        f"left({DELIVERED_AT}, 10) > left({ESTIMATED_DELIVERY_AT}, 10) AS past_promise",
        f"{parse_time(SHIPPED_AT)} AS {SHIPPED_AT}",
        f"inline(array(struct({', '.join(f'{parse_time(name)} AS {name}' for name in timeline_columns)})))",
    )
    eligible = f"{DELIVERED} AND {DELIVERED_AT} >= {PURCHASED_AT} AND {ESTIMATED_DELIVERY_AT} IS NOT NULL AND promised_ahead"
    return parsed.selectExpr(
        "* EXCEPT (month_text, promised_ahead, past_promise)",
        f"if({PURCHASED_AT} IS NULL, NULL, left(month_text, 4)) AS purchase_year",
        f"if({PURCHASED_AT} IS NULL, NULL, month_text) AS purchase_month",
        f"if({eligible}, 1, 0) AS eligible_delivery",
        f"if({ELIGIBLE}, int(past_promise), NULL) AS is_late",
        f"if({ELIGIBLE}, {days_between(PURCHASED_AT, DELIVERED_AT)}, NULL) AS delivery_days",
    )


def parse_item_amounts(items: DataFrame) -> DataFrame:
    """Add `price_cents` and `freight_cents`, null where an amount is invalid.

    Loaded items already have both columns and are returned unchanged.
    """
    if ("price_cents", "bigint") in items.dtypes:
        return items
    amount_exprs = {
        "price_cents": parse_cents("price"),
        "freight_cents": parse_cents("freight_value"),
    }
    return items.withColumns({name: expr(sql) for name, sql in amount_exprs.items()})


def order_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate items to one row per order. `sole_seller_id` is the minimum seller ID, even for multi-seller orders."""
    totals = named_columns(
        item_count="count(*)",
        item_sales_cents="sum(price_cents)",
        freight_cents="sum(freight_cents)",
        # Unlike a distinct count, `collect_set` combines map-side and needs no second shuffle.
        seller_count="bigint(size(collect_set(seller_id)))",
        sole_seller_id="min(seller_id)",
    )
    return parse_item_amounts(items).groupBy("order_id").agg(*totals)


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Average review scores per order, so each order has equal weight regardless of its review count."""
    totals = named_columns(
        review_score=f"avg({parse_score('review_score')})", review_records="count(*)"
    )
    return reviews.groupBy("order_id").agg(*totals)


def product_categories(sources: Tables) -> DataFrame:
    """Map each product to its English category name, falling back to the local name and then 'Unknown'."""
    translation = sources["category_translation"].select(
        *SOURCES["category_translation"].columns
    )
    return (
        sources["products"]
        .select("product_id", "product_category_name")
        .join(translation, "product_category_name", "left")
        .selectExpr(
            "product_id",
            "coalesce(product_category_name_english, product_category_name, 'Unknown') AS category",
        )
    )


def join_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    how: str,
    sources: Tables,
    child_table: str,
) -> DataFrame:
    """Join rows from the source `child_table` to `parent_df` on the parent's first column, salting hot keys."""
    join_key = parent_df.columns[0]
    hot_keys = hot_keys_for_join(
        sources[child_table], join_key, sources[SOURCES[child_table].parents[join_key]]
    )
    return salted_join(
        child_df, parent_df, join_key, how, hot_keys, SOURCES[child_table].key
    )


def join_seller(
    orders: DataFrame, sellers: DataFrame, how: str, sources: Tables
) -> DataFrame:
    """Join orders to `sellers` on its first column, salting the hot seller keys detected in the order items."""
    hot_keys = hot_keys_for_join(sources["order_items"], "seller_id", sellers)
    return salted_join(orders, sellers, sellers.columns[0], how, hot_keys, ["order_id"])


def with_customer(orders: DataFrame, sources: Tables) -> DataFrame:
    """Add the customer's unique ID and state, null for an unknown customer."""
    customers = sources["customers"].select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    return join_parent(orders, customers, "left", sources, "market_orders")


def with_items(orders: DataFrame, sources: Tables) -> DataFrame:
    """Add the item totals, null for an order without items."""
    return orders.join(order_item_totals(sources["order_items"]), "order_id", "left")


def with_reviews(orders: DataFrame, sources: Tables) -> DataFrame:
    """Add the mean review score and review count, null for an order without reviews."""
    return orders.join(
        order_review_totals(sources["order_reviews"]), "order_id", "left"
    )


def with_sole_seller(orders: DataFrame, sources: Tables) -> DataFrame:
    """Filter to single-seller orders and add the seller ID, sales and handoff deadline.

    Comparing the minimum and maximum seller IDs is cheaper than counting distinct sellers.
    Unknown sellers are filtered out by `join_known_sellers`, after aggregation.
    """
    totals = named_columns(
        sole_seller_id="min(seller_id)",
        last_seller_id="max(seller_id)",
        item_sales_cents="sum(price_cents)",
        handoff_deadline=f"max({parse_time('shipping_limit_date')})",
    )
    per_order = (
        parse_item_amounts(sources["order_items"]).groupBy("order_id").agg(*totals)
    )
    return orders.join(
        per_order.filter("sole_seller_id = last_seller_id").drop("last_seller_id"),
        "order_id",
    )


def with_categories(orders: DataFrame, sources: Tables) -> DataFrame:
    """Expand each order to one row per item category, with the order's sales in that category."""
    items = parse_item_amounts(sources["order_items"]).select(
        "order_id", "order_item_id", "product_id", "price_cents"
    )
    items_with_category = join_parent(
        items, product_categories(sources), "inner", sources, "order_items"
    )
    sales = items_with_category.groupBy("order_id", "category").agg(
        *named_columns(category_sales_cents="sum(price_cents)")
    )
    return orders.join(sales, "order_id")


def _seller_locations(sellers: DataFrame) -> DataFrame:
    return sellers.selectExpr(
        "seller_id AS sole_seller_id", "seller_city", "seller_state"
    )


def join_known_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Keep the aggregated rows whose `sole_seller_id` is a known seller, and add that seller's city and state."""
    return df.join(_seller_locations(sellers), "sole_seller_id")


def orders_with(sources: Tables, *steps: Step) -> DataFrame:
    """Derive delivery outcomes for all orders, then apply the given `with_*` steps."""
    derived_columns = [
        column
        for column in ORDER_FACT_COLUMNS
        if column not in SOURCES["market_orders"].columns
    ]
    orders = with_delivery_outcomes(
        sources["market_orders"].drop(*MERGE_COLUMNS, *derived_columns)
    )
    for step in steps:
        orders = step(orders, sources)
    return orders


def order_fact(sources: Tables) -> DataFrame:
    """Build the order fact: exactly one row per order, with customer, item totals, mean review and delivery outcome.

    Extra columns from the orders table follow the standard ones.
    """
    fact = orders_with(sources, with_customer, with_items, with_reviews)
    extra_columns = [
        quoted(name) for name in fact.columns if name not in ORDER_FACT_COLUMNS
    ]
    return fact.selectExpr(*ORDER_FACT_COLUMNS, *extra_columns)


def seller_fact(orders: DataFrame, sources: Tables) -> DataFrame:
    """Build the seller fact from the order fact's single-seller orders whose seller is known.

    Delivery time is recorded per order, so it cannot be attributed to one seller in a multi-seller order.
    """
    orders_with_location = join_seller(
        orders.filter(SINGLE_SELLER),
        _seller_locations(sources["sellers"]),
        "inner",
        sources,
    )
    return orders_with_location.selectExpr(
        *map(quoted, orders.columns), "seller_city", "seller_state"
    )


def category_fact(orders: DataFrame, sources: Tables) -> DataFrame:
    """Return one row per order and category. Sales are additive across categories; order counts are not."""
    return with_categories(orders.select(*CATEGORY_ORDER_COLUMNS), sources)
