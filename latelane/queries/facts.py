"""Queries for the fact tables and their additive aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import components, facts
from latelane.operators.facts import (
    orders_with,
    with_customer,
    with_items,
    with_reviews,
    with_sole_seller,
)
from latelane.operators.frames import union_all
from latelane.queries.definitions import (
    fact_rows_sql,
    with_export_model,
    parse_cents_sql,
)
from latelane.sources.parquet import ParquetFolder


def money_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse item amounts from the export and the feed into exact cents. Invalid amounts become null."""
    sources = ParquetFolder(spark, data_dir)
    items = union_all(
        sources[name].selectExpr(
            f"'{origin}' AS origin",
            "order_id",
            "order_item_id",
            "price",
            "freight_value",
        )
        for origin, name in (("export", "order_items"), ("feed", "item_feed"))
    )
    return facts.parse_item_amounts(items).selectExpr(
        "*", "price_cents IS NOT NULL AND freight_cents IS NOT NULL AS valid"
    )


MONEY_TO_CENTS_SQL = f"""
    SELECT origin, order_id, order_item_id, price, freight_value,
           {parse_cents_sql("price")} AS price_cents, {parse_cents_sql("freight_value")} AS freight_cents,
           price_cents IS NOT NULL AND freight_cents IS NOT NULL AS valid
    FROM (SELECT *, 'export' AS origin FROM order_items UNION ALL BY NAME SELECT *, 'feed' AS origin FROM item_feed)"""


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's eligibility for delivery metrics, late flag and delivery time."""
    return orders_with(ParquetFolder(spark, data_dir)).select(
        "order_id",
        "purchase_year",
        "purchase_month",
        "eligible_delivery",
        "is_late",
        "delivery_days",
    )


DELIVERY_OUTCOMES_SQL = with_export_model(
    "SELECT order_id, purchase_year, purchase_month, eligible_delivery, is_late, delivery_days FROM fact"
)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items to one row per order, with exact sales and freight totals and the distinct seller count."""
    return facts.order_item_totals(ParquetFolder(spark, data_dir)["order_items"])


ORDER_ITEM_TOTALS_SQL = with_export_model("FROM baskets")


def order_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews to one mean score per order."""
    return facts.order_review_totals(ParquetFolder(spark, data_dir)["order_reviews"])


ORDER_REVIEW_TOTALS_SQL = with_export_model(
    "SELECT order_id, mean_score AS review_score, review_records FROM scores"
)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to its reporting category."""
    return facts.product_categories(ParquetFolder(spark, data_dir))


PRODUCT_CATEGORIES_SQL = with_export_model("FROM labels")


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main fact table: each order with its customer, item totals, mean review score and delivery outcome."""
    return facts.order_fact(ParquetFolder(spark, data_dir))


ORDER_FACT_SQL = with_export_model(fact_rows_sql("fact"))


def seller_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller fact table: single-seller orders joined with the seller's location."""
    sources = ParquetFolder(spark, data_dir)
    return facts.seller_fact(facts.order_fact(sources), sources)


SELLER_FACT_SQL = with_export_model(fact_rows_sql("by_seller"))


def category_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category fact table: sales per order and product category, with the order's delivery outcome."""
    sources = ParquetFolder(spark, data_dir)
    return facts.category_fact(
        orders_with(sources, with_customer, with_reviews), sources
    )


CATEGORY_FACT_SQL = with_export_model("FROM by_category")


def monthly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive counts and sums per purchase year, customer state and month."""
    sources = ParquetFolder(spark, data_dir)
    return components.monthly_components(
        orders_with(sources, with_customer, with_items, with_reviews)
    )


MONTHLY_COMPONENTS_SQL = with_export_model(
    "SELECT * EXCLUDE (member) FROM components WHERE member = 'monthly'"
)


def seller_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive counts and sums per purchase year, customer state and seller, over single-seller orders."""
    sources = ParquetFolder(spark, data_dir)
    orders = orders_with(sources, with_customer, with_sole_seller, with_reviews)
    return components.seller_components(orders, sources["sellers"])


SELLER_COMPONENTS_SQL = with_export_model(
    "SELECT * EXCLUDE (member) FROM components WHERE member = 'sellers'"
)


def category_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive counts and sums per purchase year, customer state and product category."""
    return components.category_components(category_fact(spark, data_dir))


CATEGORY_COMPONENTS_SQL = with_export_model(
    "SELECT * EXCLUDE (member) FROM components WHERE member = 'categories'"
)


def review_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive review counts and sums per purchase year, customer state and late flag."""
    return components.review_components(
        orders_with(ParquetFolder(spark, data_dir), with_customer, with_reviews)
    )


REVIEW_COMPONENTS_SQL = with_export_model("""
    SELECT purchase_year AS year, customer_state AS state, is_late, count(is_late) AS eligible,
           count(review_score) AS reviewed, sum(coalesce(review_score, 0)) AS review_sum
    FROM fact WHERE is_late IS NOT NULL GROUP BY ALL""")
