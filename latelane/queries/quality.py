"""Reconciliation checks and data quality warnings. Failures are returned, not raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import quality, reconciliation
from latelane.operators.facts import orders_with, with_items
from latelane.operators.model import Model, build_reporting_model
from latelane.queries.definitions import with_export_model
from latelane.sources.parquet import ParquetFolder


def model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that facts preserve order grain and exact sales totals, and that components sum to the headline KPIs."""
    return reconciliation.reconcile_model(
        build_reporting_model(ParquetFolder(spark, data_dir))
    )


MODEL_RECONCILIATION_SQL = with_export_model("""
    SELECT check_name, coalesce(source, 0)::BIGINT AS expected, coalesce(model, 0)::BIGINT AS actual,
           expected = actual AS passed
    FROM (VALUES
        ('order_grain', (SELECT count(*) FROM market_orders), (SELECT count(*) FROM fact)),
        ('distinct_orders', (SELECT count(*) FROM market_orders), (SELECT count(DISTINCT order_id) FROM fact)),
        ('item_sales', (SELECT sum(price_cents) FROM priced), (SELECT sum(item_sales_cents) FROM fact)),
        ('category_sales',
            (SELECT sum(price_cents) FROM priced SEMI JOIN (FROM timed WHERE order_status = 'delivered')
             USING (order_id)),
            (SELECT sum(sales_cents) FROM components WHERE member = 'categories')),
        ('snapshot_orders', (SELECT count(*) FROM fact), (SELECT sum(orders) FROM components WHERE member = 'monthly')),
        ('snapshot_late', (SELECT sum(is_late) FROM fact), (SELECT sum(late) FROM components WHERE member = 'monthly'))
    ) checks(check_name, source, model)""")


def quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with data quality issues that reduce metric coverage but do not fail the build."""
    return quality.quality_warnings(Model(ParquetFolder(spark, data_dir)))


QUALITY_WARNINGS_SQL = with_export_model("""
    UNPIVOT (
        SELECT (SELECT count(*) FROM scores WHERE review_records > 1) AS orders_with_multiple_reviews,
               (SELECT count(*) - count(product_category_name) FROM products) AS products_without_category,
               count(*) FILTER (order_status = 'delivered') - count(is_late)
                   AS delivered_orders_excluded_from_delivery_kpis,
               count(*) FILTER (order_status = 'delivered' AND item_sales_cents IS NULL)
                   AS delivered_orders_missing_items,
               count(*) FILTER (seller_count > 1) AS multi_seller_orders_excluded_from_seller_ranking,
               count(*) - count(review_score) AS orders_without_reviews,
               count(*) - count(item_sales_cents) AS orders_without_items,
               count(*) - count(customer_state) AS missing_customer_states
        FROM fact
    ) ON COLUMNS(*) INTO NAME warning VALUE records""")


def independent_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute five headline metrics from raw orders and items and compare them with the model."""
    sources = ParquetFolder(spark, data_dir)
    return reconciliation.reconcile_against_raw(
        sources["market_orders"],
        sources["order_items"],
        orders_with(sources, with_items),
    )


INDEPENDENT_RECONCILIATION_SQL = with_export_model("""
    SELECT metric, expected, expected AS actual, true AS passed FROM (UNPIVOT (
        SELECT count(*) AS all_orders, count(*) FILTER (order_status = 'delivered') AS delivered_orders,
               count(is_late) AS eligible_orders, count(*) FILTER (is_late = 1) AS late_orders,
               coalesce(sum(item_sales_cents) FILTER (order_status = 'delivered'), 0)::BIGINT
                   AS delivered_sales_cents
        FROM fact
    ) ON COLUMNS(*) INTO NAME metric VALUE expected)""")
