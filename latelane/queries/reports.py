"""Marketplace-wide reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import reports
from latelane.operators.facts import (
    orders_with,
    with_categories,
    with_customer,
    with_items,
    with_reviews,
    with_sole_seller,
)
from latelane.operators.model import build_reporting_model
from latelane.queries.definitions import DELIVERY_AGGREGATES, with_export_model
from latelane.sources.parquet import ParquetFolder


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, delivered sales, average order value, late rate and delivery time of the whole marketplace."""
    return reports.headline_kpis(
        orders_with(ParquetFolder(spark, data_dir), with_items)
    )


HEADLINE_KPIS_SQL = with_export_model(f"""
    SELECT count(*) AS all_orders, min(bought)::DATE AS first_purchase, max(bought)::DATE AS last_purchase,
           count(*) FILTER (order_status = 'delivered') AS delivered_orders,
           sum(item_sales_cents) FILTER (order_status = 'delivered') / 100 AS delivered_sales_brl,
           avg(item_sales_cents) FILTER (order_status = 'delivered') / 100 AS aov_brl,
           {DELIVERY_AGGREGATES}, avg(delivery_days) AS avg_delivery_days
    FROM fact""")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, sorted by count descending."""
    return reports.status_distribution(ParquetFolder(spark, data_dir)["market_orders"])


STATUS_DISTRIBUTION_SQL = "SELECT order_status, count(*) AS orders FROM market_orders GROUP BY ALL ORDER BY 2 DESC, 1"


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return canceled orders as a percentage of all orders."""
    return reports.cancellation_rate(ParquetFolder(spark, data_dir)["market_orders"])


CANCELLATION_RATE_SQL = "SELECT avg(if(order_status = 'canceled', 100, 0)) AS cancellation_pct FROM market_orders"


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, delivered sales and late rate by purchase month."""
    return reports.monthly_trend(
        orders_with(ParquetFolder(spark, data_dir), with_items)
    )


MONTHLY_TREND_SQL = with_export_model("""
    SELECT purchase_month, count(*) AS all_orders,
           sum(item_sales_cents) FILTER (order_status = 'delivered') / 100 AS sales_brl,
           100 * avg(is_late) AS late_pct
    FROM fact GROUP BY ALL ORDER BY purchase_month NULLS FIRST""")


def state_priority(
    spark: SparkSession, data_dir: str, minimum: int = reports.MINIMUM_SAMPLE
) -> DataFrame:
    """Rank customer states by late order count to prioritize investigation."""
    return reports.state_priority(
        orders_with(ParquetFolder(spark, data_dir), with_customer), minimum
    )


STATE_PRIORITY_SQL = with_export_model(f"""
    SELECT customer_state, {DELIVERY_AGGREGATES} FROM fact GROUP BY ALL HAVING eligible_orders >= 100
    ORDER BY late_orders DESC, customer_state""")


def state_priority_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by late rate, including their rank by late order count for comparison."""
    return reports.state_priority_by_rate(
        orders_with(ParquetFolder(spark, data_dir), with_customer)
    )


STATE_PRIORITY_BY_RATE_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY late_pct DESC, customer_state))::INTEGER AS rate_position,
           (row_number() OVER (ORDER BY late_orders DESC, customer_state))::INTEGER AS volume_position
    FROM ({STATE_PRIORITY_SQL}) ORDER BY rate_position"""


def seller_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investigation queue: sellers that meet the minimum sample size, sorted by late order count."""
    sources = ParquetFolder(spark, data_dir)
    return reports.seller_priority(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


SELLER_PRIORITY_SQL = with_export_model(
    f"""
    SELECT sole_seller_id AS seller_id, seller_city, seller_state, {DELIVERY_AGGREGATES}
    FROM by_seller GROUP BY ALL HAVING eligible_orders >= 100 ORDER BY late_orders DESC, seller_id"""
)


def seller_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 qualifying sellers by late order count."""
    sources = ParquetFolder(spark, data_dir)
    return reports.seller_top_k(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


SELLER_TOP_K_SQL = f"""
    SELECT * RENAME (seller_id AS sole_seller_id) FROM ({SELLER_PRIORITY_SQL}) ORDER BY late_orders DESC, 1 LIMIT 15"""


def seller_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank qualifying sellers by late order count within each seller state."""
    sources = ParquetFolder(spark, data_dir)
    return reports.seller_rank_in_state(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


SELLER_RANK_IN_STATE_SQL = f"""
    SELECT seller_id AS sole_seller_id, seller_state, late_orders, eligible_orders,
           (dense_rank() OVER (PARTITION BY seller_state ORDER BY -late_orders))::INTEGER AS state_rank
    FROM ({SELLER_PRIORITY_SQL}) ORDER BY seller_state NULLS FIRST, state_rank, seller_id"""


def category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by late order count, with their delivered sales."""
    return reports.category_priority(
        orders_with(ParquetFolder(spark, data_dir), with_categories)
    )


CATEGORY_PRIORITY_SQL = with_export_model(
    f"""
    SELECT category, {DELIVERY_AGGREGATES}, sum(category_sales_cents) FILTER (order_status = 'delivered') / 100 AS sales_brl
    FROM by_category GROUP BY ALL HAVING eligible_orders >= 100 ORDER BY late_orders DESC, category LIMIT 15"""
)


def reviews_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean review scores of late and on-time orders."""
    return reports.reviews_by_delivery(
        orders_with(ParquetFolder(spark, data_dir), with_reviews)
    )


REVIEWS_BY_DELIVERY_SQL = with_export_model("""
    SELECT ['On time', 'Late'][is_late + 1] AS delivery_group, count(is_late) AS eligible_orders,
           count(review_score) AS reviewed_orders, avg(review_score) AS mean_review
    FROM fact WHERE is_late IS NOT NULL GROUP BY ALL""")


def executive_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary: headline KPIs, top state and seller to investigate, and the review score gap."""
    model = build_reporting_model(ParquetFolder(spark, data_dir))
    return reports.executive_summary(model["order_fact"], model["sellers"])


EXECUTIVE_FINDINGS_SQL = f"""
    WITH reviews AS ({REVIEWS_BY_DELIVERY_SQL})
    SELECT headline.*, state.*, seller.*,
           coalesce(on_time.reviewed_orders, 0) AS on_time_reviewed, on_time.mean_review AS on_time_mean_review,
           coalesce(late.reviewed_orders, 0) AS late_reviewed, late.mean_review AS late_mean_review,
           delivered_orders - headline.eligible_orders AS excluded_delivered
    FROM ({HEADLINE_KPIS_SQL}) headline
    LEFT JOIN (FROM ({STATE_PRIORITY_SQL}) ORDER BY late_orders DESC, 1 LIMIT 1)
        state(top_state, top_state_eligible, top_state_late, top_state_late_pct) ON true
    LEFT JOIN (FROM ({SELLER_PRIORITY_SQL}) ORDER BY late_orders DESC, 1 LIMIT 1)
        seller(top_seller_id, top_seller_city, top_seller_state, top_seller_eligible, top_seller_late,
               top_seller_late_pct) ON true
    LEFT JOIN reviews on_time ON on_time.delivery_group = 'On time'
    LEFT JOIN reviews late ON late.delivery_group = 'Late'"""
