"""Streaming queries. Each runs a job over all available input, then reads its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators.facts import product_categories
from latelane.queries.definitions import (
    latest_rows_sql,
    with_export_model,
    parse_cents_sql,
    parse_timestamp_sql,
)
from latelane.session import new_work_dir
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import get_live_release
from latelane.streaming import items, landing, orders, reviews

_NEWEST_ORDERS = latest_rows_sql(
    "FROM order_feed WHERE order_id IS NOT NULL", "order_id"
)


def _delivery_outcomes_sql(rows: str) -> str:
    return f"""
        SELECT *, {parse_timestamp_sql("order_purchase_timestamp")} AS bought,
               {parse_timestamp_sql("order_delivered_customer_date")} AS arrived,
               ({parse_timestamp_sql("order_estimated_delivery_date")})::DATE AS promised,
               CASE WHEN order_status = 'delivered' AND arrived >= bought AND promised >= bought::DATE
                    THEN (arrived::DATE > promised)::INTEGER END AS is_late
        FROM ({rows})"""


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload exactly once as it arrives, and count files and records per source."""
    output_dir = new_work_dir(spark, "landing")
    landing.ingest_files(
        ParquetFolder(spark, data_dir).stream("csv_files"), output_dir
    ).awaitTermination()
    return landing.landing_summary(get_live_release(spark, output_dir))


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed and return each order's current status and delivery outcome."""
    output_dir = new_work_dir(spark, "current-orders")
    orders.track_orders(
        ParquetFolder(spark, data_dir).stream("order_feed"), output_dir
    ).awaitTermination()
    return get_live_release(spark, output_dir)["current_orders"]


STREAM_ORDER_UPSERT_SQL = f"""
    SELECT order_id, message_id, changed_at, order_status, (is_late IS NOT NULL)::INTEGER AS eligible_delivery,
           is_late, if(is_late IS NULL, NULL, (epoch_us(arrived) - epoch_us(bought)) / 864e8) AS delivery_days
    FROM ({_delivery_outcomes_sql(_NEWEST_ORDERS)})"""


def stream_state_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rates per customer state, initialized from the export and updated from the order feed."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "state-rates")
    orders.track_state_late_rates(
        tables.stream("order_feed"),
        output_dir,
        tables["market_orders"],
        tables["customers"],
        tables["customer_feed"],
    ).awaitTermination()
    return get_live_release(spark, output_dir)["state_late_rates"]


STREAM_STATE_LATE_RATES_SQL = f"""
    SELECT customer_state, count(*) AS orders, count(is_late) AS eligible_orders,
           count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS late_pct
    FROM ({_delivery_outcomes_sql(latest_rows_sql("FROM market_orders UNION ALL BY NAME FROM order_feed", "order_id"))})
    LEFT JOIN ({latest_rows_sql("FROM customers UNION ALL BY NAME FROM customer_feed", "customer_id")})
        USING (customer_id)
    WHERE order_id IS NOT NULL GROUP BY ALL"""


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct order messages, and those received over a day late, by event date and status."""
    output_dir = new_work_dir(spark, "daily-counts")
    orders.count_daily_statuses(
        ParquetFolder(spark, data_dir).stream("order_feed"), output_dir
    ).awaitTermination()
    return get_live_release(spark, output_dir)["daily_status_counts"]


STREAM_DAILY_STATUS_COUNTS_SQL = """
    SELECT changed_at::DATE AS day, order_status, count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 1 DAY) AS delayed_messages
    FROM order_feed GROUP BY ALL"""


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders past their estimated delivery date, for proactive delay notifications."""
    output_dir = new_work_dir(spark, "overdue")
    orders.track_overdue_orders(
        ParquetFolder(spark, data_dir).stream("order_feed"), output_dir
    ).awaitTermination()
    return get_live_release(spark, output_dir)["overdue_alerts"]


STREAM_OVERDUE_ALERTS_SQL = f"""
    SELECT order_id, customer_id, order_status, promised AS estimated_date, (today - promised)::INTEGER AS days_overdue
    FROM (SELECT *, (max(changed_at) OVER ())::DATE AS today FROM ({_delivery_outcomes_sql(_NEWEST_ORDERS)}))
    WHERE order_status IN ('processing', 'shipped') AND promised < today"""


def stream_late_review_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join late deliveries to low-score reviews of the same order within a week to identify customer care cases."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "care-cases")
    reviews.match_late_reviews(
        tables.stream("order_feed"), tables.stream("review_feed"), output_dir
    ).awaitTermination()
    return get_live_release(spark, output_dir)["late_review_matches"]


STREAM_LATE_REVIEW_MATCHES_SQL = f"""
    SELECT DISTINCT delivery.message_id AS order_message_id, review.message_id AS review_message_id, order_id,
           try_cast(review_score AS INTEGER) AS review_score, (arrived::DATE - promised)::INTEGER AS days_late
    FROM ({_delivery_outcomes_sql("FROM order_feed")}) delivery JOIN review_feed review USING (order_id)
    WHERE is_late = 1 AND review.review_score IN ('1', '2')
      AND review.changed_at BETWEEN delivery.changed_at - INTERVAL 7 DAYS AND delivery.changed_at + INTERVAL 7 DAYS"""


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item count and value per category from the item feed, with corrections applied."""
    tables = ParquetFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "category-sales")
    item_stream = tables.stream("item_feed")
    categories = product_categories(tables)
    items.track_category_sales(
        item_stream, categories, output_dir, arrived=tables["item_feed"]
    ).awaitTermination()
    return get_live_release(spark, output_dir)["category_sales"]


_SOUND_ITEMS = f"""
    SELECT *, {parse_cents_sql("price")} AS price_paid, {parse_cents_sql("freight_value")} AS freight_paid
    FROM item_feed JOIN labels USING (product_id)
    WHERE order_id || order_item_id IS NOT NULL AND price_paid + freight_paid IS NOT NULL"""
STREAM_CATEGORY_SALES_SQL = with_export_model(f"""
    SELECT category, count(*) AS item_count, sum(price_paid)::BIGINT AS price_cents,
           sum(freight_paid)::BIGINT AS freight_cents
    FROM ({latest_rows_sql(_SOUND_ITEMS, "order_id, order_item_id")}) GROUP BY ALL""")
