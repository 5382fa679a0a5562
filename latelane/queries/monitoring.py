"""Monitoring queries for late rate reliability and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import changes, monitoring
from latelane.operators.components import monthly_components
from latelane.operators.deliveries import latest_purchase_time
from latelane.operators.facts import orders_with, with_customer
from latelane.queries.definitions import DELIVERY_AGGREGATES, with_export_model
from latelane.sources.parquet import ParquetFolder
from latelane.sources.schemas import FEEDS


def delivery_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders excluded from the delivery metrics, by purchase month and reason."""
    return monitoring.delivery_exclusions(orders_with(ParquetFolder(spark, data_dir)))


DELIVERY_EXCLUSIONS_SQL = with_export_model(
    """
    SELECT purchase_month,
           CASE WHEN is_late IS NOT NULL THEN NULL WHEN bought IS NULL THEN 'unusable_purchase_time'
                WHEN arrived IS NULL THEN 'unusable_delivery_time' WHEN promised IS NULL THEN 'unusable_estimate'
                WHEN arrived < bought THEN 'delivered_before_purchase' ELSE 'promised_before_purchase' END AS reason,
           count(*) AS orders, 100 * count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS pct_of_delivered
    FROM fact WHERE order_status = 'delivered' GROUP BY 1, 2 QUALIFY reason IS NOT NULL"""
)


def late_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-case and worst-case late rate for each purchase month, given its open orders."""
    sources = ParquetFolder(spark, data_dir)
    return monitoring.late_rate_bounds(
        orders_with(sources), latest_purchase_time(sources["market_orders"])
    )


LATE_RATE_BOUNDS_SQL = with_export_model("""
    SELECT purchase_month, count(is_late) AS eligible_orders, count(*) FILTER (is_late = 1) AS late_orders,
           count(overdue) AS open_orders, count(*) FILTER (overdue = 1) AS overdue_orders,
           100 * avg(is_late) AS late_pct, 100 * avg(coalesce(is_late, overdue)) AS best_late_pct,
           100 * avg(if(overdue IS NULL, is_late, 1)) AS worst_late_pct
    FROM (
        SELECT *, CASE WHEN order_status IN ('processing', 'shipped') AND promised::DATE >= bought::DATE
                       THEN (promised::DATE < (max(bought) OVER ())::DATE)::INTEGER END AS overdue
        FROM fact WHERE bought IS NOT NULL
    ) GROUP BY ALL""")


def late_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month late rate change into destination mix and performance effects."""
    return monitoring.decompose_late_rate_change(
        monthly_components(orders_with(ParquetFolder(spark, data_dir), with_customer))
    )


LATE_RATE_CHANGE_SQL = with_export_model(
    """
    WITH cells AS (
        SELECT purchase_month, 12 * year(min(bought)) + month(min(bought)) AS number, customer_state,
               100 * avg(is_late) AS rate, count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS share
        FROM fact WHERE is_late IS NOT NULL GROUP BY purchase_month, customer_state
    ), months AS (
        SELECT purchase_month, number, sum(rate * share) AS rate FROM cells GROUP BY ALL
    ), performance AS (
        SELECT a.number, sum((a.rate - b.rate) * (a.share + b.share) / 2) AS effect
        FROM cells a JOIN cells b ON a.number = b.number + 1 AND a.customer_state IS NOT DISTINCT FROM b.customer_state
        GROUP BY ALL
    )
    SELECT a.purchase_month, a.rate AS late_pct, b.rate AS previous_late_pct,
           a.rate - b.rate - coalesce(effect, 0) AS mix_effect, coalesce(effect, 0) AS performance_effect
    FROM months a JOIN months b ON a.number = b.number + 1 LEFT JOIN performance ON performance.number = a.number"""
)


def late_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly late rates per customer state, flagging spikes above the trailing 13-week baseline."""
    return monitoring.detect_late_rate_spikes(
        orders_with(ParquetFolder(spark, data_dir), with_customer)
    )


LATE_RATE_SPIKES_SQL = with_export_model(f"""
    WITH weeks AS (
        SELECT customer_state, date_trunc('week', bought)::DATE AS week_start, {DELIVERY_AGGREGATES}
        FROM fact GROUP BY ALL HAVING eligible_orders >= 30
    ), compared AS (
        SELECT weeks.*, count(is_late) AS baseline_orders, 100 * avg(is_late) AS baseline_late_pct
        FROM weeks JOIN fact ON weeks.customer_state IS NOT DISTINCT FROM fact.customer_state
            AND week_start - bought::DATE BETWEEN 1 AND 91
        GROUP BY ALL HAVING baseline_orders >= 30
    )
    SELECT *, (acos(1 - late_pct / 50) - acos(1 - baseline_late_pct / 50))
              / sqrt(1 / eligible_orders + 1 / baseline_orders) AS z_score, z_score >= 3 AS is_spike
    FROM compared""")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, replay counts and reporting delay per feed and arrival date."""
    tables = ParquetFolder(spark, data_dir)
    return changes.feed_health({feed: tables[feed] for feed in FEEDS})


FEED_HEALTH_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed_name, received_at::DATE AS day, count(DISTINCT message_id) AS messages,
               count(*) - messages AS replays,
               count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 1 DAY) AS delayed_messages,
               max(epoch_us(received_at) - epoch_us(changed_at)) / 864e8 AS longest_delay_days
        FROM {feed} GROUP BY 2"""
    for feed in FEEDS
)
