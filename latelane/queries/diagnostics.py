"""Diagnostic queries for shipping lanes, sellers, delivery estimates, customers and the order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import customers, deliveries, seller_network, sellers
from latelane.operators.facts import (
    orders_with,
    with_customer,
    with_reviews,
    with_sole_seller,
)
from latelane.queries.definitions import (
    DELIVERY_AGGREGATES,
    with_export_model,
    parse_timestamp_sql,
)
from latelane.sources.parquet import ParquetFolder


def lane_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery metrics by lane (seller state to customer state) to find those with the most late orders."""
    sources = ParquetFolder(spark, data_dir)
    return sellers.lane_priority(
        orders_with(sources, with_customer, with_sole_seller), sources["sellers"]
    )


LANE_PRIORITY_SQL = with_export_model(f"""
    SELECT seller_state, customer_state, {DELIVERY_AGGREGATES}, avg(delivery_days) AS avg_delivery_days
    FROM by_seller GROUP BY ALL HAVING eligible_orders >= 30""")


def promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised against actual delivery times per state, and the shift that would keep 95% on time."""
    return deliveries.promise_accuracy(
        orders_with(ParquetFolder(spark, data_dir), with_customer)
    )


PROMISE_ACCURACY_SQL = with_export_model("""
    SELECT customer_state, count(*) AS eligible_orders, avg(promise) AS mean_promised_days,
           avg(actual) AS mean_actual_days,
           list(actual ORDER BY actual)[(50 * count(*) + 99) // 100]::INTEGER AS p50_actual_days,
           list(actual ORDER BY actual)[(90 * count(*) + 99) // 100]::INTEGER AS p90_actual_days,
           list_sort(list(actual - promise))[(95 * count(*) + 99) // 100]::INTEGER AS p95_delay_days
    FROM (SELECT *, promised::DATE - bought::DATE AS promise, arrived::DATE - bought::DATE AS actual FROM fact)
    WHERE is_late IS NOT NULL GROUP BY customer_state HAVING count(*) >= 100""")


def seller_handoff_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's mean dispatch and transit times, and count late orders with a missed handoff deadline."""
    sources = ParquetFolder(spark, data_dir)
    return sellers.handoff_breakdown(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


SELLER_HANDOFF_BREAKDOWN_SQL = with_export_model(
    f"""
    SELECT sole_seller_id AS seller_id, count(*) AS orders,
           avg(epoch_us(handed_off) - epoch_us(bought)) / 864e8 AS mean_dispatch_days,
           avg(epoch_us(arrived) - epoch_us(handed_off)) / 864e8 AS mean_transit_days,
           count(*) FILTER (handed_off > deadline) AS missed_deadline, sum(is_late)::BIGINT AS late_orders,
           count(*) FILTER (handed_off > deadline AND is_late = 1) AS late_after_missed
    FROM by_seller
    JOIN (SELECT order_id, max({parse_timestamp_sql("shipping_limit_date")}) AS deadline FROM order_items GROUP BY ALL)
        USING (order_id)
    WHERE is_late IS NOT NULL AND handed_off BETWEEN bought AND arrived GROUP BY ALL HAVING count(*) >= 30"""
)


def seller_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's observed and expected late orders, adjusting for destination state and purchase month."""
    sources = ParquetFolder(spark, data_dir)
    return sellers.mix_adjusted_late_ratio(
        orders_with(sources, with_customer, with_sole_seller), sources["sellers"]
    )


SELLER_MIX_ADJUSTED_SQL = with_export_model("""
    SELECT sole_seller_id AS seller_id, count(*) AS eligible_orders, sum(is_late)::BIGINT AS late_orders,
           sum(rate) AS expected_late, sum(is_late) / nullif(sum(rate), 0) AS late_ratio
    FROM (SELECT *, avg(is_late) OVER (PARTITION BY customer_state, purchase_month) AS rate FROM by_seller)
    WHERE is_late IS NOT NULL GROUP BY ALL HAVING count(*) >= 30""")


def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling 90-day late rate by delivery date to detect declining performance."""
    sources = ParquetFolder(spark, data_dir)
    return sellers.rolling_late_rate(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


SELLER_ROLLING_LATE_RATE_SQL = with_export_model("""
    SELECT seller_id, delivery_date, count(is_late) AS eligible_90d, sum(is_late)::BIGINT AS late_90d,
           100 * avg(is_late) AS late_pct_90d
    FROM (SELECT DISTINCT sole_seller_id AS seller_id, arrived::DATE AS delivery_date
          FROM by_seller WHERE is_late IS NOT NULL)
    JOIN by_seller ON sole_seller_id = seller_id AND delivery_date - arrived::DATE BETWEEN 0 AND 89
    GROUP BY ALL""")


def late_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by late single-seller orders and compute their cumulative share (Pareto analysis)."""
    sources = ParquetFolder(spark, data_dir)
    return sellers.late_concentration(
        orders_with(sources, with_sole_seller), sources["sellers"]
    )


LATE_CONCENTRATION_SQL = with_export_model("""
    SELECT *, row_number() OVER worst AS "position", (sum(late_orders) OVER worst)::BIGINT AS cumulative_late,
           100 * sum(late_orders) OVER worst / sum(late_orders) OVER () AS cumulative_pct
    FROM (SELECT sole_seller_id AS seller_id, count(*) AS late_orders FROM by_seller WHERE is_late = 1 GROUP BY ALL)
    WINDOW worst AS (ORDER BY late_orders DESC, seller_id)""")


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sellers linked by shared orders, and count the late orders in each."""
    sources = ParquetFolder(spark, data_dir)
    return seller_network.seller_groups(orders_with(sources), sources["order_items"])


SELLER_GROUPS_SQL = with_export_model("""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.seller_id AS here, b.seller_id AS there
        FROM order_items a JOIN order_items b USING (order_id) WHERE a.seller_id <> b.seller_id
    ), reached(seller_id, origin) AS (
        SELECT DISTINCT seller_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
        UNION SELECT there, origin FROM reached JOIN links ON here = seller_id WHERE origin < there
    ), members AS (
        SELECT seller_id, min(origin) AS group_id FROM reached GROUP BY ALL
    )
    FROM members JOIN (
        SELECT group_id, count(DISTINCT seller_id) AS group_size, count(*) FILTER (is_late = 1) AS group_late_orders,
               count(*) FILTER (is_late = 1 AND seller_count > 1) AS group_shared_late_orders
        FROM members LEFT JOIN fact ON sole_seller_id = seller_id GROUP BY ALL
    ) USING (group_id)""")


def review_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay bucket."""
    return deliveries.review_by_delay(
        orders_with(ParquetFolder(spark, data_dir), with_reviews)
    )


REVIEW_BY_DELAY_SQL = with_export_model(
    """
    SELECT CASE WHEN delay > 14 THEN '15+' WHEN delay > 7 THEN '8-14' WHEN delay > 3 THEN '4-7'
                WHEN delay > 0 THEN '1-3' ELSE 'on_time' END AS delay_band,
           count(*) AS eligible_orders, count(review_score) AS reviewed_orders, avg(review_score) AS mean_review,
           100 * avg((review_score <= 2)::INTEGER) AS low_review_pct
    FROM (SELECT *, arrived::DATE - promised::DATE AS delay FROM fact WHERE is_late IS NOT NULL) GROUP BY ALL"""
)


def repeat_purchase_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 180-day repeat purchase rates after late and on-time first deliveries."""
    sources = ParquetFolder(spark, data_dir)
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    return customers.repeat_purchase_after_delay(
        orders_with(sources, with_customer), as_of
    )


REPEAT_PURCHASE_AFTER_DELAY_SQL = with_export_model("""
    WITH firsts AS (
        FROM fact WHERE customer_unique_id IS NOT NULL AND bought IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) = 1
    ), people AS (
        SELECT is_late, EXISTS (
            FROM fact later WHERE later.customer_unique_id = firsts.customer_unique_id
            AND later.bought > firsts.arrived AND later.bought <= firsts.arrived + INTERVAL 180 DAYS) AS came_back
        FROM firsts WHERE is_late IS NOT NULL AND arrived + INTERVAL 180 DAYS <= (SELECT max(bought) FROM fact)
    )
    SELECT ['On time', 'Late'][is_late + 1] AS delivery_group, count(*) AS customers,
           count(*) FILTER (came_back) AS returned, 100 * avg(came_back::INTEGER) AS return_pct
    FROM people GROUP BY ALL""")


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    return customers.cohorts(orders_with(ParquetFolder(spark, data_dir), with_customer))


CUSTOMER_COHORTS_SQL = with_export_model(
    """
    WITH people AS (
        SELECT customer_unique_id, min(bought) AS joined, min(purchase_month) AS cohort_month,
               count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
        FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
    )
    SELECT cohort_month, date_diff('month', joined, bought)::INTEGER AS months_since, count(*) AS orders,
           count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
           100 * active_customers / cohort_size AS retention_pct
    FROM fact JOIN people USING (customer_unique_id) WHERE bought IS NOT NULL GROUP BY 1, 2, 5"""
)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day per customer state."""
    sources = ParquetFolder(spark, data_dir)
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    return deliveries.daily_backlog(orders_with(sources, with_customer), as_of)


DAILY_BACKLOG_SQL = with_export_model("""
    SELECT customer_state, day, count(*) AS open_orders, count(*) FILTER (promised::DATE <= day) AS overdue_orders
    FROM (
        SELECT *, unnest(generate_series(
            bought::DATE,
            least(if(is_late IS NULL, NULL, arrived::DATE - 1), (SELECT max(bought)::DATE FROM fact)),
            INTERVAL 1 DAY))::DATE AS day
        FROM fact
        WHERE is_late IS NOT NULL OR (order_status IN ('processing', 'shipped') AND promised IS NOT NULL)
    ) GROUP BY ALL""")


def delivery_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's share of orders delivered within N days (Kaplan-Meier), right-censoring open orders."""
    sources = ParquetFolder(spark, data_dir)
    as_of = deliveries.latest_purchase_time(sources["market_orders"])
    return deliveries.delivery_survival(orders_with(sources, with_customer), as_of)


DELIVERY_SURVIVAL_SQL = with_export_model("""
    SELECT *, 100 * (1 - product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY wait_days))
                  AS delivered_pct
    FROM (
        SELECT DISTINCT customer_state, wait_days,
               count(*) OVER (PARTITION BY customer_state ORDER BY wait_days DESC) AS at_risk,
               count(is_late) OVER (PARTITION BY customer_state, wait_days) AS delivered
        FROM (
            SELECT *, (if(is_late IS NULL, max(bought) OVER (), arrived)::DATE - bought::DATE)::INTEGER AS wait_days
            FROM fact
        ) WHERE is_late IS NOT NULL OR order_status IN ('processing', 'shipped') AND bought IS NOT NULL
    ) WHERE delivered > 0""")
