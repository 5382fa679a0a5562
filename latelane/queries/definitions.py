"""DuckDB SQL definition of the data model: the common table expressions (CTEs) shared by the SQL queries."""

from __future__ import annotations

from latelane.sources.schemas import SOURCES


def parse_timestamp_sql(column: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d([ T]{time_pattern})?') AND {column} >= '0001'
        THEN try_cast({column} AS TIMESTAMP) END"""


def parse_cents_sql(column: str) -> str:
    amount = f"try_cast(trim({column}) AS DECIMAL(34, 18))"
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND {amount} >= 0 AND {amount} = round({amount}, 2) THEN ({amount} * 100)::BIGINT END"""


VALID_SCORE = "review_score IN ('1', '2', '3', '4', '5')"

_MODEL_CTES = f"""
timed AS (
    SELECT order_id, customer_id, order_status,
           {parse_timestamp_sql("order_purchase_timestamp")} AS bought,
           {parse_timestamp_sql("order_delivered_carrier_date")} AS handed_off,
           {parse_timestamp_sql("order_delivered_customer_date")} AS arrived,
           {parse_timestamp_sql("order_estimated_delivery_date")} AS promised,
           coalesce(order_status = 'delivered' AND arrived >= bought AND promised::DATE >= bought::DATE, false)
               AS judged
    FROM current_market_orders
), priced AS (
    SELECT *, {parse_cents_sql("price")} AS price_cents, {parse_cents_sql("freight_value")} AS freight_cents
    FROM current_order_items
), baskets AS (
    SELECT order_id, count(*) AS item_count, sum(price_cents)::BIGINT AS item_sales_cents,
           sum(freight_cents)::BIGINT AS freight_cents, count(DISTINCT seller_id) AS seller_count,
           min(seller_id) AS sole_seller_id
    FROM priced GROUP BY ALL
), scores AS (
    SELECT order_id, count(*) AS review_records,
           avg(try_cast(review_score AS INTEGER)) FILTER ({VALID_SCORE}) AS mean_score
    FROM current_order_reviews GROUP BY ALL
), fact AS (
    SELECT timed.* EXCLUDE (judged), customer_unique_id, customer_state,
           left(bought::VARCHAR, 4) AS purchase_year, left(bought::VARCHAR, 7) AS purchase_month,
           baskets.* EXCLUDE (order_id), mean_score AS review_score, review_records,
           judged::INTEGER AS eligible_delivery,
           CASE WHEN judged THEN (arrived::DATE > promised::DATE)::INTEGER END AS is_late,
           CASE WHEN judged THEN (epoch_us(arrived) - epoch_us(bought)) / 864e8 END AS delivery_days
    FROM timed
    LEFT JOIN current_customers ON current_customers.customer_id = timed.customer_id
    LEFT JOIN baskets ON baskets.order_id = timed.order_id
    LEFT JOIN scores ON scores.order_id = timed.order_id
), by_seller AS (
    SELECT fact.*, seller_city, seller_state FROM fact, sellers WHERE seller_id = sole_seller_id AND seller_count = 1
), labels AS (
    SELECT product_id, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
), by_category AS (
    SELECT order_id, purchase_year, purchase_month, customer_state, order_status, eligible_delivery, is_late,
           delivery_days, review_score, category, sum(price_cents)::BIGINT AS category_sales_cents
    FROM fact JOIN priced USING (order_id) JOIN labels USING (product_id)
    GROUP BY ALL
), components AS (
    SELECT member, purchase_year AS year, customer_state AS state, label, count(*) AS orders,
           count(*) FILTER (order_status = 'delivered') AS delivered,
           count(cents) FILTER (order_status = 'delivered') AS sales_orders,
           coalesce(sum(cents) FILTER (order_status = 'delivered'), 0)::BIGINT AS sales_cents,
           count(is_late) AS eligible, count(*) FILTER (is_late = 1) AS late,
           coalesce(sum(delivery_days), 0) AS days_sum,
           coalesce(sum(review_score) FILTER (is_late IS NOT NULL), 0) AS review_sum,
           count(review_score) FILTER (is_late IS NOT NULL) AS reviewed
    FROM (
        SELECT *, 'monthly' AS member, purchase_month AS label, item_sales_cents AS cents FROM fact
        UNION ALL BY NAME
        SELECT *, 'sellers' AS member, sole_seller_id AS label, item_sales_cents AS cents FROM by_seller
        UNION ALL BY NAME
        SELECT *, 'categories' AS member, category AS label, category_sales_cents AS cents FROM by_category
    ) GROUP BY ALL
)"""


def _known(column: str, table: str, validated_feed: str | None = None) -> str:
    feed_keys_sql = (
        f"UNION SELECT {column} FROM {validated_feed} WHERE reason IS NULL"
        if validated_feed
        else ""
    )
    return (
        f"coalesce({column} IN (SELECT {column} FROM {table} {feed_keys_sql}), false)"
    )


VALIDATED_FEED_CTES = f"""
judged_customer_feed AS (
    SELECT DISTINCT *, CASE WHEN customer_id IS NULL THEN 'null_key' END AS reason FROM customer_feed
), judged_order_feed AS (
    SELECT DISTINCT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN {parse_timestamp_sql("order_purchase_timestamp")} IS NULL THEN 'bad_value'
        WHEN NOT {_known("customer_id", "customers", "judged_customer_feed")} THEN 'orphan' END AS reason
    FROM order_feed
), judged_item_feed AS (
    SELECT DISTINCT *, CASE
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        WHEN {parse_cents_sql("price")} IS NULL OR {parse_cents_sql("freight_value")} IS NULL THEN 'bad_value'
        WHEN NOT ({_known("order_id", "market_orders", "judged_order_feed")}
            AND {_known("product_id", "products")} AND {_known("seller_id", "sellers")}) THEN 'orphan'
        END AS reason
    FROM item_feed
), judged_review_feed AS (
    SELECT DISTINCT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN NOT coalesce({VALID_SCORE}, false) THEN 'bad_value'
        WHEN NOT {_known("order_id", "market_orders", "judged_order_feed")} THEN 'orphan' END AS reason
    FROM review_feed
)"""


def latest_rows_sql(query: str, key: str) -> str:
    """Build SQL that keeps the latest row of `query` per key. Export rows have no `changed_at` and rank last."""
    order_by = "changed_at DESC NULLS LAST, message_id DESC"
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _merged_source_sql(name: str) -> str:
    source = SOURCES[name]
    union_sql = (
        f"FROM {name} UNION ALL BY NAME FROM judged_{source.feed} WHERE reason IS NULL"
    )
    return (
        latest_rows_sql(union_sql, ", ".join(source.key)) if source.key else union_sql
    )


_SOURCES_WITH_FEEDS = [name for name, source in SOURCES.items() if source.feed]


def with_export_model(query: str) -> str:
    """Wrap `query` with the model CTEs built from the export: `fact`, `by_seller`, `by_category` and `components`."""
    source_ctes = ", ".join(
        f"current_{name} AS (FROM {name})" for name in _SOURCES_WITH_FEEDS
    )
    return f"WITH {source_ctes}, {_MODEL_CTES} FROM ({query})"


def with_merged_model(query: str) -> str:
    """Wrap `query` with the model CTEs built from the export merged with all valid feed messages."""
    source_ctes = ", ".join(
        f"current_{name} AS ({_merged_source_sql(name)})"
        for name in _SOURCES_WITH_FEEDS
    )
    return f"WITH {VALIDATED_FEED_CTES}, {source_ctes}, {_MODEL_CTES} FROM ({query})"


def fact_rows_sql(table: str) -> str:
    """Build SQL that selects from `fact` or `by_seller`, renaming columns to match the stored fact tables."""
    return f"""SELECT * RENAME (bought AS order_purchase_timestamp, handed_off AS order_delivered_carrier_date,
        arrived AS order_delivered_customer_date, promised AS order_estimated_delivery_date) FROM {table}"""


def unpivot_metrics_sql(
    query: str, label_col: str | None, order_by: str = "NULL"
) -> str:
    """Build SQL that unpivots `query` to one row per metric, keeping each row's label and `order_by` position."""
    return f"""FROM (
        SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS "position", {label_col or "NULL"}::VARCHAR AS label,
               COLUMNS({f"* EXCLUDE ({label_col})" if label_col else "*"})::DOUBLE
        FROM ({query})
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE ("position", label))))"""


DELIVERY_AGGREGATES = """count(is_late) AS eligible_orders, sum(is_late)::BIGINT AS late_orders,
    100 * sum(is_late) / count(is_late) AS late_pct"""
