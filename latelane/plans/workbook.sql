-- The analyst's standard questions, in Spark SQL, over the tables that `open_tables` names.
-- Each statement ends with a semicolon at the end of a line.

-- Orders per status.
SELECT order_status, count(*) AS orders
FROM order_fact
GROUP BY ALL
ORDER BY orders DESC, order_status;

-- The marketplace at a glance. Sales are item prices of delivered orders, without freight.
WITH totals AS (
    SELECT count(*) AS all_orders,
           count_if(order_status = 'delivered') AS delivered_orders,
           sum(item_sales_cents) FILTER (WHERE order_status = 'delivered') / 100D AS sales,
           count(item_sales_cents) FILTER (WHERE order_status = 'delivered') AS priced_orders,
           count(is_late) AS eligible_orders,
           sum(is_late) AS late_orders,
           avg(delivery_days) AS days
    FROM order_fact
)
SELECT all_orders,
       delivered_orders,
       sales AS delivered_item_sales_brl,
       try_divide(sales, priced_orders) AS item_aov_brl,
       eligible_orders,
       late_orders,
       try_divide(100D * late_orders, eligible_orders) AS late_pct,
       days AS avg_delivery_days
FROM totals;

-- Month by month. The first and last months are partial.
SELECT purchase_month,
       count(*) AS all_orders,
       sum(item_sales_cents) FILTER (WHERE order_status = 'delivered') / 100D AS sales_brl,
       avg(100D * is_late) AS late_pct
FROM order_fact
GROUP BY ALL
ORDER BY purchase_month;

-- Where the most customers are affected. `is_late` is null unless a delivery can be judged.
SELECT customer_state,
       count(is_late) AS eligible_orders,
       count_if(is_late = 1) AS late_orders,
       avg(100D * is_late) AS late_pct
FROM order_fact
GROUP BY ALL
HAVING eligible_orders >= 100
ORDER BY late_orders DESC, customer_state NULLS LAST;

-- The sellers to call first.
SELECT sole_seller_id,
       seller_city,
       seller_state,
       count(is_late) AS eligible_orders,
       count_if(is_late = 1) AS late_orders,
       avg(100D * is_late) AS late_pct
FROM seller_fact
GROUP BY ALL
HAVING eligible_orders >= 100
ORDER BY late_orders DESC, sole_seller_id
LIMIT 15;

-- The categories with the most late orders. An order counts in each of its categories.
SELECT category,
       count(is_late) AS eligible_orders,
       count_if(is_late = 1) AS late_orders,
       avg(100D * is_late) AS late_pct,
       sum(category_sales_cents) FILTER (WHERE order_status = 'delivered') / 100D AS sales_brl
FROM category_fact
GROUP BY ALL
HAVING eligible_orders >= 100
ORDER BY late_orders DESC, category
LIMIT 15;

-- How late and on-time orders are reviewed.
SELECT elt(is_late + 1, 'On time', 'Late') AS delivery_group,
       count(is_late) AS eligible_orders,
       count(review_score) AS reviewed_orders,
       avg(review_score) AS mean_order_review
FROM order_fact
WHERE is_late IS NOT NULL
GROUP BY ALL;

-- The fact has one row per order exactly if these two agree.
SELECT count(*) AS `rows`, count(DISTINCT order_id) AS distinct_orders
FROM order_fact;

-- Sellers ranked among their neighbours. Ranking each state's distinct counts keeps the window small.
WITH qualifying AS (
    SELECT sole_seller_id, seller_state, count_if(is_late = 1) AS late_orders, count(is_late) AS eligible_orders
    FROM seller_fact
    GROUP BY ALL
    HAVING eligible_orders >= 100
), ladder AS (
    SELECT seller_state AS state,
           late_orders AS rung,
           row_number() OVER (PARTITION BY seller_state ORDER BY late_orders DESC) AS state_rank
    FROM qualifying
    GROUP BY seller_state, late_orders
)
SELECT qualifying.*, state_rank
FROM qualifying JOIN ladder ON seller_state <=> state AND late_orders = rung
ORDER BY seller_state, state_rank, sole_seller_id;

-- Cancellations, out of all orders.
SELECT avg(if(order_status = 'canceled', 100D, 0D)) AS cancellation_pct
FROM order_fact;
