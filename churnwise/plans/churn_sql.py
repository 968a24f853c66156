"""Reference SQL (DuckDB dialect) for the churn reports and feature extract.

Each statement states, over the raw shop tables registered as views under
their own names, what the matching Spark job returns for an evaluation date
of 2024-12-01 (churn cutoff 2024-09-02 00:00). Tests compare the jobs with
these statements.
"""

CUSTOMER_ORDER_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE customer_id IS NOT NULL)
SELECT customer_id,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       max(order_date) AS last_order_date,
       CAST(sum(order_total) AS DOUBLE) / count(order_total) AS avg_order_value
FROM o GROUP BY customer_id
"""

_REPORT_SQL = """
WITH c AS (SELECT DISTINCT customer_id, country FROM customers),
o AS (SELECT DISTINCT * FROM customer_orders WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, count(order_id) AS n, max(order_date) AS last_order_date
      FROM o GROUP BY customer_id)
SELECT c.customer_id, c.country,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_orders,
       s.last_order_date,
       CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
"""

CHURN_REPORT_JOIN_FIRST_SQL = _REPORT_SQL.format(
    cond="s.last_order_date < TIMESTAMP '2024-09-02 00:00:00'")

CHURN_REPORT_PREAGGREGATED_SQL = _REPORT_SQL.format(
    cond="s.last_order_date IS NULL OR s.last_order_date < TIMESTAMP '2024-09-02 00:00:00'")

_COMPLETED_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
o AS (SELECT DISTINCT * FROM customer_orders
      WHERE status = 'completed' AND customer_id IS NOT NULL),
s AS (SELECT customer_id, count(order_id) AS n, max(order_date) AS last,
             CAST(sum(order_total) AS DOUBLE) / count(order_total) AS avg_value
      FROM o GROUP BY customer_id)
"""

CUSTOMER_FEATURES_SQL = _COMPLETED_STATS_SQL + """
SELECT c.customer_id, c.country,
       CASE WHEN regexp_full_match(c.signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(c.signup_date AS DATE) END AS signup_date,
       c.marketing_opt_in,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.avg_value, 0) AS DOUBLE) AS avg_order_value,
       CAST(coalesce(date_diff('day', CAST(s.last AS DATE), DATE '2024-12-01'), 0) AS INTEGER)
           AS days_since_last_order,
       CAST(CASE WHEN s.last IS NULL OR s.last < TIMESTAMP '2024-09-02 00:00:00'
                 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
"""

TRAINING_EXTRACT_SQL = _COMPLETED_STATS_SQL + """
SELECT c.customer_id, c.country,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.avg_value, 0) AS DOUBLE) AS avg_order_value,
       CAST(coalesce(CAST(trunc((epoch_us(TIMESTAMP '2024-12-01 00:00:00') - epoch_us(s.last))
                                / 86400000000.0) AS BIGINT), 0) AS INTEGER)
           AS days_since_last_order,
       CAST(CASE WHEN s.last IS NULL OR s.last < TIMESTAMP '2024-09-02 00:00:00'
                 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
ORDER BY c.customer_id LIMIT 100000
"""

RECENCY_DAYS_SQL = _COMPLETED_STATS_SQL + """
SELECT c.customer_id, s.last AS last_order_date,
       CAST(coalesce(date_diff('day', CAST(s.last AS DATE), DATE '2024-12-01'), 0) AS INTEGER)
           AS calendar_days,
       CAST(coalesce(CAST(trunc((epoch_us(TIMESTAMP '2024-12-01 00:00:00') - epoch_us(s.last))
                                / 86400000000.0) AS BIGINT), 0) AS INTEGER) AS elapsed_days
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
"""

CHURN_LABEL_COMPARISON_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customers),
o AS (SELECT DISTINCT * FROM customer_orders WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, max(order_date) AS last_any,
             max(CASE WHEN status = 'completed' THEN order_date END) AS last_completed
      FROM o GROUP BY customer_id),
l AS (SELECT
        CAST(CASE WHEN s.last_any < TIMESTAMP '2024-09-02 00:00:00' THEN 1 ELSE 0 END AS INTEGER)
            AS churned_join_first,
        CAST(CASE WHEN s.last_any IS NULL OR s.last_any < TIMESTAMP '2024-09-02 00:00:00'
                  THEN 1 ELSE 0 END AS INTEGER) AS churned_preaggregated,
        CAST(CASE WHEN s.last_completed IS NULL
                    OR s.last_completed < TIMESTAMP '2024-09-02 00:00:00'
                  THEN 1 ELSE 0 END AS INTEGER) AS churned_completed
      FROM c LEFT JOIN s ON c.customer_id = s.customer_id)
SELECT churned_join_first, churned_preaggregated, churned_completed,
       CAST(count(*) AS BIGINT) AS customers
FROM l GROUP BY ALL
"""

JOIN_CUSTOMER_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, country FROM customers),
o AS (SELECT DISTINCT * FROM customer_orders WHERE customer_id IS NOT NULL)
SELECT c.customer_id, c.country, o.order_id, o.order_date, o.status, o.order_total
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
"""

CHURN_RATE_BY_COUNTRY_SQL = "SELECT country, CAST(count(*) AS BIGINT) AS customers, " \
    "CAST(sum(churned) AS BIGINT) AS churned_customers, avg(CAST(churned AS DOUBLE)) AS churn_rate, " \
    "avg(CAST(total_orders AS DOUBLE)) AS avg_total_orders FROM (" + CUSTOMER_FEATURES_SQL + \
    ") GROUP BY country"

CATEGORY_SALES_SQL = """
SELECT p.category, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(20,2)) AS revenue
FROM order_items i JOIN (SELECT DISTINCT product_id, category FROM products) p
  ON i.product_id = p.product_id
GROUP BY p.category
"""

CHURN_RATE_BY_SIGNUP_COHORT_SQL = """
WITH never AS (
  SELECT DISTINCT customer_id FROM customers WHERE customer_id NOT IN (
    SELECT customer_id FROM customer_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND customer_id IS NOT NULL))
SELECT CAST(year(signup_date) AS INTEGER) AS signup_year,
       CAST(month(signup_date) AS INTEGER) AS signup_month,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       sum(churned) / count(*) AS churn_rate, CAST(count(n.customer_id) AS BIGINT) AS no_dated_order
FROM (""" + CUSTOMER_FEATURES_SQL + """) f LEFT JOIN never n ON f.customer_id = n.customer_id
GROUP BY ALL
"""

POINT_IN_TIME_FEATURES_SQL = """
WITH snapshots AS (SELECT CAST(DATE '2024-12-01' - d AS DATE) AS day
                   FROM (VALUES (90), (180), (270), (360)) t(d)),
c AS (SELECT DISTINCT customer_id, country, marketing_opt_in,
             CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(signup_date AS DATE) END AS signup_date FROM customers),
o AS (SELECT DISTINCT * FROM customer_orders WHERE status = 'completed' AND order_date IS NOT NULL)
SELECT s.day AS snapshot_date, c.customer_id, c.country, c.signup_date, c.marketing_opt_in,
       CAST(count(o.order_id) FILTER (o.order_date < s.day) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(o.order_total) FILTER (o.order_date < s.day) AS DOUBLE)
                / nullif(count(o.order_total) FILTER (o.order_date < s.day), 0), 0) AS avg_order_value,
       CAST(coalesce(date_diff('day', CAST(max(o.order_date) FILTER (o.order_date < s.day) AS DATE),
                               s.day), 0) AS INTEGER) AS days_since_last_order,
       CAST(CASE WHEN count(o.order_id) FILTER (o.order_date >= s.day AND o.order_date < s.day + 90) > 0
                 THEN 0 ELSE 1 END AS INTEGER) AS churned
FROM c CROSS JOIN snapshots s LEFT JOIN o ON o.customer_id = c.customer_id
WHERE c.signup_date IS NULL OR c.signup_date < s.day
GROUP BY s.day, c.customer_id, c.country, c.signup_date, c.marketing_opt_in
"""

CROSS_SELL_OFFERS_SQL = """
WITH lines AS (
  SELECT DISTINCT o.order_id, o.customer_id, i.product_id, p.active
  FROM order_items i JOIN customer_orders o ON i.order_id = o.order_id AND o.status = 'completed'
  JOIN products p ON i.product_id = p.product_id),
pairs AS (SELECT a.product_id AS bought, b.product_id AS offer, count(*) AS n
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          WHERE b.active GROUP BY ALL),
bought AS (SELECT DISTINCT customer_id, product_id FROM lines
           WHERE customer_id IN (SELECT customer_id FROM customers)),
ranked AS (SELECT b.customer_id, p.offer, p.bought, p.n,
                  row_number() OVER (PARTITION BY b.customer_id ORDER BY p.n DESC, p.offer, p.bought) AS place
           FROM bought b JOIN pairs p ON b.product_id = p.bought
           WHERE NOT EXISTS (SELECT 1 FROM bought x
                             WHERE x.customer_id = b.customer_id AND x.product_id = p.offer))
SELECT b.customer_id, r.offer AS product_id, r.bought AS bought_product_id,
       CAST(r.n AS BIGINT) AS orders_together
FROM (SELECT DISTINCT customer_id FROM bought) b
LEFT JOIN ranked r ON b.customer_id = r.customer_id AND r.place = 1
"""
