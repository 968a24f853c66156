"""Reference SQL (DuckDB dialect) for the jobs in :mod:`churnwise.catalog`.

Each statement reads the raw shop tables, registered as views under their
own names, and states what the job of the same name returns (evaluation
date 2024-12-01). Tests compare the jobs with these statements.
"""

from churnwise.plans.churn_sql import CUSTOMER_FEATURES_SQL

_SHOP_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "signup_date", "country",
                  "marketing_opt_in"],
    "products": ["product_id", "product_name", "category", "unit_price", "active"],
    "customer_orders": ["order_id", "customer_id", "order_date", "status", "order_total"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "score_requests": ["request_id", "received_at", "sent_at", "source", "payload"],
}
_KEYS = {"customers": "customer_id", "products": "product_id", "customer_orders": "order_id",
         "order_items": "order_item_id"}

def _features_cte() -> str:
    """The feature extract as CTEs ending in one named ``cf``."""
    body = CUSTOMER_FEATURES_SQL.strip()
    assert body.startswith("WITH ")
    ctes, select = body[5:].split("\nSELECT ", 1)
    return ctes + ",\ncf AS (SELECT " + select + ")"


FEATURES_CTE = _features_cte()

CATEGORY_DICTIONARY_SQL = """
SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT country FROM customers WHERE country IS NOT NULL)
"""

CATEGORICAL_CODES_SQL = """
WITH c AS (SELECT DISTINCT customer_id, country FROM customers),
d AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT country FROM c WHERE country IS NOT NULL))
SELECT c.customer_id, CAST(coalesce(d.code, -1) AS INTEGER) AS country_code
FROM c LEFT JOIN d ON c.country = d.country
"""

_MODES = """
m_country AS (SELECT country AS v FROM c WHERE country IS NOT NULL GROUP BY country
              ORDER BY count(*) DESC, country LIMIT 1),
m_opt AS (SELECT marketing_opt_in AS v FROM c WHERE marketing_opt_in IS NOT NULL
          GROUP BY marketing_opt_in ORDER BY count(*) DESC, marketing_opt_in LIMIT 1)
"""

IMPUTE_MODE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),""" + _MODES + """
SELECT customer_id, coalesce(country, (SELECT v FROM m_country)) AS country,
       coalesce(marketing_opt_in, (SELECT v FROM m_opt)) AS marketing_opt_in
FROM c
"""

LABEL_ENCODE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),""" + _MODES + """,
f AS (SELECT customer_id, coalesce(country, (SELECT v FROM m_country)) AS country FROM c),
d AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT country FROM f))
SELECT f.customer_id, d.code AS country_encoded FROM f JOIN d ON f.country = d.country
"""

SIGNUP_DATE_PARTS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, signup_date FROM customers),
p AS (SELECT customer_id,
             CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(signup_date AS DATE) END AS signup_day FROM c)
SELECT customer_id, signup_day,
       CAST(coalesce(year(signup_day), 2020) AS INTEGER) AS signup_year,
       CAST(coalesce(month(signup_day), 1) AS INTEGER) AS signup_month
FROM p
"""

FILTER_IQR_OUTLIERS_SQL = "WITH " + FEATURES_CTE + """,
q AS (SELECT quantile_cont(total_orders, 0.25) AS q1, quantile_cont(total_orders, 0.75) AS q3 FROM cf)
SELECT cf.* FROM cf, q
WHERE total_orders >= q1 - 1.5 * (q3 - q1) AND total_orders <= q3 + 1.5 * (q3 - q1)
"""

_FEATURE_NUMERIC = ["total_orders", "avg_order_value", "days_since_last_order", "churned"]


def _abs_corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"abs(covar_samp({a}, {b}) / nullif(stddev_samp(CASE WHEN {both} THEN {a} END)"
            f" * stddev_samp(CASE WHEN {both} THEN {b} END), 0))")


CORRELATION_MATRIX_SQL = "WITH " + FEATURES_CTE + ",\nr AS (SELECT " + ", ".join(
    f"CASE WHEN '{a}' = '{b}' AND {_abs_corr(a, b)} IS NOT NULL THEN 1.0 "
    f"ELSE least({_abs_corr(a, b)}, 1.0) END AS \"{a}|{b}\""
    for a in _FEATURE_NUMERIC for b in _FEATURE_NUMERIC) + " FROM cf)\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(\"{a}|{b}\" AS DOUBLE) AS abs_corr FROM r"
    for a in _FEATURE_NUMERIC for b in _FEATURE_NUMERIC)

_PRUNE = ["customer_id", *_FEATURE_NUMERIC]

PRUNE_CORRELATED_SQL = "WITH " + FEATURES_CTE + ",\nr AS (SELECT " + ", ".join(
    f"{_abs_corr(a, b)} AS \"{a}|{b}\"" for j, b in enumerate(_PRUNE) for a in _PRUNE[:j]
) + " FROM cf)\n" + "\nUNION ALL\n".join(
    (f"SELECT '{b}' AS column_name, {j} AS position, CAST(NULL AS DOUBLE) AS "
     f"max_abs_corr_with_earlier, false AS dropped FROM r") if j == 0 else
    (f"SELECT '{b}', {j}, CAST(greatest(" + ", ".join(f'"{a}|{b}"' for a in _PRUNE[:j]) +
     ") AS DOUBLE), coalesce(greatest(" + ", ".join(f'"{a}|{b}"' for a in _PRUNE[:j]) +
     ") > 0.95, false) FROM r")
    for j, b in enumerate(_PRUNE))

_DESCRIBE = ["customer_id", *_FEATURE_NUMERIC]

DESCRIBE_NUMERIC_SQL = "WITH " + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, s AS statistic, CAST(v AS DOUBLE) AS value FROM (SELECT "
    f"count({c})::DOUBLE AS \"count\", avg({c})::DOUBLE AS \"mean\", "
    f"stddev_samp({c})::DOUBLE AS \"std\", min({c})::DOUBLE AS \"min\", "
    f"quantile_cont({c}, 0.25)::DOUBLE AS \"25%\", quantile_cont({c}, 0.5)::DOUBLE AS \"50%\", "
    f"quantile_cont({c}, 0.75)::DOUBLE AS \"75%\", max({c})::DOUBLE AS \"max\" FROM cf) "
    f"UNPIVOT INCLUDE NULLS (v FOR s IN (\"count\", \"mean\", \"std\", \"min\", \"25%\", "
    f"\"50%\", \"75%\", \"max\"))"
    for c in _DESCRIBE)


def _mode_branch(col: str, text: str) -> str:
    return (f"SELECT '{col}' AS column_name, "
            f"(SELECT {text} FROM customers WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1) AS mode_value, "
            f"(SELECT count(*) FROM customers WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1) AS frequency")


COLUMN_MODE_SQL = "\nUNION ALL\n".join(
    _mode_branch(c, "CASE WHEN marketing_opt_in THEN 'true' ELSE 'false' END"
                 if c == "marketing_opt_in" else f"CAST({c} AS VARCHAR)")
    for c in _SHOP_COLUMNS["customers"])

EXACT_QUANTILES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
v AS (SELECT CAST(order_total AS DOUBLE) AS x FROM o WHERE order_total IS NOT NULL)
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS q,
       unnest(quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value
FROM v
"""

HISTOGRAM_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
v AS (SELECT CAST(order_total AS DOUBLE) AS x FROM o WHERE order_total IS NOT NULL),
b AS (SELECT * FROM (VALUES (0, 0.0, 25.0), (1, 25.0, 50.0), (2, 50.0, 100.0),
                            (3, 100.0, 250.0), (4, 250.0, 1000.0), (5, 1000.0, 100000.0))
      AS t(bin, lower, upper))
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, CAST(count(v.x) AS BIGINT) AS orders
FROM b LEFT JOIN v ON v.x >= b.lower AND (v.x < b.upper OR (b.bin = 5 AND v.x <= b.upper))
GROUP BY b.bin, b.lower, b.upper
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t, cols in _SHOP_COLUMNS.items() for c in cols)

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({len(cols)} AS INTEGER) AS columns, CAST(count(*) * {len(cols)} AS BIGINT) AS cells "
    f"FROM {t}" for t, cols in _SHOP_COLUMNS.items())

CHECK_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed "
    f"FROM {t}" for t in _SHOP_COLUMNS)

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM customers"

DEDUP_BY_KEY_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id NULLS FIRST,
        product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) = 1
"""

LIMIT_ROWS_SQL = "SELECT * FROM (SELECT DISTINCT * FROM customers) ORDER BY customer_id LIMIT 100000"

REQUIRE_COLUMNS_SQL = """
SELECT column_name, true AS present FROM (VALUES ('churned'), ('country'), ('customer_id'),
    ('marketing_opt_in'), ('signup_date'), ('total_orders')) AS t(column_name)
"""

SELECT_NUMERIC_COLUMNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name FROM (VALUES (0, 'customer_id'),
    (1, 'total_orders'), (2, 'avg_order_value'), (3, 'days_since_last_order'), (4, 'churned'))
    AS t(position, column_name)
"""

CHECK_ALLOWED_VALUES_SQL = "WITH " + FEATURES_CTE + """
SELECT 'churned' AS check_name, CAST(count(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1))
       AS BIGINT) AS bad_rows, count(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1)) = 0
       AS passed FROM cf
UNION ALL
SELECT 'status', CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN
       ('completed', 'cancelled', 'returned', 'pending')) AS BIGINT),
       count(*) FILTER (WHERE status IS NULL OR status NOT IN
       ('completed', 'cancelled', 'returned', 'pending')) = 0 FROM customer_orders
"""

CHECK_UNIQUE_KEY_SQL = """
SELECT order_item_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM order_items GROUP BY order_item_id HAVING count(*) > 1
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(sum(CASE WHEN k IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys, "
    f"CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_values, "
    f"sum(CASE WHEN k IS NULL THEN n ELSE 0 END) = 0 AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 "
    f"AS passed FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})"
    for t, k in _KEYS.items())

_ORPHANS = [("customer_orders", "orphan_customer", "customer_id", "customers", "customer_id"),
            ("order_items", "orphan_order", "order_id", "customer_orders", "order_id"),
            ("order_items", "orphan_product", "product_id", "products", "product_id")]

DATA_QUALITY_REPORT_SQL = "SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows, " \
    "failing_rows = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
        [f"SELECT '{t}' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE {k} IS NULL) "
         f"AS failing_rows FROM {t}" for t, k in _KEYS.items()] +
        [f"SELECT '{t}', 'exact_copies', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM "
         f"(SELECT DISTINCT * FROM {t}))" for t in _KEYS] +
        [f"SELECT '{t}', 'conflicting_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM "
         f"(SELECT {k}, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL "
         f"GROUP BY {k})" for t, k in _KEYS.items()] +
        [f"SELECT '{t}', '{check}', count(*) FROM {t} WHERE {ref} IS NOT NULL AND {ref} NOT IN "
         f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
         for t, check, ref, parent, pk in _ORPHANS]) + "\n)"

FOREIGN_KEY_ORPHANS_SQL = """
SELECT DISTINCT 'orders_customer' AS relationship, order_id AS child_key, customer_id AS missing_ref
FROM customer_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION
SELECT DISTINCT 'items_order', order_item_id, order_id FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders)
UNION
SELECT DISTINCT 'items_product', order_item_id, product_id FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
"""

TRANSFORM_FEATURES_SQL = "WITH " + FEATURES_CTE + """,
d AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT country FROM cf WHERE country IS NOT NULL))
SELECT cf.customer_id, cf.marketing_opt_in,
       CAST(CASE WHEN cf.total_orders < 0 THEN 0 ELSE cf.total_orders END AS BIGINT) AS total_orders,
       cf.churned,
       CAST(coalesce(year(cf.signup_date), 2020) AS INTEGER) AS signup_year,
       CAST(coalesce(month(cf.signup_date), 1) AS INTEGER) AS signup_month,
       CAST(coalesce(d.code, -1) AS INTEGER) AS country_encoded
FROM cf LEFT JOIN d ON cf.country = d.country
WHERE cf.churned IS NOT NULL
"""

CHURN_FEATURE_JOB_SQL = TRANSFORM_FEATURES_SQL

VALIDATE_FEATURES_SQL = "WITH t AS (" + TRANSFORM_FEATURES_SQL.strip().replace(
    "WITH ", "SELECT * FROM (WITH ", 1) + """))
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1)) AS BIGINT) AS bad_labels,
       CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS repeated_keys,
       count(*) > 0 AND count(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1)) = 0
           AND count(*) = count(DISTINCT customer_id) AS passed
FROM t
"""

_ISO_DAY = "regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
_TYPED_SIGNUP = f"CASE WHEN {_ISO_DAY} THEN TRY_CAST(signup_date AS DATE) END"
_BAD_SIGNUP = f"(length(signup_date) > 0 AND {_TYPED_SIGNUP} IS NULL)"


def _load_outcomes(table: str) -> str:
    key = _KEYS[table]
    cols = [c if not (table == "customers" and c == "signup_date") else f"{_TYPED_SIGNUP} AS signup_date"
            for c in _SHOP_COLUMNS[table]]
    bad = f"{key} IS NULL" + (f" OR coalesce({_BAD_SIGNUP}, false)" if table == "customers" else "")
    return f"""
SELECT '{table}' AS table_name, outcome, CAST(n AS BIGINT) AS rows FROM (
  WITH t AS (SELECT {', '.join(cols)}, ({bad}) AS bad FROM {table}),
  v AS (SELECT * EXCLUDE (bad), count(*) AS n FROM t WHERE NOT bad GROUP BY ALL),
  k AS (SELECT {key}, count(*) AS variants FROM v GROUP BY {key})
  SELECT 'loaded' AS outcome, count(*) FILTER (WHERE variants = 1) AS n FROM v JOIN k USING ({key})
  UNION ALL
  SELECT 'rejected', (SELECT count(*) FROM t WHERE bad)
      + coalesce((SELECT sum(n) FROM v JOIN k USING ({key}) WHERE variants > 1), 0))"""


LOAD_TYPED_TABLES_WITH_REJECTS_SQL = "\nUNION ALL\n".join(_load_outcomes(t) for t in _KEYS)
