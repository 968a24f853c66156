"""Reference SQL (DuckDB dialect) for request validation and the live log.

Statements use DuckDB's JSON functions over the raw ``score_requests`` view,
independently of the VARIANT-based parser, and state what the Spark jobs of
the same name return.
"""

_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def _num(field: str) -> str:
    kind = f"json_type(js, '$.{field}')"
    raw = f"json_extract_string(js, '$.{field}')"
    value = (f"CASE WHEN {kind} IN {_NUMBER} THEN TRY_CAST({raw} AS DOUBLE) "
             f"WHEN {kind} = 'VARCHAR' THEN TRY_CAST(trim({raw}) AS DOUBLE) END")
    return f"CASE WHEN isfinite({value}) THEN {value} END"


_PARSED = f"""
p AS (
  SELECT request_id, received_at, js,
         coalesce(json_type(js) = 'OBJECT', false) AS is_object,
         json_type(js, '$.signup_year') AS k_year,
         json_type(js, '$.signup_month') AS k_month,
         json_type(js, '$.marketing_opt_in') AS k_opt,
         {_num('total_orders')} AS x_orders,
         {_num('country_encoded')} AS x_country,
         {_num('signup_year')} AS x_year,
         {_num('signup_month')} AS x_month
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS js FROM src)),
r AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'bad_json'
    WHEN NOT coalesce(x_orders >= 0, false) THEN 'total_orders'
    WHEN NOT coalesce(x_country = floor(x_country) AND x_country >= 0, false) THEN 'country_encoded'
    WHEN NOT (k_year IS NULL OR coalesce(x_year = floor(x_year) AND x_year BETWEEN 1900 AND 2100, false))
      THEN 'signup_year'
    WHEN NOT (k_month IS NULL OR coalesce(x_month = floor(x_month) AND x_month BETWEEN 1 AND 12, false))
      THEN 'signup_month'
    WHEN NOT (k_opt IS NULL OR k_opt = 'BOOLEAN') THEN 'marketing_opt_in'
  END AS reason FROM p),
v AS (
  SELECT request_id, received_at, reason,
         CASE WHEN reason IS NULL THEN x_orders END AS total_orders,
         CAST(CASE WHEN reason IS NULL THEN x_country END AS INTEGER) AS country_encoded,
         CAST(CASE WHEN reason IS NULL THEN coalesce(x_year, 2020) END AS INTEGER) AS signup_year,
         CAST(CASE WHEN reason IS NULL THEN coalesce(x_month, 1) END AS INTEGER) AS signup_month,
         CASE WHEN reason IS NULL THEN
              coalesce(CAST(json_extract_string(js, '$.marketing_opt_in') AS BOOLEAN), false)
         END AS marketing_opt_in
  FROM r)"""

VALIDATE_SCORING_ROWS_SQL = "WITH src AS (SELECT * FROM score_requests)," + _PARSED + """
SELECT * FROM v
"""

ALIGN_SCORING_FEATURES_SQL = "WITH src AS (SELECT * FROM score_requests)," + _PARSED + """
SELECT request_id, received_at, ln(1 + total_orders) AS total_orders, country_encoded,
       signup_year, signup_month, marketing_opt_in
FROM v WHERE reason IS NULL
"""

_FIRST_ARRIVALS = """
src AS (SELECT * FROM score_requests
        QUALIFY row_number() OVER (PARTITION BY request_id
                                   ORDER BY received_at, sent_at, source, payload) = 1),"""

PREDICTION_LOG_SQL = "WITH " + _FIRST_ARRIVALS + _PARSED + """
SELECT request_id, received_at, ln(1 + total_orders) AS total_orders, country_encoded,
       signup_year, signup_month, marketing_opt_in
FROM v WHERE reason IS NULL
"""

RESOLVE_PROBABILITY_SQL = "WITH " + _FIRST_ARRIVALS + _PARSED + """
SELECT request_id, 'probability' AS kind, least(greatest(total_orders / 10, 0.0), 1.0) AS probability
FROM v WHERE reason IS NULL
UNION ALL
SELECT request_id, 'margin', 1 / (1 + exp(-(2 - total_orders))) FROM v WHERE reason IS NULL
UNION ALL
SELECT request_id, 'class', CASE WHEN total_orders < 2 THEN 1.0 ELSE 0.0 END FROM v WHERE reason IS NULL
"""
