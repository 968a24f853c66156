"""Reference SQL (DuckDB dialect) for the seeded split and the stratified folds.

Rows are the clean training table's customers: those whose completed-order
count lies inside the 1.5·IQR fences. Draws are the same md5-based uniforms
the Spark jobs use, so membership and folds are equal row for row.
"""

from churnwise.catalog_sql import FEATURES_CTE
from churnwise.functions.hashing import seeded_uniform_sql

_CLEAN_ROWS = "WITH " + FEATURES_CTE + """,
fence AS (SELECT quantile_cont(total_orders, 0.25) AS q1, quantile_cont(total_orders, 0.75) AS q3
          FROM cf),
clean AS (SELECT cf.* FROM cf, fence
          WHERE total_orders BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
split AS (SELECT customer_id, churned,
                 """ + seeded_uniform_sql(42, "customer_id", salt="split:") + """ < 0.2 AS in_test
          FROM clean)
"""

TRAIN_TEST_SPLIT_SQL = _CLEAN_ROWS + "SELECT customer_id, in_test FROM split"

STRATIFIED_FOLDS_SQL = _CLEAN_ROWS + """
SELECT customer_id,
       CAST((row_number() OVER (ORDER BY churned, """ + seeded_uniform_sql(42, "customer_id", salt="fold:") + """,
                                customer_id) - 1) % 3 AS INTEGER) AS fold
FROM split WHERE NOT in_test
"""
