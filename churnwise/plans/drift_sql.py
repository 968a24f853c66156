"""Reference SQL (DuckDB dialect) for the drift jobs on the order-count feature.

The baseline is the clean training table's ``total_orders``: ln(1 + completed
orders) of every customer whose count lies inside the 1.5·IQR fences. The
live side is the prediction log. Edges are the baseline deciles (linear
interpolation), deduplicated at 12 significant digits, outer edges opened.
"""

from churnwise.catalog_sql import FEATURES_CTE
from churnwise.plans.scoring_sql import PREDICTION_LOG_SQL

_DECILES = "[" + ", ".join(f"{i / 10:.1f}" for i in range(11)) + "]"

_EDGES = "WITH " + FEATURES_CTE + """,
fence AS (SELECT quantile_cont(total_orders, 0.25) AS q1, quantile_cont(total_orders, 0.75) AS q3
          FROM cf),
base AS (SELECT ln(1 + total_orders) AS v FROM cf, fence
         WHERE total_orders BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
q AS (SELECT unnest(quantile_cont(v, """ + _DECILES + """)) AS e FROM base),
dedup AS (SELECT min(e) AS e FROM q
      GROUP BY CASE WHEN e = 0 THEN 0 ELSE round(e, 11 - CAST(floor(log10(abs(e))) AS INTEGER)) END),
ordered AS (SELECT e, CAST(row_number() OVER (ORDER BY e) - 1 AS INTEGER) AS i,
             count(*) OVER () AS n FROM dedup),
inner_edges AS (SELECT e FROM ordered WHERE i > 0 AND i < n - 1),
bins AS (SELECT i AS bin,
                CASE WHEN i = 0 THEN -'Infinity'::DOUBLE ELSE e END AS lower,
                CASE WHEN i + 1 = n - 1 THEN 'Infinity'::DOUBLE
                     ELSE lead(e) OVER (ORDER BY i) END AS upper
         FROM ordered WHERE n >= 2 AND i < n - 1)
"""

BASELINE_BINS_SQL = _EDGES + "SELECT bin, lower, upper FROM bins"

DRIFT_CHECK_SQL = _EDGES + """,
live AS (SELECT total_orders AS v FROM (""" + PREDICTION_LOG_SQL + """) WHERE NOT isnan(total_orders)),
sides AS (SELECT 0 AS side, v FROM base UNION ALL SELECT 1, v FROM live),
counted AS (SELECT side, (SELECT count(*) FROM inner_edges WHERE e <= v) AS bin, count(*) AS c
            FROM sides GROUP BY ALL),
shares AS (SELECT b.bin,
                  greatest(coalesce(max(c) FILTER (WHERE side = 0), 0)
                           / (SELECT count(*) FROM base), 0.0001) AS e,
                  greatest(coalesce(max(c) FILTER (WHERE side = 1), 0)
                           / (SELECT count(*) FROM live), 0.0001) AS a
           FROM bins b LEFT JOIN counted USING (bin) GROUP BY b.bin),
total AS (SELECT coalesce(sum((a - e) * ln(a / e)), 0.0) AS psi, CAST(count(*) AS INTEGER) AS bins_used
          FROM shares)
SELECT 'total_orders' AS column_name, CAST(psi AS DOUBLE) AS psi, bins_used, psi > 0.2 AS drift
FROM total
"""

STREAM_DRIFT_MONITOR_SQL = DRIFT_CHECK_SQL
