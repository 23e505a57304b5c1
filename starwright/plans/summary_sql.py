"""DuckDB SQL that fully recomputes the sales summary after a reload and a merge."""

from starwright.functions.expressions_sql import total, units
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES

_IN_PERIOD = "coalesce(order_date_key BETWEEN 20240101 AND 20240331, false)"
_METRICS_TEMPLATE = "({0}.fact_rows, {0}.buyers, {0}.total_quantity, {0}.revenue)"


def _summary_sql(fact_table: str) -> str:
    return f"""
    SELECT (order_date_key // 100)::INT AS order_month, product_key, count(*) AS fact_rows,
           count(DISTINCT customer_key) AS buyers, {units("quantity")} AS total_quantity,
           {total("total_price")} AS revenue
    FROM {fact_table} GROUP BY 1, 2"""


SALES_SUMMARY_REFRESH_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES},
fresh AS (WITH {merged_facts(keep_stored=False)} SELECT * EXCLUDE (is_new, changed) FROM facts),
reloaded AS (FROM dw_order_facts WHERE NOT {_IN_PERIOD} UNION ALL FROM fresh WHERE {_IN_PERIOD}),
later AS (WITH {merged_facts(keep_stored=True, stored="reloaded")} {_summary_sql("facts")}),
earlier AS ({_summary_sql("dw_order_facts")})
SELECT later.*,
       CASE WHEN earlier.fact_rows IS NULL THEN 'new'
            WHEN {_METRICS_TEMPLATE.format("earlier")} = {_METRICS_TEMPLATE.format("later")} THEN 'same'
            ELSE 'changed' END AS status
FROM later LEFT JOIN earlier
  ON later.order_month IS NOT DISTINCT FROM earlier.order_month
 AND later.product_key IS NOT DISTINCT FROM earlier.product_key
"""
