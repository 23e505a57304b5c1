"""Reconciliation of source order lines with warehouse facts in DuckDB SQL."""

from starwright.functions.expressions_sql import GROSS_AMOUNT, code, total
from starwright.plans.build_sql import REBUILT_STAR
from starwright.plans.facts_sql import FACT_MERGE_KEY

RECONCILE_LINE_FLOW_SQL = f"""
WITH {REBUILT_STAR},
fates AS (
    SELECT l.source_db, copies,
           CASE WHEN l.reason IS NOT NULL THEN 'dropped'
                WHEN continues IS NULL THEN 'collided'
                WHEN inserter < l.source_db THEN 'matched'
                WHEN inserter = l.source_db THEN 'inserted'
                ELSE 'refused' END AS fate
    FROM lines l
    JOIN (SELECT source_db, order_id, product_id, count(*) AS copies
          FROM src_order_details GROUP BY ALL) USING (source_db, order_id, product_id)
    LEFT JOIN (SELECT source_db, order_id, product_id, true AS continues FROM continuing)
        USING (source_db, order_id, product_id)
    LEFT JOIN (SELECT {FACT_MERGE_KEY}, source_db AS inserter FROM new_facts) USING ({FACT_MERGE_KEY})
)
SELECT source_db, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (fate = 'collided') AS collided,
       count(*) FILTER (fate = 'matched') AS matched,
       count(*) FILTER (fate = 'refused') AS refused,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM fates GROUP BY source_db
"""

RECONCILE_DAILY_TOTALS_SQL = f"""
WITH both_sides AS (
    SELECT strftime(order_date, '%Y%m%d')::INT AS date_key, {GROSS_AMOUNT} AS amount, true AS in_source
    FROM src_order_details JOIN src_orders USING (source_db, order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, {code()}, date_key ORDER BY source_db, order_id) = 1
    UNION ALL
    SELECT order_date_key, total_price, false FROM dw_order_facts WHERE order_date_key IS NOT NULL
)
SELECT date_key,
       count(*) FILTER (in_source) AS source_rows,
       {total("CASE WHEN in_source THEN amount END")} AS source_total,
       count(*) FILTER (NOT in_source) AS fact_rows,
       {total("CASE WHEN NOT in_source THEN amount END")} AS fact_total,
       CASE WHEN fact_rows = 0 THEN 'source_only'
            WHEN source_rows = 0 THEN 'warehouse_only'
            WHEN source_rows = fact_rows AND source_total = fact_total THEN 'equal'
            ELSE 'different' END AS status
FROM both_sides GROUP BY date_key
"""
