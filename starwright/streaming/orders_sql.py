"""DuckDB SQL for the expected results of the order header streams once all rows have arrived."""

from starwright.functions.expressions_sql import GROSS_AMOUNT, code, union_all

STREAM_DAILY_ORDERS_SQL = f"""
SELECT source_db, order_date::DATE AS order_day, count(*) AS order_count,
       count(DISTINCT {code()}) AS customer_count,
       count(*) FILTER (entered_at::DATE > order_date::DATE) AS late_count
FROM (SELECT DISTINCT * FROM src_orders)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_ORDER_LINE_JOIN_SQL = f"""
SELECT DISTINCT source_db, order_id, product_id, customer_id, order_date, {GROSS_AMOUNT} AS total_price,
       greatest(l.entered_at, o.entered_at) AS complete_at
FROM src_order_details l JOIN src_orders o USING (source_db, order_id)
WHERE l.entered_at BETWEEN o.entered_at - INTERVAL 168 HOUR AND o.entered_at + INTERVAL 168 HOUR
"""

STREAM_RECONCILE_COUNTS_SQL = union_all(
    f"""SELECT 'OLTP' AS source_type, source_db || '.{table}' AS table_name, count(*) AS row_counts,
               min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
        FROM src_{table} GROUP BY source_db"""
    for table in ("orders", "order_details")
)
