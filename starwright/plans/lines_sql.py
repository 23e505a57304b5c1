"""DuckDB SQL for the order line jobs."""

from starwright.functions.expressions_sql import GROSS_AMOUNT, NET_AMOUNT, DISCOUNT_RATE

LINE_TOTALS_SQL = f"""
SELECT DISTINCT source_db, order_id, product_id, {GROSS_AMOUNT} AS gross_total, {DISCOUNT_RATE} AS discount_rate,
       {NET_AMOUNT} AS net_total
FROM src_order_details
"""

UNION_DISTINCT_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, count(DISTINCT source_db) AS sources
FROM src_order_details GROUP BY ALL
"""
