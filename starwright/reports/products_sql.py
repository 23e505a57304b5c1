"""DuckDB SQL for the product reports."""

from starwright.functions.expressions_sql import DATED_FACTS, units

REORDER_ALERTS_SQL = f"""
WITH {DATED_FACTS},
sales AS (
    SELECT *, max(order_date_key) OVER (PARTITION BY product_key) AS last_key FROM dated_facts
)
SELECT product_key, product_name,
       coalesce(units_in_stock::INT, 0) + coalesce(units_on_order::INT, 0) AS available,
       reorder_level, {units("quantity")} AS units_sold, max(last_key) AS last_order_date_key,
       min(supplier_key) FILTER (order_date_key = last_key) AS last_supplier_key
FROM dw_products LEFT JOIN sales USING (product_key)
WHERE NOT discontinued AND available <= reorder_level
GROUP BY 1, 2, 3, 4
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT order_id, product_key FROM dw_order_facts)
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
)
SELECT one.product_key AS product_key_1, other.product_key AS product_key_2,
       count(*) AS baskets_both, one.baskets AS baskets_1, other.baskets AS baskets_2,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents)
           / (one.baskets::DOUBLE * other.baskets) AS lift
FROM contents one
JOIN contents other ON other.order_id = one.order_id AND other.product_key > one.product_key
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
"""
