"""DuckDB SQL for the lookups that resolve an order line's dimension keys."""

from starwright.functions.expressions_sql import CALENDAR, code


def resolved_lines(cte_name: str, dimension_prefix: str) -> str:
    """Build a CTE of all distinct lines with their keys and the first failed lookup as ``reason``."""
    return f"""
{cte_name} AS (
    SELECT l.source_db, l.order_id, l.product_id, dp.product_key, dc.customer_key, ds.supplier_key,
           ordered.time_key AS order_date_key, due.time_key AS required_date_key,
           shipped.time_key AS shipped_date_key, l.unit_price, l.quantity, l.discount,
           (l.unit_price * l.quantity)::DECIMAL(30, 4) AS total_price,
           s.company_name AS shipper_company, s.phone AS shipper_phone,
           CASE WHEN o.order_id IS NULL THEN 'order'
                WHEN s.shipper_id IS NULL THEN 'shipper'
                WHEN p.product_id IS NULL THEN 'source_product'
                WHEN dp.product_key IS NULL THEN 'product'
                WHEN ds.supplier_key IS NULL THEN 'supplier'
                WHEN dc.customer_key IS NULL THEN 'customer'
                WHEN ordered.time_key IS NULL THEN 'order_date'
                WHEN due.time_key IS NULL THEN 'required_date' END AS reason
    FROM (SELECT DISTINCT * FROM src_order_details) l
    LEFT JOIN (SELECT DISTINCT * FROM src_orders) o
           ON o.source_db = l.source_db AND o.order_id = l.order_id
    LEFT JOIN (SELECT DISTINCT * FROM src_shippers) s
           ON s.source_db = l.source_db AND s.shipper_id = o.ship_via
    LEFT JOIN (SELECT DISTINCT * FROM src_products) p
           ON p.source_db = l.source_db AND p.product_id = l.product_id
    LEFT JOIN (SELECT product_id, min(product_key) AS product_key
               FROM {dimension_prefix}products GROUP BY 1) dp ON dp.product_id = l.product_id
    LEFT JOIN (SELECT supplier_id, min(supplier_key) AS supplier_key
               FROM {dimension_prefix}suppliers GROUP BY 1) ds ON ds.supplier_id = p.supplier_id
    LEFT JOIN (SELECT {code()} AS code, min(customer_key) AS customer_key
               FROM {dimension_prefix}customers GROUP BY 1) dc ON dc.code = {code("o.customer_id")}
    LEFT JOIN calendar ordered ON ordered.midnight = o.order_date
    LEFT JOIN calendar due ON due.midnight = o.required_date
    LEFT JOIN calendar shipped ON shipped.midnight = o.shipped_date
)"""


# Defines the ``lines`` CTE, resolved against the existing warehouse dimensions.
WAREHOUSE_RESOLVED_LINES = f"{CALENDAR}, {resolved_lines('lines', 'dw_')}"

FACT_STAGING_JOIN_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES} SELECT * EXCLUDE (shipped_date_key, reason) FROM lines WHERE reason IS NULL
"""

DROPPED_LINES_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES}
SELECT source_db, order_id, product_id, reason, total_price AS lost_total
FROM lines WHERE reason IS NOT NULL
"""

ORDER_LINE_JOIN_SQL = """
SELECT DISTINCT l.source_db, l.order_id, product_id, customer_id, order_date, required_date,
       unit_price, quantity, discount, company_name AS shipper_company, phone AS shipper_phone
FROM src_order_details l
JOIN src_orders o ON o.source_db = l.source_db AND o.order_id = l.order_id
JOIN src_shippers s ON s.source_db = l.source_db AND s.shipper_id = o.ship_via
"""

DATE_ROLE_LOOKUP_SQL = f"""
WITH {CALENDAR}
SELECT DISTINCT source_db, order_id, ordered.time_key AS order_date_key,
       due.time_key AS required_date_key, shipped.time_key AS shipped_date_key
FROM src_orders
JOIN calendar ordered ON ordered.midnight = order_date
JOIN calendar due ON due.midnight = required_date
LEFT JOIN calendar shipped ON shipped.midnight = shipped_date
"""
