"""DuckDB SQL for the denormalized star schema export."""

from starwright.functions.expressions_sql import CALENDAR

STAR_FLAT_EXPORT_SQL = f"""
WITH {CALENDAR}
SELECT order_id, ordered.day AS order_day, due.day AS required_day, shipped.day AS shipped_day,
       product_name, category_name, c.company_name AS customer_name, c.country AS customer_country,
       s.company_name AS supplier_name, s.country AS supplier_country, shipper_company, quantity,
       total_price
FROM dw_order_facts
LEFT JOIN dw_products USING (product_key)
LEFT JOIN dw_customers c USING (customer_key)
LEFT JOIN dw_suppliers s USING (supplier_key)
LEFT JOIN calendar ordered ON ordered.time_key = order_date_key
LEFT JOIN calendar due ON due.time_key = required_date_key
LEFT JOIN calendar shipped ON shipped.time_key = shipped_date_key
"""
