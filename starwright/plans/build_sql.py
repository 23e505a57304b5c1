"""DuckDB SQL for the full warehouse build."""

from starwright.audits.counts_sql import build_row_count_sql
from starwright.functions.expressions_sql import (
    CALENDAR,
    NET_AMOUNT,
    calendar,
    code,
    pad_to_five_chars,
    week_of_year,
)
from starwright.plans.dimensions_sql import REBUILT_DIMENSIONS, merged_dimensions
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import resolved_lines

# Defines the CTEs products, customers, suppliers, lines and facts.
REBUILT_STAR = ",".join(
    [
        CALENDAR,
        REBUILT_DIMENSIONS,
        resolved_lines("lines", ""),
        merged_facts(keep_stored=False),
    ]
)

WAREHOUSE_BUILD_SQL = f"""
WITH {REBUILT_STAR} {build_row_count_sql("products", "customers", "suppliers", "facts")}
"""

DIM_PRODUCTS_SQL = f"""
WITH {REBUILT_DIMENSIONS}
SELECT * EXCLUDE (old_key) REPLACE (hex(picture) AS picture) FROM products
"""

DIM_CUSTOMERS_SQL = (
    f"WITH {REBUILT_DIMENSIONS} SELECT * EXCLUDE (old_key) FROM customers"
)

DIM_SUPPLIERS_SQL = f"""
WITH {REBUILT_DIMENSIONS}
SELECT supplier_key, supplier_id, {pad_to_five_chars("supplier_id")} AS supplier_code,
       * EXCLUDE (supplier_key, old_key, supplier_id)
FROM suppliers
"""

FACT_ORDERS_SQL = f"""
WITH {REBUILT_STAR}
SELECT facts.* EXCLUDE (is_new, changed), product_id, {code()} AS customer_code, supplier_id
FROM facts
JOIN products USING (product_key)
JOIN customers USING (customer_key)
JOIN suppliers USING (supplier_key)
"""

_B_FIRST_ORDER = "(source_db <> 'b')::INT || source_db"

WAREHOUSE_BUILD_CONFIGURED_SQL = f"""
WITH {calendar("1960-01-01", "2100-01-01")}, {merged_dimensions(False, _B_FIRST_ORDER)},
     {resolved_lines("gross_lines", "")},
lines AS (SELECT * REPLACE ({NET_AMOUNT} AS total_price) FROM gross_lines),
{merged_facts(False, _B_FIRST_ORDER, "shipped_date_key")}
SELECT facts.* EXCLUDE (is_new, changed), product_id, {code()} AS customer_code, supplier_id,
       product_name, category_name, customers.company_name AS customer_name,
       suppliers.company_name AS supplier_name, {week_of_year("day")}::VARCHAR AS order_week
FROM facts
JOIN products USING (product_key)
JOIN customers USING (customer_key)
JOIN suppliers USING (supplier_key)
JOIN calendar ON time_key = order_date_key
"""
