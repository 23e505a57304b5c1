"""Warehouse integrity checks in DuckDB SQL."""

from starwright.functions.expressions_sql import (
    CALENDAR,
    GROSS_AMOUNT,
    NET_AMOUNT,
    union_all,
)

_FOREIGN_KEY_REFERENCES = {
    "product_key": "product_key FROM dw_products",
    "customer_key": "customer_key FROM dw_customers",
    "supplier_key": "supplier_key FROM dw_suppliers",
    "order_date_key": "time_key FROM calendar",
    "required_date_key": "time_key FROM calendar",
    "shipped_date_key": "time_key FROM calendar",
}
_REQUIRED_COLUMNS = {
    "dw_products": "product_key product_id product_name discontinued category_name",
    "dw_customers": "customer_key customer_id company_name",
    "dw_suppliers": "supplier_key supplier_id company_name",
    "dw_order_facts": """product_key customer_key supplier_key order_date_key order_id unit_price
                         quantity discount total_price shipper_company shipper_phone""",
}

CHECK_PRIMARY_KEY_SQL = """
SELECT product_key, customer_key, supplier_key, order_date_key, count(*) AS row_count,
       CASE WHEN list_count([product_key, customer_key, supplier_key, order_date_key]) < 4
            THEN 'null_key' ELSE 'repeated' END AS problem
FROM dw_order_facts
GROUP BY 1, 2, 3, 4
HAVING row_count > 1 OR problem = 'null_key'
"""

_ORPHAN_KEYS_SQL = union_all(
    f"""SELECT '{column}' AS column_name, {column}::BIGINT AS key_value FROM dw_order_facts
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent})"""
    for column, parent in _FOREIGN_KEY_REFERENCES.items()
)

CHECK_FOREIGN_KEYS_SQL = f"""
WITH {CALENDAR} SELECT *, count(*) AS row_count FROM ({_ORPHAN_KEYS_SQL}) GROUP BY ALL
"""

CHECK_NOT_NULL_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) - count({column}) AS null_rows, count(*) AS total_rows
        FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

CHECK_TOTAL_PRICE_SQL = f"""
SELECT (order_date_key // 100)::INT AS order_month,
       CASE WHEN unit_price IS NULL OR quantity IS NULL OR total_price IS NULL THEN 'incomplete'
            WHEN total_price = {GROSS_AMOUNT} THEN 'gross'
            WHEN total_price = {NET_AMOUNT} THEN 'net'
            ELSE 'wrong' END AS verdict,
       count(*) AS fact_rows, sum(total_price - {GROSS_AMOUNT})::DECIMAL(38, 4) AS difference
FROM dw_order_facts GROUP BY 1, 2
"""
