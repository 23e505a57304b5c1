"""Pre-load source checks in DuckDB SQL."""

from starwright.functions.expressions_sql import (
    CONTACT_WIDTHS,
    code,
    union_all,
    units,
    width,
)

_COLUMN_WIDTHS = {
    "src_products": {"product_name": 40, "quantity_per_unit": 20},
    "src_categories": {"category_name": 15},
    "src_shippers": {"company_name": 40, "phone": 40},
    "src_customers": {"customer_id": 5, **CONTACT_WIDTHS},
    "src_suppliers": {"supplier_id": 5, **CONTACT_WIDTHS},
}
_DOMAIN_RULES = [
    ("src_order_details", "quantity", "quantity NOT BETWEEN -32768 AND 32767"),
    *(
        (table, column, f"{width(column + '::VARCHAR')} > {max_width}")
        for table, widths in _COLUMN_WIDTHS.items()
        for column, max_width in widths.items()
    ),
]

CHECK_DOMAINS_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS bad_rows
        FROM {table} WHERE {violation_condition}"""
    for table, column, violation_condition in _DOMAIN_RULES
)

_MERGE_KEYS = {
    "src_products": "product_id",
    "src_customers": code(),
    "src_suppliers": "supplier_id",
}

CHECK_MERGE_KEYS_SQL = union_all(
    f"""SELECT '{table}' AS table_name, source_db, {key}::VARCHAR AS merge_key,
               count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
        FROM {table} whole GROUP BY ALL HAVING row_count > 1"""
    for table, key in _MERGE_KEYS.items()
)

CHECK_FACT_MERGE_KEYS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT source_db, product_id, {code()} AS customer_code,
           order_date::DATE AS order_day, order_id, quantity
    FROM src_order_details JOIN src_orders USING (source_db, order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_db, product_id, customer_code, order_day ORDER BY order_id) AS nth
    FROM lines
)
SELECT source_db, product_id, customer_code, order_day, count(*) AS line_count,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id,
       {units("CASE WHEN nth > 1 THEN quantity END")} AS surplus_quantity
FROM ranked GROUP BY ALL HAVING line_count > 1
"""

_FOREIGN_KEYS = (
    ("src_order_details", "order_id", "order_id", "src_orders", "order_id"),
    ("src_order_details", "product_id", "product_id", "src_products", "product_id"),
    ("src_orders", "customer_id", code(), "src_customers", code()),
    ("src_orders", "ship_via", "ship_via", "src_shippers", "shipper_id"),
    ("src_products", "supplier_id", "supplier_id", "src_suppliers", "supplier_id"),
    ("src_products", "category_id", "category_id", "src_categories", "category_id"),
)

CHECK_SOURCE_REFERENCES_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, source_db,
               count(*) FILTER (link IS NULL) AS null_rows,
               count(*) FILTER (at_home) AS own_rows,
               count(*) FILTER (anywhere AND NOT at_home) AS other_rows,
               count(link) FILTER (NOT anywhere) AS missing_rows
        FROM (
            SELECT source_db, link,
                   EXISTS (FROM {parent} t WHERE {parent_key} = link) AS anywhere,
                   EXISTS (FROM {parent} t WHERE {parent_key} = link AND t.source_db = r.source_db)
                       AS at_home
            FROM (SELECT source_db, {foreign_key} AS link FROM (SELECT DISTINCT * FROM {table})) r
        )
        GROUP BY source_db"""
    for table, column, foreign_key, parent, parent_key in _FOREIGN_KEYS
)

_TEXT_COLUMNS = {
    "src_customers": ("customer_id", *CONTACT_WIDTHS),
    "src_suppliers": (*CONTACT_WIDTHS, "homepage"),
    "src_products": ("product_name", "quantity_per_unit"),
}

SOURCE_PROFILE_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, source_db,
               count(*) AS total_rows, count(*) - count({column}) AS null_rows,
               count(*) FILTER (trim({column}, ' ') = '') AS blank_rows,
               count(DISTINCT {column}) AS distinct_values, max({width(column)})::INT AS max_width
        FROM {table} GROUP BY source_db"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)
