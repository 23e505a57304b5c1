"""Source database comparisons in DuckDB SQL."""

from starwright.functions.expressions_sql import CONTACT_WIDTHS, code, union_all
from starwright.plans.consolidation_sql import RENUMBERED_PAIRS

_ATTRIBUTES = {
    "customers": (*CONTACT_WIDTHS,),
    "suppliers": (*CONTACT_WIDTHS, "homepage"),
}
_CONFLICTS_SQL = union_all(
    f"""SELECT 'src_{table}' AS table_name, member_id, '{column}' AS column_name,
               one.source_db AS first_source, other.source_db AS other_source,
               one.{column} AS first_value, other.{column} AS other_value
        FROM (FROM {table} QUALIFY source_db = min(source_db) OVER (PARTITION BY member_id)) one
        JOIN {table} other USING (member_id)
        WHERE one.{column} IS DISTINCT FROM other.{column}"""
    for table, columns in _ATTRIBUTES.items()
    for column in columns
)

SOURCE_CONFLICTS_SQL = f"""
WITH customers AS (
    SELECT *, {code()} AS member_id FROM src_customers
    QUALIFY row_number() OVER (PARTITION BY source_db, member_id ORDER BY customer_id) = 1
),
suppliers AS (SELECT DISTINCT *, supplier_id::VARCHAR AS member_id FROM src_suppliers)
SELECT * FROM ({_CONFLICTS_SQL})
"""

SOURCE_ORDER_DIFF_SQL = f"""
WITH lines AS (
    SELECT order_id, count(a.source_db) AS lines_a, count(b.source_db) AS lines_b,
           count(*) FILTER (a.source_db IS NULL OR b.source_db IS NULL
                            OR a.unit_price IS DISTINCT FROM b.unit_price
                            OR a.quantity IS DISTINCT FROM b.quantity
                            OR a.discount IS DISTINCT FROM b.discount) AS differing
    FROM (SELECT DISTINCT * FROM src_order_details WHERE source_db = 'a') a
    FULL JOIN (SELECT DISTINCT * FROM src_order_details WHERE source_db = 'b') b
        USING (order_id, product_id)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN b.source_db IS NULL THEN 'only_a'
            WHEN a.source_db IS NULL THEN 'only_b'
            WHEN a.order_date IS DISTINCT FROM b.order_date
              OR {code("a.customer_id")} IS DISTINCT FROM {code("b.customer_id")} THEN 'other_order'
            WHEN differing > 0 THEN 'lines_differ'
            ELSE 'same' END AS status,
       coalesce(lines_a, 0) AS lines_a, coalesce(lines_b, 0) AS lines_b,
       coalesce(differing, 0) AS differing_lines
FROM (SELECT DISTINCT * FROM src_orders WHERE source_db = 'a') a
FULL JOIN (SELECT DISTINCT * FROM src_orders WHERE source_db = 'b') b USING (order_id)
LEFT JOIN lines USING (order_id)
"""

RENUMBERED_ORDERS_SQL = f"WITH {RENUMBERED_PAIRS} FROM pairs"
