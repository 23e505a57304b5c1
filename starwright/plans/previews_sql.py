"""DuckDB SQL for the dry runs of the dimension loads."""

from starwright.functions.expressions_sql import code
from starwright.plans.dimensions_sql import PRODUCT_ATTRIBUTES

PRODUCT_CATEGORY_JOIN_SQL = f"""
SELECT * REPLACE (hex(picture) AS picture)
FROM (
    SELECT DISTINCT source_db, product_id, product_name, {PRODUCT_ATTRIBUTES}
    FROM src_products JOIN src_categories USING (source_db, category_id)
)
"""

MERGE_MATCH_SPLIT_SQL = f"""
SELECT s.source_db, s.customer_id, count(d.customer_key) AS matches,
       min(d.customer_key) AS customer_key,
       CASE WHEN count(d.customer_key) = 0 THEN 'insert'
            WHEN bool_and(d.company_name IS NOT DISTINCT FROM s.company_name) THEN 'unchanged'
            ELSE 'update' END AS action
FROM (SELECT DISTINCT * FROM src_customers) s
LEFT JOIN dw_customers d ON {code("d.customer_id")} = {code("s.customer_id")}
GROUP BY s.source_db, s.customer_id
"""

SURROGATE_KEYS_SQL = f"""
WITH known AS (
    SELECT {code()} AS customer_code, min(customer_key) AS customer_key FROM dw_customers GROUP BY 1
),
offered AS (SELECT {code()} AS customer_code, min(source_db) AS db FROM src_customers GROUP BY 1)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT customer_code,
       (SELECT coalesce(max(customer_key), 0) FROM dw_customers)
           + row_number() OVER (ORDER BY db, customer_code),
       true
FROM offered ANTI JOIN known USING (customer_code)
"""
