"""DuckDB SQL for inferred dimension members and the facts that reference them."""

from starwright.functions.expressions_sql import CALENDAR, code, union_all
from starwright.plans.dimensions_sql import REFRESHED_DIMENSIONS
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import resolved_lines

_MEMBER_COLUMNS = {
    "product": ("product_id", "product_name"),
    "customer": (code(), "company_name"),
    "supplier": ("supplier_id", "company_name"),
}
_EXTENDED_DIMENSIONS = ",".join(f"""
missing_{dim}s AS (
    SELECT member, row_number() OVER (ORDER BY member) + coalesce(greatest(
               (SELECT max({dim}_key) FROM dw_{dim}s),
               (SELECT max({dim}_key) FROM dw_order_facts)), 0) AS member_key
    FROM (SELECT DISTINCT {natural_key} AS member FROM waiting WHERE {dim}_key IS NULL)
),
extended_{dim}s AS (
    SELECT {dim}_id, {dim}_key FROM dw_{dim}s UNION ALL FROM missing_{dim}s
)""" for dim, (natural_key, _) in _MEMBER_COLUMNS.items())
_REPORTS = union_all(
    f"""SELECT 'dw_{dim}s' AS table_name, member::VARCHAR AS member_id, member_key,
               {dim}_key IS NOT NULL AS completed, coalesce({name_column}, 'Unknown') AS member_name,
               (SELECT count(*) FROM facts f WHERE is_new AND f.{dim}_key = member_key)
                   AS fact_rows
        FROM missing_{dim}s LEFT JOIN {dim}s ON {natural_key} = member"""
    for dim, (natural_key, name_column) in _MEMBER_COLUMNS.items()
)

FACT_INFERRED_MEMBERS_SQL = f"""
WITH {CALENDAR}, {REFRESHED_DIMENSIONS}, {resolved_lines("first_try", "dw_")},
waiting AS (
    SELECT first_try.*, supplier_id, customer_id
    FROM first_try
    JOIN src_products USING (source_db, product_id)
    JOIN src_orders USING (source_db, order_id)
    WHERE reason IN ('product', 'supplier', 'customer') AND supplier_id IS NOT NULL
      AND order_date_key IS NOT NULL AND required_date_key IS NOT NULL
      AND (customer_key IS NOT NULL OR length({code()}) BETWEEN 1 AND 5)
),
{_EXTENDED_DIMENSIONS}, {resolved_lines("lines", "extended_")}, {merged_facts(keep_stored=True)}
FROM ({_REPORTS})
"""
