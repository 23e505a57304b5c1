"""DuckDB SQL for the incremental warehouse refresh."""

from starwright.functions.expressions_sql import CALENDAR, union_all
from starwright.plans.dimensions_sql import REFRESHED_DIMENSIONS
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES, resolved_lines

_NAME_COLUMNS = {
    "product": "product_name",
    "customer": "company_name",
    "supplier": "company_name",
}
_DIMENSION_CHANGES = union_all(
    f"""SELECT 'dw_{entity}s', count(old_key), count(*) - count(old_key),
               count(old_key) FILTER (merged.{column} IS DISTINCT FROM stored.{column}), count(*)
        FROM {entity}s merged LEFT JOIN dw_{entity}s stored ON stored.{entity}_key = old_key"""
    for entity, column in _NAME_COLUMNS.items()
)

WAREHOUSE_REFRESH_SQL = f"""
WITH {CALENDAR}, {REFRESHED_DIMENSIONS}, {resolved_lines("lines", "")},
     {merged_facts(keep_stored=True)}
SELECT 'dw_order_facts' AS table_name, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (changed) AS rows_changed,
       count(*) AS rows_after
FROM facts
UNION ALL {_DIMENSION_CHANGES}
"""

DROPPED_LINES_RETRY_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES}, {REFRESHED_DIMENSIONS}, {resolved_lines("retried", "")}
SELECT source_db, order_id, product_id, lines.reason AS first_reason,
       retried.reason AS reason_after, retried.reason IS NULL AS recovered
FROM lines JOIN retried USING (source_db, order_id, product_id)
WHERE lines.reason IS NOT NULL
"""
