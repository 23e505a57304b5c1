"""Warehouse drift detection in DuckDB SQL."""

from starwright.plans.facts_sql import FACT_MERGE_KEY, merged_facts
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES


def _changed_columns_sql(columns: str) -> str:
    cases = (
        f"CASE WHEN d.{c} IS DISTINCT FROM s.{c} THEN '{c}' END"
        for c in columns.split()
    )
    return f"concat_ws(',', {', '.join(cases)})"


_STALE_PRODUCT_COLUMNS = _changed_columns_sql(
    "category_name discontinued quantity_per_unit reorder_level unit_price"
)
_STALE_FACT_COLUMNS = _changed_columns_sql(
    "supplier_key required_date_key unit_price quantity discount total_price "
    "shipper_company shipper_phone"
)

DIMENSION_DRIFT_SQL = f"""
WITH first_listing AS (
    FROM src_products LEFT JOIN src_categories USING (source_db, category_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_db) = 1
)
SELECT product_key, product_id,
       CASE WHEN source_db IS NULL THEN 'retired' ELSE 'stale' END AS status,
       CASE WHEN source_db IS NULL THEN '' ELSE {_STALE_PRODUCT_COLUMNS} END AS stale_columns
FROM dw_products d LEFT JOIN first_listing s USING (product_id)
WHERE status = 'retired' OR stale_columns <> ''
"""

FACT_DRIFT_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES}, {merged_facts(keep_stored=False)}
SELECT {FACT_MERGE_KEY}, d.order_id, CASE WHEN s.is_new THEN 'stale' ELSE 'gone' END AS status,
       CASE WHEN s.is_new THEN {_STALE_FACT_COLUMNS} ELSE '' END AS stale_columns,
       d.total_price AS stored_total, s.total_price::DECIMAL(30, 4) AS source_total
FROM dw_order_facts d LEFT JOIN facts s USING ({FACT_MERGE_KEY})
WHERE (status = 'gone' OR stale_columns <> '')
  AND order_date_key IN (SELECT time_key FROM src_orders JOIN calendar ON midnight = order_date)
"""
