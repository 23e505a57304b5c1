"""DuckDB SQL for the warehouse maintenance jobs."""

from starwright.functions.expressions_sql import (
    CALENDAR,
    code,
    fits_widths,
    total,
    union_all,
)
from starwright.plans.facts_sql import merged_facts
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES

SHIPPED_DATE_BACKFILL_SQL = f"""
WITH {CALENDAR},
shipments AS (
    SELECT order_id, ordered.time_key AS order_date_key, shipped.time_key AS shipped_on
    FROM src_orders
    JOIN calendar ordered ON ordered.midnight = order_date
    JOIN calendar shipped ON shipped.midnight = shipped_date
    QUALIFY row_number() OVER (PARTITION BY order_id, order_date ORDER BY source_db) = 1
)
SELECT product_key, customer_key, supplier_key, order_date_key, order_id,
       coalesce(f.shipped_date_key, shipped_on) AS shipped_date_key,
       f.shipped_date_key IS NULL AND shipped_on IS NOT NULL AS filled
FROM dw_order_facts f LEFT JOIN shipments USING (order_id, order_date_key)
"""

FACT_PERIOD_RELOAD_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES}, {merged_facts(keep_stored=False)},
all_rows AS (
    SELECT order_date_key, total_price, true AS earlier,
           coalesce(order_date_key NOT BETWEEN 20240101 AND 20240331, true) AS later
    FROM dw_order_facts
    UNION ALL
    SELECT order_date_key, total_price, false, true
    FROM facts WHERE order_date_key BETWEEN 20240101 AND 20240331
)
SELECT (order_date_key // 100)::INT AS order_month,
       count(*) FILTER (earlier) AS rows_before, count(*) FILTER (later) AS rows_after,
       {total("CASE WHEN earlier THEN total_price END")} AS total_before,
       {total("CASE WHEN later THEN total_price END")} AS total_after
FROM all_rows GROUP BY 1
"""

FACT_CONSTRAINED_REWRITE_SQL = f"""
WITH {CALENDAR}
SELECT * FROM (SELECT DISTINCT * FROM dw_order_facts)
WHERE COLUMNS(* EXCLUDE (required_date_key, shipped_date_key)) IS NOT NULL
  AND {fits_widths(shipper_company=40, shipper_phone=40)}
  AND product_key IN (SELECT product_key FROM dw_products)
  AND customer_key IN (SELECT customer_key FROM dw_customers)
  AND supplier_key IN (SELECT supplier_key FROM dw_suppliers)
  AND order_date_key IN (SELECT time_key FROM calendar)
  AND (required_date_key IS NULL OR required_date_key IN (SELECT time_key FROM calendar))
  AND (shipped_date_key IS NULL OR shipped_date_key IN (SELECT time_key FROM calendar))
QUALIFY count(*) OVER (PARTITION BY product_key, customer_key, supplier_key, order_date_key) = 1
"""

_NATURAL_KEYS = {"product": "product_id", "customer": code(), "supplier": "supplier_id"}

DIMENSION_DUPLICATE_REPAIR_SQL = union_all(
    f"""SELECT 'dw_{entity}s' AS table_name, old_key, min(old_key) OVER same AS new_key,
               facts_moved, (sum(facts_moved) OVER same)::BIGINT AS facts_after
        FROM (
            SELECT d.{entity}_key AS old_key, {natural_key} AS member,
                   count(f.{entity}_key) AS facts_moved
            FROM dw_{entity}s d LEFT JOIN dw_order_facts f ON f.{entity}_key = d.{entity}_key
            GROUP BY 1, 2
        )
        WINDOW same AS (PARTITION BY member)
        QUALIFY old_key > new_key""" for entity, natural_key in _NATURAL_KEYS.items()
)
