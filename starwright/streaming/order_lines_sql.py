"""DuckDB SQL for the expected results of the order line streams once all lines have arrived."""

from starwright.functions.expressions_sql import GROSS_AMOUNT
from starwright.plans.facts_sql import IS_VALID_FACT, FACT_MERGE_KEY, fact_columns
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES

_LATEST_ORDER = f"first(order_id) OVER (PARTITION BY {FACT_MERGE_KEY} ORDER BY source_db DESC, order_id)"

STREAM_FACT_ORDERS_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES},
firsts AS (
    SELECT *, {_LATEST_ORDER} AS latest_id FROM lines WHERE reason IS NULL AND {IS_VALID_FACT}
    QUALIFY row_number() OVER (PARTITION BY {FACT_MERGE_KEY} ORDER BY source_db, order_id) = 1
)
SELECT {fact_columns("latest_id")} FROM firsts
"""

STREAM_LINE_VALIDATION_SQL = f"""
SELECT source_db, entered_at::DATE AS entry_day,
       CASE WHEN unit_price IS NULL THEN 'null_price'
            WHEN quantity IS NULL THEN 'null_quantity'
            WHEN discount IS NULL THEN 'null_discount'
            WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'quantity_range'
            WHEN abs({GROSS_AMOUNT}) >= 1000000000000000 THEN 'total_overflow'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count
FROM (SELECT DISTINCT * FROM src_order_details)
GROUP BY 1, 2, 3
"""
