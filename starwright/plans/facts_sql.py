"""DuckDB SQL for the fact table loads."""

from starwright.functions.expressions_sql import NET_AMOUNT, fits_widths
from starwright.plans.staging_sql import WAREHOUSE_RESOLVED_LINES

FACT_MERGE_KEY = "product_key, customer_key, order_date_key"

IS_VALID_FACT = f"""coalesce(
    discount IS NOT NULL AND shipper_company IS NOT NULL AND shipper_phone IS NOT NULL
    AND quantity BETWEEN -32768 AND 32767 AND abs(total_price) < 1000000000000000
    AND {fits_widths(shipper_company=40, shipper_phone=40)}, false)"""


def fact_columns(order_id: str, shipped_date_key: str = "NULL::INT") -> str:
    return f"""product_key, customer_key, supplier_key, order_date_key, required_date_key,
    {shipped_date_key} AS shipped_date_key, {order_id} AS order_id, unit_price,
    TRY_CAST(quantity AS SMALLINT) AS quantity, discount,
    TRY_CAST(total_price AS DECIMAL(19, 4)) AS total_price, shipper_company, shipper_phone"""


def merged_facts(
    keep_stored: bool,
    order_by: str = "source_db",
    shipped_date_key: str = "NULL::INT",
    stored: str = "dw_order_facts",
) -> str:
    """Build the CTEs that merge ``lines`` into ``facts``, with ``is_new`` and ``changed`` flags."""
    return f"""
stored_facts AS (SELECT * FROM {stored} WHERE {keep_stored}),
continuing AS (
    SELECT * FROM lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_db, {FACT_MERGE_KEY} ORDER BY order_id) = 1
),
latest_orders AS (
    SELECT {FACT_MERGE_KEY}, order_id AS latest_id FROM continuing
    QUALIFY row_number() OVER (PARTITION BY {FACT_MERGE_KEY} ORDER BY {order_by} DESC) = 1
),
new_facts AS (
    SELECT * FROM continuing ANTI JOIN stored_facts USING ({FACT_MERGE_KEY}) WHERE {IS_VALID_FACT}
    QUALIFY row_number() OVER (PARTITION BY {FACT_MERGE_KEY} ORDER BY {order_by}) = 1
),
facts AS (
    SELECT {fact_columns("coalesce(latest_id, order_id)", "shipped_date_key")}, false AS is_new,
           latest_id IS NOT NULL AND latest_id IS DISTINCT FROM stored_facts.order_id AS changed
    FROM stored_facts LEFT JOIN latest_orders USING ({FACT_MERGE_KEY})
    UNION ALL
    SELECT {fact_columns("latest_id", shipped_date_key)}, true, false
    FROM new_facts JOIN latest_orders USING ({FACT_MERGE_KEY})
)"""


FACT_ORDERS_UPSERT_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES}, {merged_facts(keep_stored=True)}
SELECT * EXCLUDE (is_new, changed) FROM facts
"""

FACT_ORDER_LINES_SQL = f"""
WITH {WAREHOUSE_RESOLVED_LINES},
discounted AS (SELECT * REPLACE ({NET_AMOUNT} AS total_price) FROM lines WHERE reason IS NULL)
SELECT {fact_columns("order_id", "shipped_date_key")}, source_db
FROM discounted WHERE {IS_VALID_FACT}
QUALIFY row_number() OVER (PARTITION BY order_id, {FACT_MERGE_KEY} ORDER BY source_db) = 1
"""
