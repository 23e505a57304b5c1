"""DuckDB SQL for the SCD Type 2 product history."""

from starwright.plans.feed_sql import PARSED_FEED

_TRACKED_COLUMNS = "product_name, supplier_id, category_id, quantity_per_unit, unit_price, discontinued"
_HAS_CHANGED = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER history" for c in _TRACKED_COLUMNS.split(", ")
)
_HISTORY_WINDOW = "WINDOW history AS (PARTITION BY product_id ORDER BY changed_at)"

DIM_PRODUCTS_HISTORY_SQL = f"""
WITH {PARSED_FEED},
accepted AS (
    FROM parsed_feed
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND discontinued IS NOT NULL
      AND bad_columns NOT LIKE '%unit_price%'
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY feed_id DESC) = 1
),
openings AS (FROM accepted {_HISTORY_WINDOW} QUALIFY {_HAS_CHANGED})
SELECT product_id, (row_number() OVER history)::INT AS version, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current, {_TRACKED_COLUMNS}
FROM openings {_HISTORY_WINDOW}
"""
