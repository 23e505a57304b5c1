"""DuckDB SQL for the streaming product dimension; new keys assume the feed is a single batch."""

from starwright.functions.expressions_sql import fits_widths
from starwright.plans.feed_sql import PARSED_FEED

_ATTRIBUTES = """quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level,
    discontinued, category_name"""

STREAM_DIM_PRODUCTS_SQL = f"""
WITH {PARSED_FEED},
firsts AS (
    SELECT *, first(product_name) OVER (
        PARTITION BY product_id ORDER BY changed_at DESC, feed_id DESC) AS latest_name
    FROM parsed_feed JOIN src_categories USING (source_db, category_id)
    WHERE bad_columns = '' AND product_id IS NOT NULL AND product_name IS NOT NULL
      AND discontinued IS NOT NULL AND category_name IS NOT NULL
      AND {fits_widths(product_name=40, quantity_per_unit=20, category_name=15)}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, feed_id) = 1
)
SELECT product_key, product_key AS old_key, product_id,
       coalesce(latest_name, product_name) AS product_name, {_ATTRIBUTES}
FROM dw_products LEFT JOIN (SELECT product_id, latest_name FROM firsts) USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dw_products)
           + row_number() OVER (ORDER BY product_id),
       NULL, product_id, latest_name, {_ATTRIBUTES}
FROM firsts ANTI JOIN dw_products USING (product_id)
"""
