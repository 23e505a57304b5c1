"""DuckDB SQL for the product feed jobs."""

from starwright.functions.expressions_sql import pad_to_five_chars


def _number(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN {trimmed} SIMILAR TO '{pattern}' THEN TRY_CAST({trimmed} AS {sql_type}) END"


_PARSE_EXPRESSIONS = {
    "discontinued": """CASE WHEN lower(trim(discontinued, ' ')) IN ('1', 'true') THEN true
                            WHEN lower(trim(discontinued, ' ')) IN ('0', 'false') THEN false END""",
    "reorder_level": _number("reorder_level", "[+-]?[0-9]+", "SMALLINT"),
    "unit_price": _number("unit_price", "[+-]?[0-9]+([.][0-9]+)?", "DECIMAL(19, 4)"),
    "units_in_stock": _number("units_in_stock", "[+-]?[0-9]+", "SMALLINT"),
    "units_on_order": _number("units_on_order", "[+-]?[0-9]+", "SMALLINT"),
}
_PARSED_VALUES = ", ".join(
    f"{expr} AS {name}" for name, expr in _PARSE_EXPRESSIONS.items()
)
_PARSE_ERRORS = ", ".join(
    f"CASE WHEN trim({name}, ' ') <> '' AND {expr} IS NULL THEN '{name}' END"
    for name, expr in _PARSE_EXPRESSIONS.items()
)

PARSED_FEED = f"""
parsed_feed AS (
    SELECT DISTINCT * REPLACE ({_PARSED_VALUES}), concat_ws(',', {_PARSE_ERRORS}) AS bad_columns
    FROM src_product_feed
)"""

CONFORM_SCHEMA_SQL = f"""
WITH {PARSED_FEED}
SELECT feed_id, product_id, {pad_to_five_chars("supplier_id")} AS supplier_code, product_name,
       quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level, discontinued,
       NULL::VARCHAR AS category_name, bad_columns
FROM parsed_feed
"""

MULTI_LOAD_MERGE_SQL = """
WITH loads AS (
    SELECT *, landed_at::DATE AS load_day FROM src_product_feed WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, load_day, source_db ORDER BY changed_at DESC, feed_id DESC) = 1
)
SELECT product_id, last_value(product_name) OVER history AS product_name, supplier_id, category_id,
       quantity_per_unit, load_day AS first_load_day, max(load_day) OVER history AS last_load_day,
       count(*) OVER history AS loads
FROM loads
WINDOW history AS (
    PARTITION BY product_id ORDER BY load_day, source_db
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER history = 1
"""
