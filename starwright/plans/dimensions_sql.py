"""DuckDB SQL for the dimension merges."""

from starwright.functions.expressions_sql import (
    CONTACT_WIDTHS,
    code,
    fits_widths,
    pad_to_five_chars,
)

PRODUCT_ATTRIBUTES = """quantity_per_unit, unit_price, units_in_stock, units_on_order,
    reorder_level, discontinued, category_name, description, picture"""
_CONTACT_ATTRIBUTES = ", ".join(list(CONTACT_WIDTHS)[1:])
_COMPANY_NAME_VALID = f"company_name IS NOT NULL AND {fits_widths(company_name=40)}"

_INCOMING = f"""
incoming_products AS (
    SELECT *, product_id AS member,
           product_name IS NOT NULL AND {fits_widths(product_name=40)} AS may_update,
           may_update AND discontinued IS NOT NULL AND category_name IS NOT NULL
               AND {fits_widths(quantity_per_unit=20, category_name=15)} AS may_insert
    FROM (SELECT DISTINCT * FROM src_products)
    JOIN (SELECT DISTINCT * FROM src_categories) USING (source_db, category_id)
),
incoming_customers AS (
    SELECT * REPLACE ({pad_to_five_chars("customer_id")} AS customer_id),
           {_COMPANY_NAME_VALID} AS may_update,
           may_update AND {fits_widths(customer_id=5, **CONTACT_WIDTHS)} AS may_insert
    FROM (
        SELECT *, {code()} AS member FROM src_customers
        QUALIFY row_number() OVER (PARTITION BY source_db, member ORDER BY customer_id) = 1
    )
),
incoming_suppliers AS (
    SELECT DISTINCT *, supplier_id AS member, {_COMPANY_NAME_VALID} AS may_update,
           may_update AND {fits_widths(**CONTACT_WIDTHS)} AS may_insert
    FROM src_suppliers
)"""


def _merge_dimension_sql(
    entity: str,
    natural_key: str,
    name_column: str,
    attributes: str,
    keep_stored: bool,
    source_order: str,
) -> str:
    return f"""
stored_{entity}s AS (SELECT *, {natural_key} AS member FROM dw_{entity}s WHERE {keep_stored}),
latest_{entity}s AS (
    SELECT member, {name_column} AS latest_name FROM incoming_{entity}s WHERE may_update
    QUALIFY row_number() OVER (PARTITION BY member ORDER BY {source_order} DESC) = 1
),
new_{entity}s AS (
    SELECT * FROM incoming_{entity}s ANTI JOIN stored_{entity}s USING (member) WHERE may_insert
    QUALIFY row_number() OVER (PARTITION BY member ORDER BY {source_order}) = 1
),
{entity}s AS (
    SELECT {entity}_key, {entity}_key AS old_key, {entity}_id,
           coalesce(latest_name, {name_column}) AS {name_column}, {attributes}
    FROM stored_{entity}s LEFT JOIN latest_{entity}s USING (member)
    UNION ALL
    SELECT (SELECT coalesce(max({entity}_key), 0) FROM stored_{entity}s)
               + row_number() OVER (ORDER BY {source_order}, member),
           NULL, {entity}_id, latest_name, {attributes}
    FROM new_{entity}s JOIN latest_{entity}s USING (member)
)"""


def merged_dimensions(keep_stored: bool, source_order: str = "source_db") -> str:
    merge_specs = (
        ("product", "product_id", "product_name", PRODUCT_ATTRIBUTES),
        ("customer", code(), "company_name", _CONTACT_ATTRIBUTES),
        ("supplier", "supplier_id", "company_name", f"{_CONTACT_ATTRIBUTES}, homepage"),
    )
    return ",".join(
        [
            _INCOMING,
            *(
                _merge_dimension_sql(*spec, keep_stored, source_order)
                for spec in merge_specs
            ),
        ]
    )


# Both define the CTEs products, customers and suppliers.
REBUILT_DIMENSIONS = merged_dimensions(keep_stored=False)
REFRESHED_DIMENSIONS = merged_dimensions(keep_stored=True)

DIM_PRODUCTS_UPSERT_SQL = f"""
WITH {REFRESHED_DIMENSIONS} SELECT * REPLACE (hex(picture) AS picture) FROM products
"""
DIM_CUSTOMERS_UPSERT_SQL = f"WITH {REFRESHED_DIMENSIONS} SELECT * FROM customers"
DIM_SUPPLIERS_UPSERT_SQL = f"WITH {REFRESHED_DIMENSIONS} SELECT * FROM suppliers"
