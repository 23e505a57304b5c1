"""Table definitions for the source order databases and the sales star schema built from them."""

from __future__ import annotations

from starwright.functions.dates import month_partition
from starwright.schema import (
    BIGINT,
    BINARY,
    BOOLEAN,
    FLOAT,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    TableSpec,
)

# The columns that customers and suppliers share, with their widths in the warehouse.
CONTACT_FIELDS = (
    Field("company_name", TEXT, required=True, width=40),
    Field("contact_name", TEXT, width=30),
    Field("contact_title", TEXT, width=30),
    Field("address", TEXT, width=60),
    Field("city", TEXT, width=15),
    Field("region", TEXT, width=15),
    Field("postal_code", TEXT, width=10),
    Field("country", TEXT, width=15),
    Field("phone", TEXT, width=24),
    Field("fax", TEXT, width=24),
)
CONTACT_COLUMNS = tuple(field.name for field in CONTACT_FIELDS)

# Extracts of the order databases. Rows that share a primary key are exact duplicates.

_SOURCE = Field("source_db", TEXT)
_SOURCE_CONTACT = tuple(Field(name, TEXT) for name in CONTACT_COLUMNS)

CATEGORIES = TableSpec(
    "categories",
    (
        Field("category_id", BIGINT),
        _SOURCE,
        Field("category_name", TEXT),
        Field("description", TEXT),
        Field("picture", BINARY),
    ),
    primary_key=("source_db", "category_id"),
)

SHIPPERS = TableSpec(
    "shippers",
    (
        Field("shipper_id", BIGINT),
        _SOURCE,
        Field("company_name", TEXT),
        Field("phone", TEXT),
    ),
    primary_key=("source_db", "shipper_id"),
)

CUSTOMERS = TableSpec(
    "customers",
    (Field("customer_id", TEXT), _SOURCE, *_SOURCE_CONTACT),
    primary_key=("source_db", "customer_id"),
)

SUPPLIERS = TableSpec(
    "suppliers",
    (Field("supplier_id", BIGINT), _SOURCE, *_SOURCE_CONTACT, Field("homepage", TEXT)),
    primary_key=("source_db", "supplier_id"),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", BIGINT),
        _SOURCE,
        Field("product_name", TEXT),
        Field("supplier_id", BIGINT),
        Field("category_id", BIGINT),
        Field("quantity_per_unit", TEXT),
        Field("unit_price", MONEY),
        Field("units_in_stock", SMALLINT),
        Field("units_on_order", SMALLINT),
        Field("reorder_level", SMALLINT),
        Field("discontinued", BOOLEAN),
    ),
    primary_key=("source_db", "product_id"),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", BIGINT),
        _SOURCE,
        Field("customer_id", TEXT),
        Field("order_date", TIMESTAMP),
        Field("required_date", TIMESTAMP),
        Field("shipped_date", TIMESTAMP),
        Field("ship_via", BIGINT),
        Field("entered_at", TIMESTAMP),
    ),
    primary_key=("source_db", "order_id"),
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        Field("order_id", BIGINT),
        _SOURCE,
        Field("product_id", BIGINT),
        Field("unit_price", MONEY),
        Field("quantity", INT),
        Field("discount", FLOAT),
        Field("entered_at", TIMESTAMP),
    ),
    primary_key=("source_db", "order_id", "product_id"),
)

PRODUCT_FEED = TableSpec(
    "product_feed",
    (
        Field("feed_id", BIGINT),
        _SOURCE,
        Field("changed_at", TIMESTAMP),
        Field("landed_at", TIMESTAMP),
        Field("product_id", BIGINT),
        Field("product_name", TEXT),
        Field("supplier_id", BIGINT),
        Field("category_id", BIGINT),
        Field("quantity_per_unit", TEXT),
        Field("unit_price", TEXT),
        Field("units_in_stock", TEXT),
        Field("units_on_order", TEXT),
        Field("reorder_level", TEXT),
        Field("discontinued", TEXT),
    ),
    primary_key=("feed_id",),
)

# Warehouse tables: a date dimension, three other dimensions and one fact table.

DIM_TIME = TableSpec(
    "dim_time",
    (
        Field("time_key", INT, required=True),
        Field("date", TIMESTAMP),
        Field("day", TEXT, width=9),
        Field("day_of_week", TEXT, width=1),
        Field("day_of_month", TEXT, width=2),
        Field("day_of_year", TEXT, width=3),
        Field("week_of_year", TEXT, width=2),
        Field("month", TEXT, width=9),
        Field("month_of_year", TEXT, width=2),
        Field("quarter_of_year", TEXT, width=9),
        Field("year", TEXT, width=4, pad_to=4),
    ),
    primary_key=("time_key",),
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        Field("product_key", BIGINT, required=True),
        Field("product_id", BIGINT, required=True),
        Field("product_name", TEXT, required=True, width=40),
        Field("quantity_per_unit", TEXT, width=20),
        Field("unit_price", MONEY),
        Field("units_in_stock", SMALLINT),
        Field("units_on_order", SMALLINT),
        Field("reorder_level", SMALLINT),
        Field("discontinued", BOOLEAN, required=True),
        Field("category_name", TEXT, required=True, width=15),
        Field("description", TEXT),
        Field("picture", BINARY),
    ),
    primary_key=("product_key",),
)

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (
        Field("customer_key", BIGINT, required=True),
        Field("customer_id", TEXT, required=True, width=5, pad_to=5),
        *CONTACT_FIELDS,
    ),
    primary_key=("customer_key",),
)

DIM_SUPPLIERS = TableSpec(
    "dim_suppliers",
    (
        Field("supplier_key", BIGINT, required=True),
        Field("supplier_id", BIGINT, required=True),
        Field("supplier_code", TEXT, pad_to=5),
        *CONTACT_FIELDS,
        Field("homepage", TEXT),
    ),
    primary_key=("supplier_key",),
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        Field("product_key", BIGINT, required=True, references=DIM_PRODUCTS),
        Field("customer_key", BIGINT, required=True, references=DIM_CUSTOMERS),
        Field("supplier_key", BIGINT, required=True, references=DIM_SUPPLIERS),
        Field("order_date_key", INT, required=True, references=DIM_TIME),
        Field("required_date_key", INT, references=DIM_TIME),
        Field("shipped_date_key", INT, references=DIM_TIME),
        Field("order_id", BIGINT, required=True),
        Field("unit_price", MONEY, required=True),
        Field("quantity", SMALLINT, required=True),
        Field("discount", FLOAT, required=True),
        Field("total_price", MONEY, required=True),
        Field("shipper_company", TEXT, required=True, width=40),
        Field("shipper_phone", TEXT, required=True, width=40),
    ),
    primary_key=("product_key", "customer_key", "supplier_key", "order_date_key"),
    partition=lambda: month_partition("order_date_key"),
    sort_by=("order_date_key",),
)
# A product has one supplier per source, so this key pair has low cardinality in the fact table.
PRODUCT_AND_SUPPLIER = ("product_key", "supplier_key")
