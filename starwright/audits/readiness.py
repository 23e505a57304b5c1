"""Pre-load source checks for domain violations, duplicate keys and unresolved references."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    when,
)

from starwright import tables
from starwright.functions.dates import day_of
from starwright.functions.money import sum_units
from starwright.functions.text import customer_code, text_width
from starwright.operators.constraints import (
    any_null,
    domain_violation_counts,
    find_duplicate_keys,
)
from starwright.operators.reshape import union_with_label
from starwright.plans.dimensions import DIMENSIONS, Dimension
from starwright.plans.staging import LINE_KEY, join_lines_to_headers
from starwright.schema import TEXT, Field, TableSpec
from starwright.sources.extracts import Extracts, extract_name, open_extracts
from starwright.sources.locations import Location

# The warehouse columns that each source table feeds, under the source's own column names.
_TARGET_FIELDS_BY_SOURCE = {
    tables.PRODUCTS: (
        tables.DIM_PRODUCTS.field("product_name"),
        tables.DIM_PRODUCTS.field("quantity_per_unit"),
    ),
    tables.CATEGORIES: (tables.DIM_PRODUCTS.field("category_name"),),
    tables.SHIPPERS: (
        replace(tables.FACT_ORDERS.field("shipper_company"), name="company_name"),
        replace(tables.FACT_ORDERS.field("shipper_phone"), name="phone"),
    ),
    tables.CUSTOMERS: (
        tables.DIM_CUSTOMERS.field("customer_id"),
        *tables.CONTACT_FIELDS,
    ),
    tables.SUPPLIERS: (
        Field(
            "supplier_id",
            TEXT,
            width=tables.DIM_SUPPLIERS.field("supplier_code").pad_to,
        ),
        *tables.CONTACT_FIELDS,
    ),
    tables.ORDER_DETAILS: (tables.FACT_ORDERS.field("quantity"),),
}

# For each source table, maps its foreign key columns to the referenced tables.
_FOREIGN_KEYS = {
    tables.ORDER_DETAILS: {"order_id": tables.ORDERS, "product_id": tables.PRODUCTS},
    tables.ORDERS: {"customer_id": tables.CUSTOMERS, "ship_via": tables.SHIPPERS},
    tables.PRODUCTS: {
        "supplier_id": tables.SUPPLIERS,
        "category_id": tables.CATEGORIES,
    },
}


def check_domains(spark: SparkSession, location: Location) -> DataFrame:
    """Count the source values that are too long or too large for their warehouse column.

    Returns one row per rule; counts include duplicate rows. Run it before a load to see how much
    will be quarantined.
    """
    extracts = open_extracts(spark, location)
    counts_by_table = {
        extract_name(spec): domain_violation_counts(extracts.table(spec), fields)
        for spec, fields in _TARGET_FIELDS_BY_SOURCE.items()
    }
    return union_with_label(counts_by_table, "table_name")


def check_merge_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Find dimension merge keys that are duplicated within a source.

    ``distinct_rows`` is 1 for exact duplicates; more means the merge has a conflict to resolve.
    """
    extracts = open_extracts(spark, location)

    def find_duplicates(dimension: Dimension) -> DataFrame:
        # Rows sharing a source key are exact duplicates, so the key alone identifies distinct rows.
        source_keys_df = extracts.table(dimension.source).select(
            *dimension.source.primary_key
        )
        keyed_df = dimension.identify(source_keys_df).withColumn(
            "merge_key", col(dimension.member).cast(TEXT)
        )
        return find_duplicate_keys(keyed_df, ["source_db", "merge_key"])

    return union_with_label(
        {extract_name(dim.source): find_duplicates(dim) for dim in DIMENSIONS},
        "table_name",
    )


def check_fact_merge_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Find fact merge key collisions: multiple orders for the same product, customer and day.

    ``surplus_quantity`` is the quantity the load loses by keeping only the first of those orders.
    """
    lines_df = join_lines_to_headers(
        open_extracts(spark, location), "customer_id", "order_date"
    )
    first_order_quantity = coalesce(min_by("quantity", "order_id"), lit(0))
    return (
        lines_df.filter(~any_null(["customer_id", "order_date"]))
        .select(*LINE_KEY, "quantity", "customer_id", "order_date")
        .distinct()
        .groupBy(
            "source_db",
            "product_id",
            customer_code().alias("customer_code"),
            day_of("order_date").alias("order_day"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
            (sum_units("quantity") - first_order_quantity).alias("surplus_quantity"),
        )
        .filter(col("line_count") > 1)
    )


def check_source_references(spark: SparkSession, location: Location) -> DataFrame:
    """Count null, resolved and orphan foreign keys per source database.

    ``own_rows`` match a parent row in the same database, ``other_rows`` only in another, and
    ``missing_rows`` in none. Each distinct row is counted once per foreign key.
    """
    extracts = open_extracts(spark, location)

    def check_table(spec: TableSpec, foreign_keys: dict[str, TableSpec]) -> DataFrame:
        df = extracts.distinct(spec)
        counts_by_column = {
            name: _count_references(df, name, extracts, foreign_keys[name])
            for name in foreign_keys
        }
        return union_with_label(counts_by_column, "column_name")

    return union_with_label(
        {
            extract_name(spec): check_table(spec, _FOREIGN_KEYS[spec])
            for spec in _FOREIGN_KEYS
        },
        "table_name",
    )


def source_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Profile the text columns of the dimension sources, to size the warehouse's columns.

    For each column and source, reports the total, null and blank row counts, the number of
    distinct values, and the maximum width.
    """
    extracts = open_extracts(spark, location)

    def unpivot_text(spec: TableSpec) -> DataFrame:
        text_columns = [
            f.name for f in spec.fields if f.type == TEXT and f.name != "source_db"
        ]
        return extracts.table(spec).unpivot(
            "source_db", text_columns, "column_name", "value"
        )

    group_keys = ["table_name", "column_name", "source_db"]
    row_count = col("count")
    width = col("width")
    return (
        union_with_label(
            {extract_name(dim.source): unpivot_text(dim.source) for dim in DIMENSIONS},
            "table_name",
        )
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("width", text_width("value"))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_units(when(width.isNull(), row_count)).alias("null_rows"),
            sum_units(when(width == 0, row_count)).alias("blank_rows"),
            count(width).alias("distinct_values"),
            F.max(width).alias("max_width"),
        )
    )


def _count_references(
    df: DataFrame, column: str, extracts: Extracts, parent: TableSpec
) -> DataFrame:
    def normalize_key(name: str) -> Column:
        return (customer_code(name) if parent == tables.CUSTOMERS else col(name)).alias(
            "value"
        )

    keys_by_side = {
        "uses": df.select("source_db", normalize_key(column)),
        "holds": extracts.table(parent).select(
            "source_db", normalize_key(parent.primary_key[-1])
        ),
    }
    # Pre-aggregate to one row per value and database, so hot keys cannot skew the window.
    key_counts_df = (
        union_with_label(keys_by_side, "side")
        .groupBy("value", "source_db")
        .agg(*(count_if(col("side") == side).alias(side) for side in keys_by_side))
    )
    match_status = (
        when(isnull("value"), "null")
        .when(col("holds") > 0, "own")
        .when(F.max("holds").over(Window.partitionBy("value")) > 0, "other")
        .otherwise("missing")
    )
    count_exprs = (
        sum_units(when(col("resolves") == status, col("uses"))).alias(f"{status}_rows")
        for status in ("null", "own", "other", "missing")
    )
    referenced_df = key_counts_df.withColumn("resolves", match_status).filter(
        col("uses") > 0
    )
    return referenced_df.groupBy("source_db").agg(*count_exprs)
