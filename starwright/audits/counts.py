"""Row count reconciliation between the source databases and the warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from starwright import tables
from starwright.operators.reshape import union_with_label, union_all
from starwright.schema import TableSpec
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.warehouse import Warehouse, open_warehouse

# Maps each warehouse table to the source table its rows are loaded from.
SOURCE_TABLE_BY_TARGET = {
    tables.DIM_PRODUCTS: tables.PRODUCTS,
    tables.DIM_CUSTOMERS: tables.CUSTOMERS,
    tables.DIM_SUPPLIERS: tables.SUPPLIERS,
    tables.FACT_ORDERS: tables.ORDER_DETAILS,
}


def row_count(df: DataFrame, source_type: str, table_name: str) -> DataFrame:
    """Return a table's row count as a single labelled row, even if the table is empty."""
    return df.agg(
        lit(source_type).alias("source_type"),
        lit(table_name).alias("table_name"),
        count("*").alias("row_counts"),
    )


def build_row_count_report(
    extracts: Extracts,
    warehouse: Warehouse,
    targets: Collection[TableSpec] = tuple(SOURCE_TABLE_BY_TARGET),
) -> DataFrame:
    """Count rows in ``targets`` (OLAP) and, per database, in their raw source tables (OLTP).

    A database present in any of those source tables gets a count for each, defaulting to 0.
    """
    sources = {
        target: source
        for target, source in SOURCE_TABLE_BY_TARGET.items()
        if target in targets
    }
    raw_dfs = {
        spec.name: extracts.table(spec).select("source_db") for spec in sources.values()
    }
    source_counts_df = (
        union_with_label(raw_dfs, "table")
        .groupBy("source_db")
        .agg(*(count_if(col("table") == name).alias(name) for name in raw_dfs))
        .unpivot("source_db", list(raw_dfs), "table", "row_counts")
        .select(
            lit("OLTP").alias("source_type"),
            concat_ws(".", "source_db", "table").alias("table_name"),
            "row_counts",
        )
    )
    target_count_dfs = (
        row_count(warehouse.table(spec), "OLAP", f"dw.{spec.name}") for spec in sources
    )
    return union_all([source_counts_df, *target_count_dfs])


def reconcile_row_counts(spark: SparkSession, location: Location) -> DataFrame:
    """Report row counts for the sources and the existing warehouse without running a load."""
    return build_row_count_report(
        open_extracts(spark, location), open_warehouse(spark, location)
    )
