"""Validate the existing warehouse against its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starwright.functions.dates import key_month
from starwright.functions.money import GRAND_TOTAL_TYPE, gross_total, net_total
from starwright.operators import constraints
from starwright.operators.reshape import union_with_label
from starwright.sources.locations import Location
from starwright.sources.warehouse import EXPORT_NAMES, open_warehouse
from starwright.tables import FACT_ORDERS


def check_primary_key(spark: SparkSession, location: Location) -> DataFrame:
    """Find fact table primary keys that are duplicated or contain a null."""
    facts_df = open_warehouse(spark, location).facts
    return constraints.primary_key_violations(facts_df, FACT_ORDERS.primary_key)


def check_foreign_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Find fact table foreign keys with no match in their dimension or the calendar.

    Each orphan key is listed once per column, with the number of facts that reference it.
    """
    warehouse = open_warehouse(spark, location)
    return constraints.foreign_key_violations(
        warehouse.facts, FACT_ORDERS, warehouse.table
    )


def check_not_null(spark: SparkSession, location: Location) -> DataFrame:
    """Count the nulls in every required column of the warehouse.

    Columns without nulls are listed with 0, so the report has the same rows on every run.
    """
    warehouse = open_warehouse(spark, location)
    counts_by_table = {
        name: constraints.null_counts(warehouse.table(spec), spec)
        for spec, name in EXPORT_NAMES.items()
    }
    return union_with_label(counts_by_table, "table_name").select(
        "table_name", "column_name", "null_rows", "total_rows"
    )


def check_total_price(spark: SparkSession, location: Location) -> DataFrame:
    """Classify stored totals as gross, net, wrong or incomplete, and count them per month.

    ``difference`` is the sum of the stored totals minus the recomputed gross totals.
    """
    stored_total = col("total_price")
    gross = col("gross")
    classification = (
        when(stored_total.isNull() | gross.isNull(), "incomplete")
        .when(stored_total == gross, "gross")
        .when(stored_total == net_total(gross), "net")
        .otherwise("wrong")
    )
    return (
        open_warehouse(spark, location)
        .facts.withColumn("gross", gross_total())
        .groupBy(
            key_month("order_date_key").alias("order_month"),
            classification.alias("verdict"),
        )
        .agg(
            count("*").alias("fact_rows"),
            F.sum(stored_total - gross).cast(GRAND_TOTAL_TYPE).alias("difference"),
        )
    )
