"""Reconcile source order lines with warehouse facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starwright.functions.dates import date_key
from starwright.functions.money import amount_or_zero, gross_total, sum_amount
from starwright.functions.text import customer_code
from starwright.operators.constraints import any_null
from starwright.operators.reshape import union_all
from starwright.plans.dimensions import load_dimensions
from starwright.plans.facts import merge_lines, prepare_lines
from starwright.plans.load import split_by_reason
from starwright.plans.staging import join_lines_to_headers
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.warehouse import Warehouse, open_warehouse

# Maps each line flow report column to the load outcome whose distinct lines it counts.
_LOAD_OUTCOMES = {
    "dropped": "dropped",
    "collided": "outranked",
    "matched": "matched",
    "refused": "refused",
    "inserted": "inserted",
}


def reconcile_line_flow(spark: SparkSession, location: Location) -> DataFrame:
    """Count raw order lines by rebuild outcome, to distinguish source overlap from data loss.

    Each line is ``repeated`` (a duplicate), ``dropped`` (failed a lookup), ``collided`` (with an
    earlier same-day order), ``matched`` (to an earlier source's fact), ``refused`` or ``inserted``.
    This runs the actual load logic but does not publish a warehouse.
    """
    extracts = open_extracts(spark, location)
    with Scratch(spark) as scratch:
        dimension_dfs = {
            load.spec: load.rows() for load in load_dimensions(spark, extracts, scratch)
        }
        lines_df = prepare_lines(extracts, Warehouse(dimension_dfs.get), scratch)
        staged_df, dropped_df = split_by_reason(lines_df)
        outcomes_df = union_all(
            [
                lines_df.select("source_db", lit("delivered").alias("outcome")),
                dropped_df.distinct().select(
                    "source_db", lit("dropped").alias("outcome")
                ),
                merge_lines(staged_df).outcomes().select("source_db", "outcome"),
            ]
        )
        outcome = col("outcome")
        raw_count = count_if(outcome == "delivered")
        report_df = outcomes_df.groupBy("source_db").agg(
            raw_count.alias("raw_rows"),
            (raw_count - count_if(outcome != "delivered")).alias("repeated"),
            *(
                count_if(outcome == value).alias(column)
                for column, value in _LOAD_OUTCOMES.items()
            ),
        )
        return checkpointed(report_df)


def reconcile_daily_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Compare daily line counts and amounts between sources and warehouse to find days to reload.

    The sources are counted at the fact table's grain: the first line per product, customer and day.
    """
    source_totals_df = (
        join_lines_to_headers(
            open_extracts(spark, location), "customer_id", "order_date"
        )
        .filter(~any_null(["customer_id", "order_date"]))
        .groupBy(
            customer_code(), "product_id", date_key("order_date").alias("date_key")
        )
        .agg(min_by(gross_total(), struct("source_db", "order_id")).alias("total"))
        .groupBy("date_key")
        .agg(count("*").alias("source_rows"), sum_amount("total").alias("source_total"))
    )
    fact_totals_df = (
        open_warehouse(spark, location)
        .facts.filter(isnotnull("order_date_key"))
        .groupBy(col("order_date_key").alias("date_key"))
        .agg(
            count("*").alias("fact_rows"), sum_amount("total_price").alias("fact_total")
        )
    )
    counts_match = col("source_rows") == col("fact_rows")
    status = (
        when(isnull("fact_rows"), "source_only")
        .when(isnull("source_rows"), "warehouse_only")
        .when(counts_match & (col("source_total") == col("fact_total")), "equal")
        .otherwise("different")
    )
    return source_totals_df.join(fact_totals_df, "date_key", "full").select(
        "date_key",
        coalesce("source_rows", lit(0)).alias("source_rows"),
        amount_or_zero("source_total").alias("source_total"),
        coalesce("fact_rows", lit(0)).alias("fact_rows"),
        amount_or_zero("fact_total").alias("fact_total"),
        status.alias("status"),
    )
