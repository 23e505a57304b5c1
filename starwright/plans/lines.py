"""Jobs that use only order lines: computing totals, combining sources and archiving extracts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starwright.functions import money
from starwright.functions.dates import date_key, month_partition, month_start
from starwright.operators.incremental import append_new_rows
from starwright.operators.shuffles import repartition_for_dedup, estimate_task_count
from starwright.plans.staging import LINE_KEY, MEASURES
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.store import Store
from starwright.tables import ORDER_DETAILS

LINE_ARCHIVE = replace(
    ORDER_DETAILS,
    name="order_lines",
    partition=lambda: month_partition(date_key("entered_at")),
    sort_by=("entered_at",),
)


def line_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the exact gross and discounted total of every order line.

    Discounts are applied at four decimal places. An out-of-range discount, such as 15 entered for
    15%, yields a null rate and net total.
    """
    lines = open_extracts(spark, location).distinct(ORDER_DETAILS, *MEASURES)
    return lines.select(
        *LINE_KEY,
        money.gross_total().alias("gross_total"),
        money.discount_rate().alias("discount_rate"),
        money.net_total(money.gross_total()).alias("net_total"),
    )


def union_distinct(spark: SparkSession, location: Location) -> DataFrame:
    """Deduplicate order lines across all source databases, counting the sources of each line.

    A line with conflicting values across databases appears once per version.
    """
    source_lines = open_extracts(spark, location).table(ORDER_DETAILS)
    lines = repartition_for_dedup(
        source_lines, ["order_id", "product_id"], estimate_task_count(source_lines)
    )
    return lines.groupBy("order_id", "product_id", *MEASURES).agg(
        count_distinct("source_db").alias("sources")
    )


def append_order_lines(store: Store, extract: DataFrame) -> None:
    """Archive an extract's lines without validation. Overlaps and replays add no duplicates."""
    store.publish([append_new_rows(store, LINE_ARCHIVE, extract)])
    store.compact(LINE_ARCHIVE)


def archive_summary(store: Store) -> DataFrame:
    """Aggregate the archive's line count, quantity and gross amount by source and entry month."""
    lines = store.read(LINE_ARCHIVE.name)
    return lines.groupBy(
        "source_db", month_start("entered_at").alias("entry_month")
    ).agg(
        count("*").alias("line_count"),
        money.sum_units("quantity").alias("total_quantity"),
        money.sum_amount(money.gross_total()).alias("gross"),
    )
