"""Streaming jobs for order headers: daily counts, running totals and the join to order lines."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
)

from starwright.functions.dates import date_key, day_of, month_partition
from starwright.functions.money import gross_total
from starwright.functions.text import customer_code
from starwright.operators.incremental import append_new_rows
from starwright.operators.lookup import lookup
from starwright.operators.reshape import union_with_label, union_all
from starwright.plans.lines import LINE_ARCHIVE
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store, collect_partitions
from starwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    read_stream,
    run_stream,
    open_stream_store,
)
from starwright.tables import ORDER_DETAILS, ORDERS

DAILY_ORDERS = "daily_orders"
PAIRED_LINES = "paired_lines"
RECEIVED_COUNTS = "received_counts"

ORDERS_BY_DAY = replace(
    ORDERS,
    name="orders_by_day",
    partition=lambda: month_partition(date_key("order_date")),
    sort_by=("order_date",),
)
HEADER_ARCHIVE = replace(
    ORDERS,
    name="order_headers",
    partition=LINE_ARCHIVE.partition,
    sort_by=LINE_ARCHIVE.sort_by,
)

# Maximum gap, in either direction, between the entry times of a line and its matching header.
JOIN_WINDOW = timedelta(days=7)


def stream_daily_orders(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily order and customer counts, correcting past days when late orders arrive.

    Each order is counted once, on its order date. ``late_count`` counts those entered on a later day.
    """
    store = open_stream_store(spark, output, "daily_orders")
    orders = read_stream(spark, location, ORDERS, pace).filter(isnotnull("order_date"))
    run_stream(orders, store, partial(_recompute_daily_counts, store), pace)
    return store.read(DAILY_ORDERS)


def stream_order_line_join(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Join streaming lines to headers entered within a week of them, regardless of arrival order.

    Each match is written by the micro-batch that completes it. Spark's stream-stream join would
    have to drop late rows at a watermark or keep both streams in executor state indefinitely.
    """
    store = open_stream_store(spark, output, "order_line_join")
    headers = read_stream(spark, location, ORDERS, pace).withColumn(
        "is_header", lit(True)
    )
    lines = read_stream(spark, location, ORDER_DETAILS, pace).withColumn(
        "is_header", lit(False)
    )
    combined = headers.unionByName(lines, allowMissingColumns=True)
    run_stream(combined, store, partial(_join_batch, store), pace)
    return store.read(PAIRED_LINES)


def stream_reconcile_counts(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the reconciliation report's source row counts as headers and lines stream in.

    Every received row is counted, including duplicates, so the counts match the source tables.
    """
    store = open_stream_store(spark, output, "reconcile_counts")
    streams = {
        spec.name: read_stream(spark, location, spec, pace).select(
            "source_db", "entered_at"
        )
        for spec in (ORDERS, ORDER_DETAILS)
    }
    increments = union_with_label(streams, "table").select(
        lit("OLTP").alias("source_type"),
        concat_ws(".", "source_db", "table").alias("table_name"),
        lit(1).cast("bigint").alias("row_counts"),
        col("entered_at").alias("first_entered_at"),
        col("entered_at").alias("last_entered_at"),
    )
    run_stream(increments, store, partial(_increment_counts, store), pace)
    return store.read(RECEIVED_COUNTS)


def _recompute_daily_counts(
    store: Store, batch: DataFrame, _scratch: Scratch
) -> list[StagedWrite]:
    """Recompute counts for days with new orders, since distinct customer counts are not additive."""
    orders_write = append_new_rows(store, ORDERS_BY_DAY, batch)
    group_keys = ["source_db", "order_day"]
    orders = orders_write.rows.withColumn("order_day", day_of("order_date"))
    unchanged_counts = []
    if DAILY_ORDERS in store.tables:
        affected_days = orders.select(*group_keys).distinct()
        existing_orders = store.read(ORDERS_BY_DAY.name, orders_write.partitions)
        existing_orders = existing_orders.withColumn("order_day", day_of("order_date"))
        orders = orders.unionByName(
            lookup(existing_orders, affected_days, group_keys, "semi")
        )
        unchanged_counts.append(
            store.read(DAILY_ORDERS).join(affected_days, group_keys, "anti")
        )

    updated_counts = orders.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        count_distinct(customer_code()).alias("customer_count"),
        count_if(day_of("entered_at") > col("order_day")).alias("late_count"),
    )
    spec = TableSpec.like(DAILY_ORDERS, updated_counts)
    return [
        orders_write,
        store.write(spec, union_all([updated_counts, *unchanged_counts])),
    ]


def _join_batch(store: Store, batch: DataFrame, _scratch: Scratch) -> list[StagedWrite]:
    headers, lines = run_concurrently(
        store.spark,
        lambda: append_new_rows(store, HEADER_ARCHIVE, batch.filter("is_header")),
        lambda: append_new_rows(store, LINE_ARCHIVE, batch.filter(~col("is_header"))),
    )
    matches = [_join_within_window(lines.rows, headers.rows)]
    if PAIRED_LINES in store.tables:
        matches.append(
            _join_within_window(
                lines.rows, _read_archive_in_window(store, HEADER_ARCHIVE, lines.rows)
            )
        )
        matches.append(
            _join_within_window(
                _read_archive_in_window(store, LINE_ARCHIVE, headers.rows), headers.rows
            )
        )
    joined = union_all(matches)
    return [
        headers,
        lines,
        store.write(TableSpec.like(PAIRED_LINES, joined), joined, replacing=()),
    ]


def _read_archive_in_window(
    store: Store, archive: TableSpec, incoming: DataFrame
) -> DataFrame:
    """Read the archive's month partitions that overlap the join window of any incoming row."""
    entered_at = col("entered_at")
    window = lit(JOIN_WINDOW)
    timestamps = explode(array(entered_at - window, entered_at, entered_at + window))
    timestamps_df = incoming.select(timestamps.alias("entered_at"))
    return store.read(archive.name, collect_partitions(timestamps_df, archive))


def _join_within_window(lines: DataFrame, headers: DataFrame) -> DataFrame:
    headers = headers.withColumnRenamed("entered_at", "header_entered_at")
    gap = F.abs(col("entered_at") - col("header_entered_at"))
    return (
        lookup(lines, headers, ORDERS.primary_key, "inner")
        .filter(gap <= lit(JOIN_WINDOW))
        .select(
            *ORDER_DETAILS.primary_key,
            "customer_id",
            "order_date",
            gross_total().alias("total_price"),
            greatest("entered_at", "header_entered_at").alias("complete_at"),
        )
    )


def _increment_counts(
    store: Store, batch: DataFrame, _scratch: Scratch
) -> list[StagedWrite]:
    if RECEIVED_COUNTS in store.tables:
        batch = batch.unionByName(store.read(RECEIVED_COUNTS))
    counts = batch.groupBy("source_type", "table_name").agg(
        F.sum("row_counts").alias("row_counts"),
        F.min("first_entered_at").alias("first_entered_at"),
        F.max("last_entered_at").alias("last_entered_at"),
    )
    return [store.write(TableSpec.like(RECEIVED_COUNTS, counts), counts)]
