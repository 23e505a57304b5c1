"""Shipping performance and order backlog reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from starwright.errors import SchemaMismatch
from starwright.functions.dates import FIRST_DAY, LAST_DAY, day_of, month_start
from starwright.operators.constraints import any_null
from starwright.plans.staging import DATE_ROLES, with_shipper
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.tables import ORDERS

_BACKLOG_COLUMNS = ("open_orders", "overdue_orders")


def shipper_punctuality(spark: SparkSession, location: Location) -> DataFrame:
    """Report each shipper's monthly orders, late shipments and exact median days to ship.

    Timestamps are truncated to dates. An order is late if it ships after its required date.
    """
    extracts = open_extracts(spark, location)
    keys = ("source_db", "ship_via", "order_month")
    order_date, due_date, ship_date = map(day_of, DATE_ROLES)
    # Compute the median from a days-to-ship histogram, which stays small at any order volume.
    histogram = (
        extracts.distinct(ORDERS, *DATE_ROLES, "ship_via")
        .filter(~any_null(["order_date", "required_date"]))
        .withColumn("order_month", month_start(order_date))
        .groupBy(*keys, datediff(ship_date, order_date).alias("days"))
        .agg(
            count("*").alias("orders"),
            count(ship_date).alias("shipped"),
            count_if(ship_date > due_date).alias("late"),
        )
    )
    monthly = histogram.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"),
        F.sum("shipped").alias("shipped_count"),
        F.sum("late").alias("late_count"),
        percentile("days", 0.5, col("orders")).alias("median_days"),
    )
    enriched = with_shipper(monthly, extracts, "inner").withColumnRenamed(
        "ship_via", "shipper_id"
    )
    return enriched.select(
        "source_db",
        "shipper_id",
        "order_month",
        "shipper_company",
        *monthly.columns[len(keys) :],
    )


def open_order_backlog(spark: SparkSession, location: Location) -> DataFrame:
    """Count end-of-day open and overdue orders per database over the order entry date range.

    To avoid exploding each order into one row per open day, an order emits +1 when it opens or
    becomes overdue and -1 when it ships. The backlog is the running sum of those deltas.
    """
    extracts = open_extracts(spark, location)
    start, end = _get_entry_date_range(extracts.table(ORDERS))
    order_date, due_date, ship_date = map(day_of, DATE_ROLES)
    overdue_date = when(due_date < order_date, order_date).when(
        due_date >= order_date, date_add(due_date, 1)
    )
    deltas = concat(
        *map(
            _steps, _BACKLOG_COLUMNS, (order_date, overdue_date), (ship_date, ship_date)
        )
    )
    daily_deltas = (
        extracts.distinct(ORDERS, *DATE_ROLES)
        .select("source_db", inline(deltas))
        .filter(col("day") <= end)
        .groupBy("source_db", greatest("day", lit(start)).alias("as_of"))
        .agg(
            *(
                F.sum(when(col("backlog") == b, col("step"))).alias(b)
                for b in _BACKLOG_COLUMNS
            )
        )
    )
    databases = (
        extracts.table(ORDERS).select("source_db").distinct().filter(lit(start <= end))
    )
    date_spine = databases.withColumn("as_of", explode(sequence(lit(start), lit(end))))
    # Each window partition has at most one row per calendar day.
    running_window = Window.partitionBy("source_db").orderBy("as_of")
    return (
        date_spine.join(daily_deltas, ["source_db", "as_of"], "left")
        .fillna(0)
        .withColumns(
            {
                backlog: F.sum(backlog).over(running_window)
                for backlog in _BACKLOG_COLUMNS
            }
        )
    )


def _get_entry_date_range(orders: DataFrame) -> tuple[date, date]:
    """Return the order entry date range clamped to the calendar, with start > end if empty."""
    min_date, max_date = orders.agg(
        day_of(F.min("entered_at")), day_of(F.max("entered_at"))
    ).first()
    if min_date is None and not orders.isEmpty():
        raise SchemaMismatch(
            "the orders lack entered_at, which only stacked extracts have"
        )
    return max(min_date or LAST_DAY, FIRST_DAY), min(max_date or FIRST_DAY, LAST_DAY)


def _steps(backlog: str, joins: Column, leaves: Column) -> Column:
    """Build an order's +1 and -1 deltas; both dates are null if it never enters the backlog."""
    enters_backlog = joins.isNotNull() & (leaves.isNull() | (leaves > joins))
    return array(
        *(
            struct(
                lit(backlog).alias("backlog"),
                when(enters_backlog, day).alias("day"),
                lit(delta).alias("step"),
            )
            for day, delta in ((joins, 1), (leaves, -1))
        )
    )
