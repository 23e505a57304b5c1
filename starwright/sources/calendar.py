"""The calendar dimension, generated from a date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    year,
)

from starwright.functions import dates
from starwright.operators.conform import conform_to_schema
from starwright.tables import DIM_TIME

_CALENDAR_END = dates.LAST_DAY + timedelta(days=1)


def date_spine(
    spark: SparkSession, start: date = dates.FIRST_DAY, end: date = _CALENDAR_END
) -> DataFrame:
    """Generate one ``day`` row per date in ``[start, end)``; empty if ``start >= end``."""
    offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("day"))


def build_calendar(
    spark: SparkSession, start: date = dates.FIRST_DAY, end: date = _CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension from ``date_spine``. Numeric attributes are unpadded strings."""
    days = date_spine(spark, start, end).select(
        dates.date_key("day").alias("time_key"),
        col("day").alias("date"),
        dates.day_name("day").alias("day"),
        dayofweek("day").alias("day_of_week"),
        dayofmonth("day").alias("day_of_month"),
        dayofyear("day").alias("day_of_year"),
        dates.week_of_year("day").alias("week_of_year"),
        dates.month_name("day").alias("month"),
        month("day").alias("month_of_year"),
        dates.quarter_label("day").alias("quarter_of_year"),
        year("day").alias("year"),
    )
    return conform_to_schema(days, DIM_TIME)
