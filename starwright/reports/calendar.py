"""Calendar-based reports on orders and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    year,
)

from starwright.functions import dates
from starwright.sources.calendar import date_spine
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.warehouse import open_warehouse
from starwright.tables import DIM_TIME, ORDERS


def order_calendar_attributes(spark: SparkSession, location: Location) -> DataFrame:
    """Derive calendar attributes from each order's date, even if it is outside the stored calendar."""
    day = dates.day_of("order_date")
    orders = open_extracts(spark, location).distinct(ORDERS, "order_date")
    return orders.select(
        *ORDERS.primary_key,
        dates.date_key(day).alias("date_key"),
        dates.day_name(day).alias("day_name"),
        dayofweek(day).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        dates.week_of_year(day).alias("week_of_year"),
        dates.month_name(day).alias("month_name"),
        month(day).alias("month_of_year"),
        dates.quarter_label(day).alias("quarter_label"),
        year(day).alias("year"),
    )


def weekday_occurrence(spark: SparkSession, location: Location) -> DataFrame:
    """Return each calendar day's order count and weekday ordinal in its month, quarter and year.

    This allows comparing, for example, a third Tuesday with other third Tuesdays.
    """
    daily_order_counts = (
        open_extracts(spark, location)
        .distinct(ORDERS, "order_date")
        .groupBy(dates.day_of("order_date").alias("day"))
        .count()
    )
    periods = ("month", "quarter", "year")
    return (
        date_spine(spark)
        .join(daily_order_counts, "day", "left")
        .select(
            dates.date_key("day").alias("time_key"),
            dayofweek("day").alias("day_of_week"),
            *(
                dates.weekday_number("day", period).alias(f"in_{period}")
                for period in periods
            ),
            coalesce("count", lit(0)).alias("order_count"),
        )
    )


def calendar_activity(spark: SparkSession, location: Location) -> DataFrame:
    """Return the calendar dimension with daily counts of facts ordered, due and shipped."""
    warehouse = open_warehouse(spark, location)
    roles = {
        "order_date_key": "facts_ordered",
        "required_date_key": "facts_due",
        "shipped_date_key": "facts_shipped",
    }
    activity = (
        warehouse.facts.unpivot([], list(roles), "role", "time_key")
        .groupBy("time_key")
        .agg(
            *(count_if(col("role") == role).alias(name) for role, name in roles.items())
        )
    )
    return warehouse.table(DIM_TIME).join(activity, "time_key", "left").fillna(0)
