"""Daily demand forecasting per product category.

Recent demand for a single category is noisy, so the forecast is top-down. A smoothed weekly level,
a day-of-week profile and a seasonal adjustment from the same weeks last year are estimated from
total demand. The total is then allocated to categories by their smoothed shares.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    dayofweek,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from starwright.functions.dates import date_to_key
from starwright.functions.money import sum_units
from starwright.reports.star import dated_facts, with_category, with_order_day
from starwright.sources.locations import Location
from starwright.sources.scratch import checkpointed
from starwright.sources.warehouse import open_warehouse

# Exponential decay factors, applied per week of age.
_LEVEL_DECAY = 0.6
_SHARE_DECAY = 0.9
_WEEKDAY_DECAY = 0.98
_YEAR_LAG_DAYS = 364
# Last year's seasonal ratio is one noisy observation, so it is damped by an exponent. A fraction of
# the current level is added to its numerator and denominator to keep it finite if either is zero.
_SEASON_DAMPING = 0.7
_SEASON_SMOOTHING = 0.05


def category_demand_forecast(
    spark: SparkSession,
    location: Location,
    start: date = date(2024, 3, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily units from ``start`` onwards, using only earlier facts.

    ``actual_quantity`` is the quantity recorded in the warehouse for that day, for evaluation.
    """
    warehouse = open_warehouse(spark, location)
    last_day = start + timedelta(days - 1)
    facts = dated_facts(warehouse).filter(
        col("order_date_key") <= date_to_key(last_day)
    )
    units_by_date_key = (
        with_category(facts, warehouse)
        .filter(isnotnull("category_name"))
        .groupBy("category_name", "order_date_key")
        .agg(sum_units("quantity").alias("units"))
    )
    daily = checkpointed(with_order_day(units_by_date_key, warehouse))
    daily = daily.select("category_name", "order_day", "units")
    history = daily.filter(col("order_day") < start)
    # Measure age from the last day with facts. Later days are not loaded yet, not zero demand.
    history_end = (history.agg(F.max("order_day")).first()[0] or start) + timedelta(1)
    age = datediff(lit(history_end), "order_day")
    history = history.withColumns({"age": age, "units": greatest("units", lit(0))})

    weights = history.groupBy("category_name").agg(
        _decayed_units(_SHARE_DECAY).alias("weight")
    )
    weekday_rates = _units_per_weight(history, (start - history_end).days, days)
    units_per_weight = element_at(lit(weekday_rates), dayofweek("forecast_day"))
    actual = daily.toDF("category_name", "forecast_day", "actual_quantity")
    return (
        weights.withColumn("forecast_day", explode(sequence(lit(start), lit(last_day))))
        .join(actual, ["category_name", "forecast_day"], "left")
        .fillna({"actual_quantity": 0})
        .select(
            *actual.columns,
            (col("weight") * units_per_weight).alias("forecast_quantity"),
        )
    )


def _units_per_weight(history: DataFrame, gap_days: int, days: int) -> list[float]:
    """Return expected demand per unit of category weight for each weekday, starting with Sunday."""
    age = col("age")
    weekday = dayofweek("order_day")
    max_age = _YEAR_LAG_DAYS - gap_days % _YEAR_LAG_DAYS
    min_age = max(max_age - days + 1, 1)
    totals = history.agg(
        F.max(age).alias("span"),
        _decayed_units(_SHARE_DECAY).alias("weight"),
        _decayed_units(_LEVEL_DECAY).alias("recent"),
        _decayed_units(_LEVEL_DECAY, skip=_YEAR_LAG_DAYS).alias("year_before"),
        sum_units(when(age.between(min_age, max_age), col("units"))).alias(
            "year_ahead"
        ),
        array(
            *(_decayed_units(_WEEKDAY_DECAY, only=weekday == n) for n in range(1, 8))
        ).alias("days"),
    ).first()
    if not totals.weight:
        return [0.0] * 7

    level = _weekly_level(totals.recent, totals.span)
    # Weight the seasonal adjustment by how much of last year's baseline the history covers.
    baseline_days = max(totals.span - _YEAR_LAG_DAYS, 0)
    coverage = 1 - _LEVEL_DECAY ** (baseline_days / 7)
    baseline = _weekly_level(totals.year_before, max(baseline_days, 1))
    seasonal_level = totals.year_ahead * 7 / (max_age - min_age + 1)
    smoothing = _SEASON_SMOOTHING * level + 1
    level *= ((seasonal_level + smoothing) / (baseline + smoothing)) ** (
        _SEASON_DAMPING * coverage
    )
    return [
        level * day_units / sum(totals.days) / totals.weight
        for day_units in totals.days
    ]


def _decayed_units(decay: float, skip: int = 0, only: Column | bool = True) -> Column:
    """Sum the units older than ``skip`` days, exponentially weighted by ``decay`` per week."""
    weeks = floor((col("age") - skip - 1) / 7)
    return F.sum(
        when((weeks >= 0) & only, col("units") * F.pow(decay, weeks)).otherwise(0.0)
    )


def _weekly_level(decayed_units: float, span_days: int) -> float:
    """Convert an exponentially weighted sum over ``span_days`` days to units per week."""
    weeks, remaining_days = divmod(span_days, 7)
    full_weeks_weight = (1 - _LEVEL_DECAY**weeks) / (1 - _LEVEL_DECAY)
    return decayed_units / (
        full_weeks_weight + _LEVEL_DECAY**weeks * remaining_days / 7
    )
