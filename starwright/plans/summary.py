"""A monthly sales summary per product, maintained incrementally from the fact table.

The summary is decoupled from the loads. It records which fact folders it was built from, and a
refresh recomputes only the month partitions whose folders have changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from starwright.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    UNDATED_PARTITION,
    key_month,
    date_to_key,
    month_partition,
)
from starwright.functions.money import sum_amount, sum_units
from starwright.operators.shuffles import (
    estimate_tasks_unless_skewed,
    repartition_by_keys,
)
from starwright.plans.facts import load_facts
from starwright.plans.maintenance import reload_period
from starwright.schema import TableSpec
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.sources.warehouse import open_warehouse, published_warehouse
from starwright.tables import FACT_ORDERS

SALES_SUMMARY = "sales_summary"

_GROUP_KEYS = ("order_month", "product_key")
_SUMMARISED_FOLDERS_KEY = "summarised folders"
# Refreshed together: the undated partition can hold keys from the calendar's first and last months.
_BOUNDARY_PARTITIONS = {
    UNDATED_PARTITION,
    date_to_key(FIRST_DAY) // 100,
    date_to_key(LAST_DAY) // 100,
}


def summarise(facts: DataFrame) -> DataFrame:
    """Aggregate row count, distinct buyers, quantity and revenue by month and product."""
    facts = facts.withColumn("order_month", key_month("order_date_key"))
    # Without the repartition, Spark shuffles all metrics twice: by buyer and then by group.
    return (
        repartition_by_keys(
            facts, _GROUP_KEYS, estimate_tasks_unless_skewed(facts, _GROUP_KEYS)
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("customer_key").alias("buyers"),
            sum_units("quantity").alias("total_quantity"),
            sum_amount("total_price").alias("revenue"),
        )
    )


def refresh_summary(store: Store) -> DataFrame:
    """Incrementally refresh the summary from the facts in ``store``, and read it back."""
    current = {
        str(month): folders
        for month, folders in store.folders(FACT_ORDERS.name).items()
    }
    previous = store.notes.get(_SUMMARISED_FOLDERS_KEY, {})
    stale_months = {
        int(month)
        for month in current.keys() | previous.keys()
        if current.get(month) != previous.get(month)
    }
    if stale_months & _BOUNDARY_PARTITIONS:
        stale_months |= _BOUNDARY_PARTITIONS
    if stale_months or SALES_SUMMARY not in store.tables:
        summary = summarise(store.read(FACT_ORDERS.name, stale_months))
        month_start_key = col("order_month") * 100 + 1
        spec = TableSpec.like(
            SALES_SUMMARY, summary, partition=lambda: month_partition(month_start_key)
        )
        store.publish(
            [store.write(spec, summary, replacing=stale_months)],
            {_SUMMARISED_FOLDERS_KEY: current},
        )
    return store.read(SALES_SUMMARY)


def sales_summary_refresh(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Reload a period and merge the extracts, refreshing the sales summary after each step.

    ``status`` marks each row of the final summary as ``new``, ``changed`` or ``same``.
    """
    extracts = open_extracts(spark, location)
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    warehouse.copy_to(store, [FACT_ORDERS])
    initial = refresh_summary(store)
    reload_period(store, extracts, warehouse, first_day, last_day)
    refresh_summary(store)
    with Scratch(spark) as scratch:
        fact_load = load_facts(extracts, warehouse, scratch, published_warehouse(store))
        fact_load.publish(store, in_place=True)
    final = refresh_summary(store)

    # Wrap the metrics in a struct for a null-safe comparison.
    metrics = struct(*final.drop(*_GROUP_KEYS).columns)
    initial = initial.select(*_GROUP_KEYS, metrics).toDF(
        *(f"first_{name}" for name in _GROUP_KEYS), "first"
    )
    join_condition = [
        col(name).eqNullSafe(col(f"first_{name}")) for name in _GROUP_KEYS
    ]
    joined = final.join(initial, join_condition, "left")
    status = when(isnull("first"), "new").when(col("first") == metrics, "same")
    return joined.select(*final.columns, status.otherwise("changed").alias("status"))
