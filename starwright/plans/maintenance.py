"""Maintenance jobs for what a merge never fixes: null shipped dates, stale measures and constraint violations."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    when,
)

from starwright.functions.dates import (
    in_partitions,
    key_month,
    date_to_key,
    month_partitions,
)
from starwright.functions.money import sum_amount
from starwright.operators.constraints import (
    any_null,
    field_violations,
    first_violation,
    foreign_key_violations,
    primary_key_violations,
)
from starwright.operators.lookup import lookup
from starwright.operators.merge import split_matches
from starwright.operators.reshape import union_with_label
from starwright.plans.dimensions import DIMENSIONS, Dimension
from starwright.plans.facts import load_facts
from starwright.plans.load import Load, split_by_reason
from starwright.plans.staging import filter_orders, with_date_keys
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.store import Store, collect_partitions
from starwright.sources.warehouse import EXPORT_NAMES, Warehouse, open_warehouse
from starwright.tables import FACT_ORDERS, ORDERS


def shipped_date_backfill(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Backfill null shipped date keys, write the fact table and report which rows were filled.

    Order ids are reused across source databases, so the join also matches on the order date. The
    first source with a matching shipped order supplies the date. Non-null keys are never updated.
    """
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    orders = with_date_keys(
        open_extracts(spark, location).table(ORDERS), warehouse.options
    )
    shipped_orders = orders.filter(~any_null(["order_date_key", "shipped_date_key"]))
    affected, unaffected = warehouse.split_facts(
        collect_partitions(shipped_orders, FACT_ORDERS)
    )
    affected = checkpointed(_with_shipped_dates(affected, shipped_orders))
    facts = affected.unionByName(unaffected.withColumn("filled", lit(False)))
    if warehouse.lives_in(store):
        months = collect_partitions(affected.filter("filled"), FACT_ORDERS)
        rows_to_rewrite = affected.filter(in_partitions("order_date_key", months))
        store.publish([store.write(FACT_ORDERS, rows_to_rewrite, replacing=months)])
    else:
        store.replace(FACT_ORDERS, facts)
    return facts.select(
        *FACT_ORDERS.primary_key, "order_id", "shipped_date_key", "filled"
    )


def reload_period(
    store: Store,
    extracts: Extracts,
    dimensions: Warehouse,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite the stored facts in an inclusive date range with facts loaded from the extracts.

    Only orders in the range are staged, and only the overlapping month partitions are rewritten.
    """
    bounds = (lit(day).cast("timestamp_ntz") for day in (first_day, last_day))
    months = month_partitions(first_day, last_day)
    in_period = col("order_date_key").between(
        date_to_key(first_day), date_to_key(last_day)
    )
    retained_facts = store.read(FACT_ORDERS.name, months).filter(
        ~in_period.eqNullSafe(True)
    )

    with Scratch(store.spark) as scratch:
        extracts = filter_orders(extracts, col("order_date").between(*bounds), scratch)
        period_load = load_facts(extracts, dimensions, scratch)
        load = replace(period_load, stored=retained_facts, partitions=months)
        load.publish(store, in_place=True)


def fact_period_reload(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Reload a period in a copy of the fact table, and compare each month before and after.

    Use this to propagate measures corrected in a source, since a merge never updates them.
    If ``output`` is the published warehouse itself, the reload runs in place.
    """
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    warehouse.copy_to(store, [FACT_ORDERS])
    before = store.read(FACT_ORDERS.name)
    reload_period(store, open_extracts(spark, location), warehouse, first_day, last_day)

    snapshots = union_with_label(
        {"before": before, "after": store.read(FACT_ORDERS.name)}, "side"
    )
    is_before = col("side") == "before"
    return snapshots.groupBy(key_month("order_date_key").alias("order_month")).agg(
        count_if(is_before).alias("rows_before"),
        count_if(~is_before).alias("rows_after"),
        sum_amount(when(is_before, col("total_price"))).alias("total_before"),
        sum_amount(when(~is_before, col("total_price"))).alias("total_after"),
    )


def enforce_fact_constraints(store: Store, dimensions: Warehouse) -> DataFrame:
    """Rewrite the stored fact table without rows that violate its constraints, and read it back.

    Exact duplicates are deduplicated. Distinct rows that share a primary key are all quarantined,
    since there is no way to tell which one is correct.
    """
    key = list(FACT_ORDERS.primary_key)
    facts = store.read(FACT_ORDERS.name)
    with Scratch(store.spark) as scratch:
        key_violations = scratch.keep(
            primary_key_violations(facts, key).select(*key, "problem")
        )
        checked = lookup(
            _with_violation_reason(facts, dimensions, scratch),
            key_violations,
            key,
            profile=facts,
        )
        # Most rows are valid and have a unique key, so only the flagged rows need deduplication.
        has_violation = isnotnull("reason") | isnotnull("problem")
        flagged = scratch.keep(checked.filter(has_violation).drop("problem").distinct())
        valid, invalid = split_by_reason(flagged)
        conflicting, unique = split_matches(
            valid, primary_key_violations(valid, key), key
        )

        accepted = (
            checked.filter(~has_violation).select(*facts.columns).unionByName(unique)
        )
        rejected = invalid.unionByName(
            conflicting.withColumn("reason", lit("primary key: repeated"))
        )
        return Load(FACT_ORDERS, accepted, rejected).publish(store, in_place=True)


def fact_constrained_rewrite(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Rewrite a copy of the fact table so that it satisfies every declared constraint.

    Parquet does not enforce constraints, so a table written by other tools may violate any of them.
    Violating rows are quarantined with their reason, and later in-place jobs leave them there.
    """
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    warehouse.copy_to(store, [FACT_ORDERS])
    return enforce_fact_constraints(store, warehouse)


def dimension_duplicate_repair(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, keeping the lowest surrogate key and remapping facts to it.

    Publishes the four repaired tables and returns each removed key with its fact count.
    """
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    jobs = (
        partial(checkpointed, _map_duplicate_keys(dimension, warehouse))
        for dimension in DIMENSIONS
    )
    key_maps = dict(zip(DIMENSIONS, run_concurrently(spark, *jobs)))

    repaired = {FACT_ORDERS: warehouse.facts}
    for dimension, key_map in key_maps.items():
        key = dimension.key
        repaired[dimension.spec] = lookup(
            warehouse.table(dimension.spec), key_map, key, "anti"
        )
        repaired[FACT_ORDERS] = (
            lookup(repaired[FACT_ORDERS], key_map, key, profile=warehouse.facts)
            .withColumn(key, coalesce("new_key", key))
            .drop("new_key")
        )
    store.publish(
        run_concurrently(
            spark, *(partial(store.write, *item) for item in repaired.items())
        )
    )

    before = warehouse.facts
    after = store.read(FACT_ORDERS.name)
    reports = {
        EXPORT_NAMES[dimension.spec]: _count_remapped_facts(
            key_map, dimension.key, before, after
        )
        for dimension, key_map in key_maps.items()
    }
    return union_with_label(reports, "table_name")


def _with_shipped_dates(facts: DataFrame, shipped_orders: DataFrame) -> DataFrame:
    """Fill null shipped date keys from the shipped orders, and flag those rows as ``filled``."""
    join_keys = ["order_id", "order_date_key"]
    first_source_date = min_by("shipped_date_key", "source_db").alias(
        "shipped_date_key"
    )
    shipments = shipped_orders.groupBy(*join_keys).agg(first_source_date)
    # Most historical facts already have a shipped date, so exclude them from the join.
    has_key = isnotnull("shipped_date_key")
    candidates = lookup(
        facts.filter(~has_key).drop("shipped_date_key"), shipments, join_keys
    )
    already_shipped = facts.filter(has_key).withColumn("filled", lit(False))
    return already_shipped.unionByName(candidates.withColumn("filled", has_key))


def _with_violation_reason(
    facts: DataFrame, dimensions: Warehouse, scratch: Scratch
) -> DataFrame:
    """Add a ``reason`` column with the first field or foreign key constraint each fact violates."""
    # Join against the orphan keys, since there are far fewer of them than valid keys.
    orphans = scratch.keep(foreign_key_violations(facts, FACT_ORDERS, dimensions.table))
    violations = field_violations(facts, FACT_ORDERS.fields)
    flagged = facts
    for name in (field.name for field in FACT_ORDERS.foreign_keys):
        orphan_keys = orphans.filter(col("column_name") == name).select(
            col("key_value").alias(name), lit(True).alias(f"unknown_{name}")
        )
        flagged = lookup(flagged, orphan_keys, name, profile=facts)
        violations[f"{name}: unknown"] = col(f"unknown_{name}")
    return flagged.select(*facts.columns, first_violation(violations).alias("reason"))


def _map_duplicate_keys(dimension: Dimension, warehouse: Warehouse) -> DataFrame:
    """Map each redundant surrogate key to its member's lowest key, returned as ``new_key``."""
    members = dimension.identify(warehouse.table(dimension.spec))
    canonical_keys = dimension.keys_in(warehouse).withColumnRenamed(
        dimension.key, "new_key"
    )
    joined = lookup(
        members.select(dimension.member, dimension.key),
        canonical_keys,
        dimension.member,
    )
    return joined.filter(col(dimension.key) > col("new_key")).drop(dimension.member)


def _count_remapped_facts(
    key_map: DataFrame, key: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    counts_before = before.groupBy(col(key).alias("old_key")).agg(
        count("*").alias("facts_moved")
    )
    counts_after = after.groupBy(col(key).alias("new_key")).agg(
        count("*").alias("facts_after")
    )
    key_map = key_map.withColumnRenamed(key, "old_key")
    counts = lookup(
        key_map.join(counts_before, "old_key", "left"),
        counts_after,
        "new_key",
        profile=key_map,
    )
    return counts.select("old_key", "new_key", "facts_moved", "facts_after").fillna(0)
