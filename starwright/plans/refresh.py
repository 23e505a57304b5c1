"""Incremental refresh of an existing warehouse from new extracts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from starwright.operators.reshape import union_with_label, union_all
from starwright.operators.shuffles import is_shuffle_free_scan
from starwright.options import OPTIONS_METADATA_KEY
from starwright.plans.dimensions import load_dimensions
from starwright.plans.facts import load_facts
from starwright.plans.held import (
    hold_dropped_lines,
    retry_held_lines,
    merge_recovered_lines,
)
from starwright.plans.load import Load, StagedLoad
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location, Sources
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.sources.warehouse import EXPORT_NAMES, Warehouse, open_warehouse


def warehouse_refresh(
    spark: SparkSession,
    source: Location | Sources,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the extracts into the existing warehouse and report the changes to each table.

    ``warehouse`` defaults to the extracts' location. Dimensions are merged first, so lines that
    reference new members load too. All tables are published atomically: a failed run leaves nothing
    visible to readers, and a rerun produces the same tables. If ``output`` is the published
    warehouse itself, only the fact month partitions affected by the extracts are read and
    rewritten. Lines recovered by a retry at ``output`` are also loaded.
    """
    existing = open_warehouse(spark, warehouse or source)
    store = Store(spark, output)
    extracts, cleared_drafts = merge_recovered_lines(
        open_extracts(spark, source), store
    )

    with Scratch(spark) as scratch:
        dim_loads = load_dimensions(spark, extracts, scratch, existing)
        staged_dims = _write_all(dim_loads, existing, store)
        dimensions = existing.with_drafts(staged.table for staged in staged_dims)
        fact_load = load_facts(extracts, dimensions, scratch, existing)
        if not is_shuffle_free_scan(fact_load.stored):
            # The table and the change log both read the updated facts; materialise to shuffle once.
            fact_load = replace(fact_load, stored=scratch.keep(fact_load.stored))
        changes = {
            EXPORT_NAMES[load.spec]: _count_changes(load)
            for load in (*dim_loads, fact_load)
        }
        changes = union_with_label(changes, "table_name")
        staged_facts, change_log = run_concurrently(
            spark,
            lambda: fact_load.write(store, in_place=existing.lives_in(store)),
            lambda: store.write(TableSpec.like("refresh_changes", changes), changes),
        )
        metadata = {OPTIONS_METADATA_KEY: existing.options.to_note()}
        store.publish(
            [*chain(*staged_dims), *staged_facts, change_log, *cleared_drafts], metadata
        )
    for staged in (*staged_dims, staged_facts):
        store.compact(staged.quarantine.spec)

    counts_after = {
        name: store.read(spec.name).agg(count("*").alias("rows_after"))
        for spec, name in EXPORT_NAMES.items()
    }
    return change_log.rows.join(
        union_with_label(counts_after, "table_name"), "table_name"
    )


def dropped_lines_retry(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Retry dropped lines after a dimension merge to separate early-arriving from invalid lines.

    ``first_reason`` and ``reason_after`` name the first failed lookup in each attempt. The merged
    dimensions are published to ``output``. Lines that still fail are stored there for the next run,
    regardless of what its extracts contain. Recovered lines are loaded by the next refresh.
    """
    extracts = open_extracts(spark, location)
    warehouse = open_warehouse(spark, location)
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        dim_loads = load_dimensions(spark, extracts, scratch, warehouse)
        _, staged_dims = run_concurrently(
            spark,
            lambda: hold_dropped_lines(extracts, warehouse, store),
            lambda: _write_all(dim_loads, warehouse, store),
        )
    store.publish(chain(*staged_dims))
    return retry_held_lines(
        extracts, warehouse.with_drafts(staged.table for staged in staged_dims), store
    )


def _write_all(
    loads: list[Load], warehouse: Warehouse, store: Store
) -> list[StagedLoad]:
    writes = (
        partial(load.write, store, in_place=warehouse.lives_in(store, load.spec))
        for load in loads
    )
    return run_concurrently(store.spark, *writes)


def _count_changes(load: Load) -> DataFrame:
    """Count existing, inserted and updated rows using the ``changed`` flag (null for inserts)."""
    flags = [
        load.stored.select("changed"),
        load.inserted.select(lit(None).cast("boolean").alias("changed")),
    ]
    if load.untouched is not None:
        # No columns are read here, so the row count comes from the Parquet footers.
        flags.append(load.untouched.select(lit(False).alias("changed")))
    return union_all(flags).agg(
        count("changed").alias("rows_before"),
        count_if(isnull("changed")).alias("rows_inserted"),
        count_if("changed").alias("rows_changed"),
    )
