"""Incremental loads into a partitioned table that read only the partitions a batch affects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starwright.operators.conform import select_declared_columns
from starwright.operators.lookup import prefilter_by_keys
from starwright.operators.shuffles import repartition_for_dedup, estimate_task_count
from starwright.schema import TableSpec
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store, collect_partitions


def append_new_rows(store: Store, spec: TableSpec, batch: DataFrame) -> StagedWrite:
    """Deduplicate a batch and append the rows whose primary key is not yet in the table.

    Rows with the same key must be exact duplicates. They then share a partition, so a duplicate
    is detected no matter when the original was loaded.
    """
    batch = select_declared_columns(batch, spec)
    keys = list(spec.primary_key)
    existing = (
        [_read_candidate_matches(store, spec, batch).select(*keys)]
        if spec.name in store.tables
        else []
    )
    new_rows = repartition_for_dedup(
        batch, keys, estimate_task_count(batch, *existing)
    ).dropDuplicates(keys)
    if existing:
        new_rows = new_rows.join(existing[0], keys, "anti")
    return store.write(spec, new_rows, replacing=())


def upsert(
    store: Store,
    spec: TableSpec,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> StagedWrite:
    """Upsert a batch into a table with one row per primary key, which must determine the partition.

    ``combine`` reduces each key to a single row and receives only keys in the batch. New keys are
    appended, and a partition is rewritten only if one of its existing rows changes.
    """
    batch = select_declared_columns(batch, spec)
    keys = list(spec.primary_key)
    if spec.name not in store.tables:
        return store.write(spec, combine(batch))
    batch_keys = batch.select(*keys)
    matched = _read_candidate_matches(store, spec, batch).join(
        batch_keys.distinct(), keys, "semi"
    )
    with Scratch(store.spark) as scratch:
        existing = scratch.keep(matched.select(*spec.columns))
        merged = select_declared_columns(combine(batch.unionByName(existing)), spec)
        changed = scratch.keep(merged.subtract(existing))
        partitions_to_rewrite = collect_partitions(
            existing.join(changed, keys, "semi"), spec
        )
        unchanged = store.read(spec.name, partitions_to_rewrite).join(
            changed, keys, "anti"
        )
        return store.write(
            spec, changed.unionByName(unchanged), replacing=partitions_to_rewrite
        )


def _read_candidate_matches(
    store: Store, spec: TableSpec, batch: DataFrame
) -> DataFrame:
    """Read a superset of the existing rows whose primary key is in the batch."""
    candidates = store.read(spec.name, collect_partitions(batch, spec))
    return prefilter_by_keys(candidates, batch.select(*spec.primary_key))
