"""The result of a table load: the table's new contents and its quarantined rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from starwright.operators.conform import select_declared_columns, conform_to_schema
from starwright.operators.reshape import union_all
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.store import StagedWrite, Store


class StagedLoad(NamedTuple):
    """Staged writes for a table and its quarantine, ready to be published together."""

    table: StagedWrite
    quarantine: StagedWrite


@dataclass(frozen=True)
class Load:
    """A table's ``inserted`` rows and a ``quarantine`` of rejected source rows with a ``reason``.

    A load into an existing table also has the ``stored`` rows, with a ``changed`` flag. If it is
    limited to certain ``partitions``, ``stored`` holds their rows and ``untouched`` holds the rest.
    """

    spec: TableSpec
    inserted: DataFrame
    quarantine: DataFrame
    stored: DataFrame | None = None
    partitions: frozenset[int] | None = None
    untouched: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return the full table contents after the load."""
        return self._union(self.stored, self.untouched)

    def write(self, store: Store, *, in_place: bool = False) -> StagedLoad:
        """Write the table and its quarantine without publishing them.

        Set ``in_place`` when the existing table is in ``store``. Untouched partitions are then left
        as they are instead of being copied, and previously quarantined rows are retained.
        """
        df = self._union(self.stored) if in_place else self.rows()
        staged_writes = run_concurrently(
            store.spark,
            lambda: store.write(self.spec, df, self.partitions if in_place else None),
            lambda: self._write_quarantine(store, in_place),
        )
        return StagedLoad(*staged_writes)

    def publish(self, store: Store, *, in_place: bool = False) -> DataFrame:
        """Write and publish the table and its quarantine, then read back and return the table."""
        staged_load = self.write(store, in_place=in_place)
        store.publish(staged_load)
        store.compact(staged_load.quarantine.spec)
        return store.read(self.spec.name)

    def _write_quarantine(self, store: Store, in_place: bool) -> StagedWrite:
        if not in_place or quarantine_name(self.spec) not in store.tables:
            return store.write(
                quarantine_spec(self.spec, self.quarantine), self.quarantine
            )
        # Rejected lines and rejected facts have different columns, so merge their schemas.
        existing = store.read(quarantine_name(self.spec))
        combined = existing.unionByName(self.quarantine, allowMissingColumns=True)
        spec = quarantine_spec(self.spec, combined)
        new_rows = select_declared_columns(self.quarantine, spec).subtract(
            select_declared_columns(existing, spec)
        )
        return store.write(spec, new_rows, replacing=())

    def _union(self, *existing_dfs: DataFrame | None) -> DataFrame:
        projected_dfs = [
            df.select(*self.spec.columns) for df in existing_dfs if df is not None
        ]
        return union_all([conform_to_schema(self.inserted, self.spec), *projected_dfs])


def quarantine_name(spec: TableSpec) -> str:
    return f"{spec.name}_quarantine"


def quarantine_spec(spec: TableSpec, rejected: DataFrame) -> TableSpec:
    """Return a table's quarantine spec, preserving source types so rejected values still fit."""
    return TableSpec.like(quarantine_name(spec), rejected)


def split_by_reason(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (null ``reason``) and rejected (non-null ``reason``)."""
    is_valid = isnull("reason")
    return df.filter(is_valid).drop("reason"), df.filter(~is_valid)
