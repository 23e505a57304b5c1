"""Parquet tables that follow the write-audit-publish pattern.

Overwriting a Parquet folder in place exposes partial results and loses the old data if the job
fails. Instead, every write goes to a new folder, and a small versioned manifest lists the current
folders of each table. Publishing commits the next manifest, atomically for any number of tables::

    <location>/_published/0000000007.json
    <location>/dim_products/<write id>/*.parquet
    <location>/fact_orders/<write id>/part=202401/*.parquet

Files are never modified or deleted. Each location supports a single writer process at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.errors import ConcurrentWrite, TableNotFound
from starwright.operators.conform import select_declared_columns
from starwright.operators.shuffles import should_repartition_for_write
from starwright.schema import TableSpec
from starwright.sources.folder import Folder
from starwright.sources.scratch import PARQUET_OPTIONS, new_scratch_path
from starwright.sources.views import update_views

_PUBLISHED = "_published"
_UPCOMING = "_upcoming"
_PARTITION_COLUMN = "part"
# High enough that partitions rarely share a bucket. AQE coalesces and splits buckets by size.
_WRITE_BUCKETS = 1024
_FOLDERS_PER_PARTITION = 8
_VIEWS = "views"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to storage but not yet visible to readers.

    ``replacing`` lists the partitions to overwrite on publish; ``None`` means the whole table.
    """

    spec: TableSpec
    rows: DataFrame
    folders: tuple[str, ...]
    replacing: Collection[int] | None

    @property
    def partitions(self) -> set[int | None]:
        return {_parse_folder_partition(folder) for folder in self.folders}


class Store:
    """The latest published snapshot of the tables at one location.

    If no location is given, a new store is created on the cluster's shared storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        manifest_dir: str = _PUBLISHED,
    ):
        self.spark, self._listings = spark, manifest_dir
        self._folder = Folder(spark, location or new_scratch_path(spark, "store"))
        self._lock = Lock()
        self._number = 0
        self._tables = {}
        self._notes = {}
        if version := self._last_listing():
            manifest = json.loads(self._folder.read_text(self._listing(version)))
            self._number = manifest["number"]
            self._tables = manifest["tables"]
            self._notes = manifest["notes"]

    @property
    def location(self) -> str:
        return self._folder.location

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Job progress metadata, published atomically with the tables."""
        return self._notes

    def paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return a table's Parquet folder paths, optionally limited to the given partitions."""
        if name not in self._tables:
            available = ", ".join(self.tables) or "none"
            raise TableNotFound(
                f"no table {name} at {self.location}; published are: {available}"
            )
        return [
            self._folder.path(folder)
            for folder in self._tables[name]["folders"]
            if partitions is None or _parse_folder_partition(folder) in partitions
        ]

    def folders(self, name: str) -> dict[int | None, list[str]]:
        """Group a table's folders by partition, so jobs can tell which partitions were written."""
        by_partition = {}
        for folder in self._tables[name]["folders"]:
            by_partition.setdefault(_parse_folder_partition(folder), []).append(folder)
        return by_partition

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        paths = self.paths(name, partitions)
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def write(
        self, spec: TableSpec, df: DataFrame, replacing: Collection[int] | None = None
    ) -> StagedWrite:
        """Stage ``df`` without publishing it, matching its columns to ``spec`` by name.

        By default, publishing overwrites the table. With ``replacing`` it overwrites only those
        partitions and appends to the others, so an empty collection is a plain append.
        """
        return self._write(spec, df, replacing, compacting=False)

    def _write(
        self,
        spec: TableSpec,
        df: DataFrame,
        replacing: Collection[int] | None,
        compacting: bool,
    ) -> StagedWrite:
        folder = f"{spec.name}/{uuid4().hex}"
        df = select_declared_columns(df, spec)
        if spec.partition is None:
            df.write.options(**PARQUET_OPTIONS).parquet(self._folder.path(folder))
            folders = (folder,)
        else:
            df = df.withColumn(_PARTITION_COLUMN, spec.partition())
            if compacting or should_repartition_for_write(df, _PARTITION_COLUMN):
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                df = df.hint("rebalance", _WRITE_BUCKETS, _PARTITION_COLUMN)
            (
                df.sortWithinPartitions(_PARTITION_COLUMN, *spec.sort_by)
                .write.options(**PARQUET_OPTIONS)
                .partitionBy(_PARTITION_COLUMN)
                .parquet(self._folder.path(folder))
            )
            names = self._folder.names_in(folder)
            folders = tuple(
                f"{folder}/{name}"
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            )
        staged_df = self.spark.read.schema(spec.schema).parquet(
            *map(self._folder.path, folders)
        )
        return StagedWrite(spec, staged_df, folders, replacing)

    def publish(
        self,
        writes: Iterable[StagedWrite],
        metadata: Mapping[str, Any] | None = None,
        *,
        reset=False,
    ) -> None:
        """Atomically publish staged writes and metadata. ``reset`` unpublishes everything else."""
        with self._lock:
            tables, base_metadata = (
                ({}, {}) if reset else (dict(self._tables), self._notes)
            )
            for write in writes:
                existing = tables.get(write.spec.name, {}).get("folders", [])
                tables[write.spec.name] = {
                    "schema": write.spec.schema.jsonValue(),
                    "folders": [
                        *_exclude_replaced_folders(existing, write.replacing),
                        *write.folders,
                    ],
                }
            self._add_listing(tables, {**base_metadata, **(metadata or {})})

    def upcoming(self) -> Store:
        """Open this location's staging store, which is hidden from readers until ``switch_to``."""
        return type(self)(self.spark, self.location, _UPCOMING)

    def switch_to(self, staging: Store, *, reset: bool = False) -> None:
        """Atomically promote staging tables and metadata. ``reset`` unpublishes everything else."""
        with self._lock:
            tables, metadata = ({}, {}) if reset else (self._tables, self._notes)
            self._add_listing(tables | staging._tables, metadata | staging._notes)
        staging.publish([], reset=True)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. ``df`` may derive from the same table."""
        self.publish([self.write(spec, df)])
        return self.read(spec.name)

    def compact(self, spec: TableSpec) -> None:
        """Compact the smallest folders of each partition that appends have pushed over the limit."""
        to_compact = {
            folder
            for partition_folders in self.folders(spec.name).values()
            if len(partition_folders) > _FOLDERS_PER_PARTITION
            for folder in sorted(partition_folders, key=self._folder.size_of)[
                : -_FOLDERS_PER_PARTITION // 2
            ]
        }
        if not to_compact:
            return
        df = self.spark.read.schema(spec.schema).parquet(
            *map(self._folder.path, to_compact)
        )
        compacted = self._write(spec, df, None, compacting=True).folders
        with self._lock:
            table = self._tables[spec.name]
            folders = [
                *(folder for folder in table["folders"] if folder not in to_compact),
                *compacted,
            ]
            self._add_listing(
                self._tables | {spec.name: table | {"folders": folders}}, self._notes
            )

    def show_in_catalog(self, database: str, tables: Iterable[str]) -> None:
        """Register tables as ``database.table`` views that every later publish keeps up to date."""
        view_config = {"database": database, "tables": sorted(tables)}
        if self._notes.get(_VIEWS) != view_config:
            self.publish([], {_VIEWS: view_config})
        self.attach()

    def attach(self) -> str:
        """Register the ``show_in_catalog`` views in this session and return their database name."""
        if _VIEWS not in self._notes:
            raise TableNotFound(
                f"the tables at {self.location} have not been given names"
            )
        self._update_views(self._notes[_VIEWS]["tables"])
        return self._notes[_VIEWS]["database"]

    def superseded_paths(self, name: str) -> list[str]:
        """Return the write folders a table no longer references, for a retention job to delete.

        Call only when no job is writing or waiting to resume: staged writes are unreferenced too.
        """
        active_ids = {
            folder.split("/")[1]
            for folder in self._tables.get(name, {}).get("folders", [])
        }
        stale_ids = (
            write_id
            for write_id in self._folder.names_in(name)
            if write_id not in active_ids
        )
        return [self._folder.path(f"{name}/{write_id}") for write_id in stale_ids]

    def _add_listing(self, tables: dict, metadata: dict) -> None:
        version = self._number + 1
        if _VIEWS in self._notes:
            metadata = {_VIEWS: self._notes[_VIEWS], **metadata}
        manifest = json.dumps({"number": version, "tables": tables, "notes": metadata})
        if not self._folder.create_text(self._listing(version), manifest):
            raise ConcurrentWrite(f"another job has published at {self.location}")
        names = sorted(tables.keys() | self._tables.keys())
        changed = [name for name in names if tables.get(name) != self._tables.get(name)]
        self._number, self._tables, self._notes = version, tables, metadata
        if changed:
            _log.info(
                "%s has changed %s",
                self._folder.path(self._listings),
                ", ".join(changed),
            )
            self._update_views(changed)

    def _update_views(self, names: Iterable[str]) -> None:
        if view_config := self._notes.get(_VIEWS):
            tables = {
                name: self._tables.get(name)
                for name in names
                if name in view_config["tables"]
            }
            update_views(
                self.spark, view_config["database"], self._folder.absolute, tables
            )

    def _listing(self, version: int) -> str:
        return f"{self._listings}/{version:010d}.json"

    def _last_listing(self) -> int:
        """Find the latest manifest version by exponential search. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._listing(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        lower_bound = upper_bound // 2
        candidates = range(lower_bound + 1, upper_bound)
        return lower_bound + bisect_left(candidates, True, key=is_missing)


def collect_partitions(df: DataFrame, spec: TableSpec) -> frozenset[int]:
    """Collect the distinct partition values of ``df``. The table spec bounds their cardinality."""
    return frozenset(row[0] for row in df.select(spec.partition()).distinct().collect())


def _parse_folder_partition(folder: str) -> int | None:
    _, separator, value = folder.rpartition(f"/{_PARTITION_COLUMN}=")
    return int(value) if separator else None


def _exclude_replaced_folders(
    folders: list[str], replacing: Collection[int] | None
) -> list[str]:
    if replacing is None:
        return []
    return [
        folder for folder in folders if _parse_folder_partition(folder) not in replacing
    ]
