"""Write a stream to a store with exactly-once semantics for each micro-batch.

Arbitrarily late rows must still be processed, so these jobs use no watermark. State is kept in
partitioned tables of the store rather than on the executors, and a batch reads only the
partitions it can affect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from starwright.errors import OutputInUse, TableNotFound, WarehouseError
from starwright.schema import TableSpec
from starwright.sources.extracts import extract_name, read_with_schema
from starwright.sources.folder import Folder
from starwright.sources.locations import Location, get_source_locations
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store

BatchWriter = Callable[[DataFrame, Scratch], Iterable[StagedWrite]]

_OWNER_METADATA_KEY = "stream"
_LAST_BATCH_METADATA_KEY = "last batch"
# Spark silently skips files more than maxFileAge older than the newest, which could drop backfills.
_UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"


@dataclass(frozen=True)
class TriggerOptions:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an ``interval`` such as ``"1 minute"``, a job processes the available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerOptions()


def open_stream_store(
    spark: SparkSession, output: str | None, stream_name: str
) -> Store:
    """Open the output store, which must be new or already owned by ``stream_name``."""
    store = Store(spark, output)
    if not store.tables and not store.notes:
        store.publish([], {_OWNER_METADATA_KEY: stream_name})
    if store.notes.get(_OWNER_METADATA_KEY) != stream_name:
        raise OutputInUse(
            f"another job writes to {store.location}; a stream needs its own output"
        )
    return store


def read_stream(
    spark: SparkSession, location: Location, spec: TableSpec, options: TriggerOptions
) -> DataFrame:
    """Read an extract as a file stream with its declared schema, regardless of file age."""
    sources = get_source_locations(location)
    if isinstance(sources, Mapping):
        raise TableNotFound(
            "a stream needs a folder of stacked extracts, not separate databases"
        )
    folder = Folder(spark, sources)
    name = f"{extract_name(spec)}.parquet"
    if not folder.has(name):
        raise TableNotFound(f"no table at {folder.path(name)}")
    # Validate that existing files have the declared columns; there may be no files yet.
    with suppress(TableNotFound):
        read_with_schema(spark, folder.path(name), spec.schema)
    # Wrapping the name in a glob lets the path be either a directory or a single file.
    path = folder.path(f"{{{name}}}")
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFilesPerTrigger", options.files_per_batch)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def run_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    options: TriggerOptions,
) -> bool:
    """Commit the writes that ``write_batch`` stages for each batch, resuming from the checkpoint.

    A batch's tables are committed together with its batch ID. If the job stops before the commit,
    Spark replays the batch against unchanged tables; if it stops after, the replay is skipped.
    Returns whether a new batch was committed.
    """
    errors = []
    previous_batch_id = store.notes.get(_LAST_BATCH_METADATA_KEY)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.notes.get(_LAST_BATCH_METADATA_KEY):
            return
        try:
            with Scratch(store.spark) as scratch:
                staged_writes = list(write_batch(batch_df, scratch))
            store.publish(staged_writes, {_LAST_BATCH_METADATA_KEY: batch_id})
            for staged_write in staged_writes:
                store.compact(staged_write.spec)
        except WarehouseError as error:
            errors.append(error)
            raise

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.location}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        # Spark keeps only the text of a Python error; re-raise it so callers can catch it by type.
        if errors:
            raise errors[0] from query_error
        raise
    finally:
        query.stop()
    return store.notes.get(_LAST_BATCH_METADATA_KEY) != previous_batch_id


def repartition_table(
    store: Store, spec: TableSpec, metadata: Mapping[str, object]
) -> None:
    """Repartition a table that has outgrown its partitions, leaving its rows unchanged."""
    staged_writes = (
        [store.write(spec, store.read(spec.name))] if spec.name in store.tables else []
    )
    store.publish(staged_writes, metadata)
