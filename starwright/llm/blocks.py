"""Corpus-wide lookups for every line, shingle or substring, batched by document block.

One Spark row per shingle would shuffle many times the size of the corpus. Instead, documents are
stored in blocks of a few megabytes, and each block sends its distinct keys to hash buckets as
packed arrays. Each bucket returns one response per entry, and the responses are regrouped by block.
A key costs one entry per block regardless of its frequency. Bucket count grows with the corpus
while bucket size stays fixed, so at many terabytes the arrays become short and the cost approaches
that of one row per entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.llm.arrays import mark_group_starts
from starwright.llm.frames import stored
from starwright.llm.texts import binary_column, bounded_batches, flatten_bytes
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import Scratch

MESSAGE_SCHEMA = "block long, bucket long, entries binary"
_BLOCKS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class DocumentBlocks:
    """A materialized table with one row per document ``block``, and its total bytes of text."""

    table: DataFrame
    n_bytes: int

    def buckets(self, max_bytes: int) -> int:
        """Return a bucket count such that each bucket covers at most ``max_bytes`` of text."""
        return max(
            shuffle_partitions(self.table.sparkSession), self.n_bytes // max_bytes + 1
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the ID and documents of each block."""

        def process_batches(batches):
            for batch in batches:
                for block, payload in zip(
                    batch["block"].to_pylist(), batch["documents"]
                ):
                    yield from func(block, _deserialize_table(payload)).to_batches()

        return self.table.mapInArrow(process_batches, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like ``map``, but cogroup by block and also pass ``func`` the rows from ``other_df``."""

        def process_group(left, right):
            return func(
                left["block"][0].as_py(),
                _deserialize_table(left["documents"][0]),
                right,
            )

        return (
            self.table.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(process_group, schema)
        )


def store_blocks(
    docs: DataFrame, block_bytes: int, scratch: Scratch, text_col: str = "text"
) -> DocumentBlocks:
    """Pack documents into blocks without a shuffle.

    The result is materialized so that all downstream tasks see the same blocks.
    """

    def pack_blocks(batches) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block, batch in enumerate(
            bounded_batches(batches, block_bytes, text_col), first_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            size = len(flatten_bytes(batch[text_col])[0])
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"block": [block], "n_bytes": [size], "documents": [payload]}
            )

    table = stored(
        docs.mapInArrow(pack_blocks, "block long, n_bytes long, documents binary"),
        scratch,
    )
    return DocumentBlocks(
        table.drop("n_bytes"), table.agg(F.sum("n_bytes")).first()[0] or 0
    )


def build_requests(
    block: int, sorted_keys: np.ndarray, entries: np.ndarray, n_buckets: int
) -> pa.Table:
    """Range-partition entries by their 64-bit keys into one request per non-empty bucket."""
    bucket_ids = (((sorted_keys >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int64)
    starts = np.flatnonzero(mark_group_starts(bucket_ids))
    payloads = binary_column(entries, np.append(starts, len(entries)))
    block_ids = np.full(len(starts), block)
    return pa.table(
        {"block": block_ids, "bucket": bucket_ids[starts], "entries": payloads}
    )


def unpack_requests(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(messages["entries"])[0].view(dtype)


def build_responses(
    messages: pa.Table, request_dtype: np.dtype, results: np.ndarray
) -> pa.Table:
    """Build a bucket's responses, with one result per entry returned by ``unpack_requests``."""
    offsets = flatten_bytes(messages["entries"])[1] // request_dtype.itemsize
    routing_keys = messages.select(["block", "bucket"])
    return routing_keys.append_column("entries", binary_column(results, offsets))


def unpack_responses(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack a block's responses in the order of its requested keys."""
    return unpack_requests(messages.sort_by("bucket"), dtype)


def _deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
