"""DataFrame helpers for normalizing operator inputs and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from starwright.errors import SchemaMismatch
from starwright.llm.texts import flatten_bytes
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import Scratch

_SUM_SLICES, _TASKS_PER_SUM = 64, 512
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes wide, so the Parquet writer must check row group size early and often.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def isolate_columns(rows: DataFrame, **dtypes: str) -> DataFrame:
    """Cast the given columns and rename the rest to avoid collisions with internal columns.

    Column order is preserved, so ``toDF(*rows.columns)`` restores the original names.
    """
    missing = [name for name in dtypes if name not in rows.columns]
    if missing:
        raise SchemaMismatch(f"the table lacks the columns {missing}")
    name_by_index = {rows.columns.index(name): name for name in dtypes}
    renamed_df = rows.toDF(
        *(name_by_index.get(i, f"carried_{i}") for i in range(len(rows.columns)))
    )
    return renamed_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` and ``text``, passing other columns through under placeholder names."""
    return isolate_columns(docs, doc_id="long", text="string")


def select_texts(docs: DataFrame) -> DataFrame:
    return prepare_documents(docs).select("doc_id", "text")


def stored(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.keep(rows, **_WIDE_ROW_WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` across all shuffle partitions, for work that is expensive for its size."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def sum_arrays(
    rows: DataFrame,
    compute_partials: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    zero: np.ndarray,
) -> np.ndarray:
    """Sum the arrays that ``compute_partials`` yields from each partition's batches.

    Every array must have the shape of ``zero``. Each slice is summed by a two-level tree
    aggregation, so that no single task receives data from all the others.
    """
    shape = zero.shape
    dtype = zero.dtype
    schema = "tasks long, slice long, total binary"

    def sum_partition(batches):
        total = np.zeros(shape, dtype)
        for partial in compute_partials(batches):
            total += partial
        if total.any():
            slices = [
                chunk.tobytes() for chunk in np.array_split(total.ravel(), _SUM_SLICES)
            ]
            task_groups = [
                TaskContext.get().partitionId() // _TASKS_PER_SUM
            ] * _SUM_SLICES
            yield pa.record_batch(
                {"tasks": task_groups, "slice": range(_SUM_SLICES), "total": slices}
            )

    def merge_partials(group: pa.Table) -> pa.Table:
        total = (
            flatten_bytes(group["total"])[0]
            .view(dtype)
            .reshape(len(group), -1)
            .sum(axis=0)
        )
        return group.slice(0, 1).set_column(2, "total", [[total.tobytes()]])

    sums = (
        rows.mapInArrow(sum_partition, schema)
        .groupBy("tasks", "slice")
        .applyInArrow(merge_partials, schema)
    )
    sums = (
        sums.groupBy("slice")
        .applyInArrow(merge_partials, schema)
        .toArrow()
        .sort_by("slice")
    )
    return (
        flatten_bytes(sums["total"])[0].view(dtype).reshape(shape)
        if len(sums)
        else zero
    )
