"""Estimate table sizes and detect hot keys that cause data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Approximate input bytes sampled per shuffle partition for hot key detection.
_PROFILED_BYTES = 64 * 1024
# Salt buckets per average shuffle partition. A key is hot if its rows exceed one bucket.
_SALTS_PER_PARTITION = 4
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType)


class KeyProfile:
    """Hot keys of a table for several sets of key columns, computed lazily in a single scan.

    Frequencies are sampled, which affects only how work is distributed, never the results. The
    number of hot keys is bounded by the number of salt buckets, so it is always small. Null counts
    as a key value.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self._rows = rows
        self._names = {
            tuple(keys): f"key_{index}" for index, keys in enumerate(key_sets)
        }
        self._partitions = shuffle_partitions(rows.sparkSession)

    def hot_keys(self, keys: Sequence[str]) -> DataFrame | None:
        """Return each hot key with its salt count (``_pieces``), or ``None`` if there are none."""
        name = self._names[tuple(keys)]
        num_buckets = _SALTS_PER_PARTITION * self._partitions
        sample_size = max(self._counts["count"].to_pylist(), default=0)
        key_counts = self._counts.filter(self._counts[name])
        buckets = [
            math.ceil(n * num_buckets / sample_size)
            for n in key_counts["count"].to_pylist()
        ]
        salt_counts = pa.array([n for n in buckets if n > 1], pa.int32())
        if not len(salt_counts):
            return None
        key_values = {
            key: key_counts[f"{name} {key}"][: len(salt_counts)] for key in keys
        }
        return self._rows.sparkSession.createDataFrame(
            pa.table({**key_values, "_pieces": salt_counts})
        )

    @cached_property
    def _counts(self) -> pa.Table:
        """The sample size and the counts of the most frequent keys, each flagged by key set."""
        names = list(self._names.values())
        flags = (isnotnull(name).alias(name) for name in names)
        values = (
            col(name)[key].alias(f"{name} {key}")
            for keys, name in self._names.items()
            for key in keys
        )
        fraction = (
            self._partitions * _PROFILED_BYTES / max(estimated_bytes(self._rows), 1)
        )
        return (
            self._rows.select(
                *(struct(*keys).alias(name) for keys, name in self._names.items())
            )
            .sample(min(1.0, fraction), seed=0)
            .groupingSets([[], *([name] for name in names)], *names)
            .count()
            .orderBy(desc("count"))
            .limit(len(names) * _SALTS_PER_PARTITION * self._partitions + 1)
            .select("count", *flags, *values)
            .toArrow()
        )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys for a single set of key columns. See ``KeyProfile.hot_keys``."""
    return KeyProfile(rows, keys).hot_keys(keys)


def with_salt_count(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add each key's salt count (``_pieces``) from ``hot_keys_df``, or 1 if the key is not hot."""
    keys = hot_keys_df.columns[:-1]
    hot_keys_df = hot_keys_df.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    return rows.join(broadcast(hot_keys_df), join_condition, "left").select(
        *rows.columns, coalesce("_pieces", lit(1)).alias("_pieces")
    )


def split_by_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(regular, hot)`` by whether their key is in ``hot_keys_df``."""
    annotated = with_salt_count(rows, hot_keys_df)
    is_hot = col("_pieces") > 1
    return annotated.filter(~is_hot).drop("_pieces"), annotated.filter(is_hot).drop(
        "_pieces"
    )


def fits_broadcast(df: DataFrame, keys: Sequence[str] = ()) -> bool:
    """Whether a table with one row per key is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size of its inputs vouches for distinct keys and for a few numbers beside each. It says
    nothing about text or pictures, which a dictionary or a join can repeat on every row for free.
    So if the inputs are small and the table has such columns, its decoded size is measured.
    """
    if not inputs_fit_broadcast(df):
        return False
    fields = (field for field in df.schema if field.name not in keys)
    lengths = [
        size for field in fields for size in _lengths(col(field.name), field.dataType)
    ]
    if not lengths:
        return True
    row_bytes = sum(lengths, lit(df._jdf.schema().defaultSize()).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_threshold(
        df.sparkSession
    )


def inputs_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated input size is within the broadcast threshold."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def estimated_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk bytes needed to compute a DataFrame. Its decoded size may be far larger.

    Spark's estimate is capped at the total input size, because without column statistics Spark
    estimates a join's size as the product of its two sides.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(input_bytes, int(plan.stats().sizeInBytes()))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _lengths(column: Column, dtype: DataType) -> list[Column]:
    """Return byte-length expressions for variable-width values, recursing into structs."""
    if isinstance(dtype, StructType):
        return [
            size
            for field in dtype
            for size in _lengths(column[field.name], field.dataType)
        ]
    is_variable_width = isinstance(dtype, _VARIABLE_WIDTH_TYPES)
    return (
        [coalesce(octet_length(column.cast("string")), lit(0))]
        if is_variable_width
        else []
    )
