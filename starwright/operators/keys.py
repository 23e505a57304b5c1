"""Generate surrogate keys and map natural keys to existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starwright.functions import ColumnOrName
from starwright.operators.lookup import lookup
from starwright.sources.scratch import Scratch


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[ColumnOrName],
    scratch: Scratch,
    after: int = 0,
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``, ordered by ``order_by``.

    A global ``row_number`` would run in one task. Instead, rows are range-partitioned and numbered
    within each partition, and only per-partition statistics are collected to compute key offsets.
    Every job resamples the range bounds, so the sorted rows are materialized before use.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), count("*")).toArrow()
    )
    partition_ids, first_positions, row_counts = partition_stats.sort_by(
        "_range"
    ).columns
    first_keys = accumulate(row_counts.to_pylist(), initial=after + 1)
    offsets = [
        key - position for key, position in zip(first_keys, first_positions.to_pylist())
    ]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": partition_ids, "_shift": pa.array(offsets, pa.int64())})
    )
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        (col("_position") + col("_shift")).alias(key_col), *df.columns
    )


def rank_within_groups(
    df: DataFrame,
    rank_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Number the rows of each group from 1. Unlike a window, this distributes a group across tasks.

    The ``group_by`` columns must not be null.
    """
    numbered = assign_surrogate_keys(df, "_number", [*group_by, *order_by], scratch)
    group_starts = numbered.groupBy(*group_by).agg(F.min("_number").alias("_first"))
    rank = col("_number") - col("_first") + 1
    return lookup(numbered, group_starts, group_by).select(
        *df.columns, rank.alias(rank_col)
    )


def get_max_key(dimension: DataFrame, key_col: str) -> int:
    """Return the highest surrogate key, or 0 for an empty dimension."""
    return dimension.agg(coalesce(F.max(key_col), lit(0))).first()[0]


def build_key_map(
    dimension: DataFrame, natural_key: ColumnOrName, key_col: str
) -> DataFrame:
    """Map each natural key to its surrogate key, using the lowest if there are several."""
    return dimension.groupBy(natural_key).agg(F.min(key_col).alias(key_col))
