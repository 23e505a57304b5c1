"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. Narrow rows take tens of times more space in a sort or hash
table, and an aggregation with few duplicates buffers a whole input split before shuffling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from starwright.operators.skew import (
    KeyProfile,
    estimated_bytes,
    hot_keys,
    split_by_hot_keys,
)

_TASKS_PER_SPLIT = 16
_LEAST_TASK_BYTES = 512 << 10
_MOST_TASKS = 1 << 17
# Spark's size estimate exceeds this for sources of unknown size.
_UNKNOWN_BYTES = 1 << 55
# Writing a full input split to more files than this makes them cost more to open than to read.
_FILES_PER_TASK = 32
_STEPS_WITHOUT_SHUFFLE = ("LogicalRelation", "Filter", "Project", "Union")


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the task count at 1/16 of an input split per task. ``None`` defers to Spark."""
    spark = tables[0].sparkSession
    total_bytes = sum(map(estimated_bytes, tables))
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    tasks = math.ceil(
        total_bytes / max(split_bytes // _TASKS_PER_SPLIT, _LEAST_TASK_BYTES)
    )
    if tasks <= 1 or total_bytes > _UNKNOWN_BYTES:
        return None
    return max(min(tasks, _MOST_TASKS), spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows


def in_ranges(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Like ``repartition_by_keys``, but by range. Sampling the bounds costs an extra scan."""
    return rows.repartitionByRange(tasks, *keys) if tasks else rows


def repartition_for_dedup(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int | None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Repartition by key for a step that ignores duplicates. Assumes few distinct rows per key.

    Rows with hot keys are deduplicated before the shuffle, so no single task receives them all.
    """
    if (
        tasks
        and (hot_keys_df := (profile or KeyProfile(rows, keys)).hot_keys(keys))
        is not None
    ):
        regular_rows, hot_rows = split_by_hot_keys(rows, hot_keys_df)
        rows = regular_rows.unionByName(hot_rows.distinct())
    return repartition_by_keys(rows, keys, tasks)


def estimate_tasks_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Return ``estimate_task_count``, or ``None`` if a hot key needs reducing before a shuffle."""
    tasks = estimate_task_count(rows)
    return tasks if tasks and hot_keys(rows, keys) is None else None


def is_shuffle_free_scan(rows: DataFrame) -> bool:
    """Return whether the plan scans files without a shuffle, making it cheap to read again."""

    def is_shuffle_free(node) -> bool:
        if node.nodeName() == "Join":
            return (
                "broadcast" in node.hint().rightHint().toString()
                and is_shuffle_free(node.left())
            )
        children = node.children()
        inputs = (children.apply(i) for i in range(children.size()))
        return node.nodeName() in _STEPS_WITHOUT_SHUFFLE and all(
            map(is_shuffle_free, inputs)
        )

    return is_shuffle_free(rows._jdf.queryExecution().optimizedPlan())


def should_repartition_for_write(rows: DataFrame, partition: str) -> bool:
    """Return whether to repartition before a write partitioned by the ``partition`` column.

    Large input read directly from files skips the shuffle, unless a scan of that column shows
    that each task would write to too many partition directories.
    """
    if not estimate_task_count(rows) or not is_shuffle_free_scan(rows):
        return True
    output_files = rows.select(
        spark_partition_id().alias("_task"), partition
    ).distinct()
    max_files = count_distinct(partition) + _FILES_PER_TASK * count_distinct("_task")
    return output_files.agg(count("*") > max_files).first()[0]
