from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, upper

from starwright.errors import (
    ConcurrentWrite,
    NoSharedFolder,
    SchemaMismatch,
    TableNotFound,
)
from starwright.operators.incremental import append_new_rows, upsert
from starwright.schema import BIGINT, INT, TEXT, Field, TableSpec
from starwright.sources.scratch import Scratch, new_scratch_path
from starwright.sources.store import Store

SALES = TableSpec(
    "sales",
    (Field("id", BIGINT, required=True), Field("month", INT), Field("note", TEXT)),
    primary_key=("id", "month"),
    partition=lambda: col("month"),
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def sales(store, *rows):
    return store.spark.createDataFrame(list(rows), SALES.schema)


def read_committed_rows(store):
    return sorted(
        map(tuple, Store(store.spark, store.location).read("sales").collect())
    )


def test_columns_are_resolved_by_name(store):
    reordered = store.spark.createDataFrame(
        [(1, "x", "7")], "month int, extra string, id string"
    )
    store.replace(SALES, reordered)
    assert read_committed_rows(store) == [(7, 1, None)]
    with pytest.raises(SchemaMismatch, match="lack the columns id"):
        store.replace(SALES, sales(store).drop("id"))


def test_staged_write_is_not_visible_until_published(store):
    staged_write = store.write(SALES, sales(store, (1, 1, "new")))
    with pytest.raises(TableNotFound):
        read_committed_rows(store)
    store.publish([staged_write], {"step": 3})
    assert read_committed_rows(store) == [(1, 1, "new")]
    assert Store(store.spark, store.location).notes == {"step": 3}


def test_table_can_be_overwritten_from_itself_and_is_unchanged_by_failed_write(store):
    sales_df = store.replace(SALES, sales(store, (1, 1, "a"), (2, 2, "b")))
    first_write_dir = Path(store.paths("sales")[0]).parent
    sales_df = store.replace(SALES, sales_df.withColumn("note", upper("note")))
    assert store.superseded_paths("sales") == [str(first_write_dir)]
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.replace(SALES, sales_df.withColumn("note", raise_error("disk full")))
    assert read_committed_rows(store) == [(1, 1, "A"), (2, 2, "B")]


def test_partition_overwrite_does_not_rewrite_other_partitions(store):
    store.replace(SALES, sales(store, (1, 1, "kept"), (2, 2, "old"), (3, 3, "old")))
    first_month_paths = store.paths("sales", [1])
    store.publish([store.write(SALES, sales(store, (4, 2, "new")), replacing=[2, 3])])
    assert read_committed_rows(store) == [(1, 1, "kept"), (4, 2, "new")]
    assert store.paths("sales", [1]) == first_month_paths


def test_concurrent_write_is_rejected(store):
    concurrent_store = Store(store.spark, store.location)
    store.replace(SALES, sales(store, (1, 1, "first")))
    with pytest.raises(ConcurrentWrite):
        concurrent_store.replace(SALES, sales(store, (2, 1, "second")))
    assert read_committed_rows(store) == [(1, 1, "first")]


def test_append_deduplicates_overlapping_batches(store):
    row1 = (1, 1, "a")
    row2 = (2, 2, None)
    row3 = (3, 2, "c")
    for batch in ([row1, row2, row2], [row2, row3], [row2, row3]):
        existing_paths = store.paths("sales") if store.tables else []
        store.publish([append_new_rows(store, SALES, sales(store, *batch))])
        assert set(existing_paths) <= set(store.paths("sales"))
    assert read_committed_rows(store) == [row1, row2, row3]


def test_upsert_rewrites_only_matched_partitions(store):
    def get_max_note_per_key(df):
        return df.groupBy("id", "month").agg(F.max("note").alias("note"))

    store.replace(SALES, sales(store, (1, 1, "a"), (2, 2, "a")))
    unmatched_path, matched_path = store.paths("sales")
    store.publish(
        [
            upsert(
                store,
                SALES,
                sales(store, (3, 1, "b"), (2, 2, "b")),
                get_max_note_per_key,
            )
        ]
    )
    assert read_committed_rows(store) == [(1, 1, "a"), (2, 2, "b"), (3, 1, "b")]
    assert unmatched_path in store.paths("sales") and matched_path not in store.paths(
        "sales"
    )


def test_compaction_bounds_directory_count_across_appends(store):
    for sale_id in range(11):
        store.publish(
            [store.write(SALES, sales(store, (sale_id, 1, "a")), replacing=())]
        )
        store.compact(SALES)
        assert len(Store(store.spark, store.location).paths("sales")) <= 8
    assert read_committed_rows(store) == [(sale_id, 1, "a") for sale_id in range(11)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        temp_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert temp_file.exists() and temp_file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not temp_file.exists() and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolder):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
