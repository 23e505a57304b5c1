"""Exercise large-input query plans on small datasets by lowering the target bytes per task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, greatest, lit, when

from starwright.audits.readiness import check_fact_merge_keys
from starwright.operators import shuffles
from starwright.operators.lookup import lookup_star
from starwright.options import DEFAULT_OPTIONS
from starwright.plans import consolidation, staging
from starwright.plans.catalog import warehouse_catalog
from starwright.plans.facts import fact_orders_upsert, merge_lines
from starwright.plans.lines import LINE_ARCHIVE, append_order_lines, union_distinct
from starwright.plans.refresh import warehouse_refresh
from starwright.plans.summary import summarise
from starwright.reports.star import flatten_star, star_flat_export
from starwright.schema import TableSpec
from starwright.sources.extracts import open_extracts
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.sources.warehouse import open_warehouse
from starwright.streaming import order_lines
from starwright.tables import ORDER_DETAILS
from tests.support import (
    assert_same_rows,
    get_max_partition_rows,
    run_sql,
    read_reference_sql,
    write_tables,
)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a session with two shuffle partitions and a target of 512 on-disk bytes per task."""
    monkeypatch.setattr(shuffles, "_TASKS_PER_SPLIT", 1 << 30)
    monkeypatch.setattr(shuffles, "_LEAST_TASK_BYTES", 512)
    monkeypatch.setattr(shuffles, "_MOST_TASKS", 12)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df, column: str) -> list[int]:
    """Return the partition count of each planned shuffle whose keys include ``column``."""
    return list(
        map(
            int,
            re.findall(
                rf"Exchange \w+\(.*{column}#.*, (\d+)\), ", get_physical_plan(df)
            ),
        )
    )


def assert_sized_by_input(job, session, location, n_shuffles: int) -> None:
    df = job(session, location)
    partition_counts = get_shuffle_partition_counts(df, "order_id")
    assert len(partition_counts) == n_shuffles and min(partition_counts) > 2
    assert_same_rows(df, run_sql(read_reference_sql(job), location))


def test_task_count_scales_with_input_size(spark):
    assert [shuffles.estimate_task_count(spark.range(n << 30)) for n in (1, 6)] == [
        1024,
        6144,
    ]
    assert shuffles.estimate_task_count(spark.range(10)) is None
    assert (
        shuffles.estimate_task_count(spark.sparkContext.emptyRDD().toDF("id long"))
        is None
    )


def test_repartition_for_dedup_avoids_skew_from_duplicates(wide_cluster):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    repartitioned = shuffles.repartition_for_dedup(
        wide_cluster.range(30_000).select(key), ["key"], 20
    )
    assert (
        repartitioned.count() == 20_001 and get_max_partition_rows(repartitioned) < 1500
    )


def test_merge_key_check_sizes_shuffles_by_input(small_tasks, odd_location):
    assert_sized_by_input(check_fact_merge_keys, small_tasks, odd_location, 2)


def test_paired_join_keys_share_one_shuffle_and_distinguish_null_from_zero(small_tasks):
    facts = small_tasks.range(420).selectExpr(
        "id",
        "nullif(id % 7, 1) AS a",
        "nullif(id % 5, 1) AS b",
        "nullif(id % 6, 1) AS c",
    )
    members = small_tasks.range(4).selectExpr("id", "string(id) AS name")
    dimensions = {key: members.toDF(key, f"{key}_name") for key in "abc"}
    expected = facts
    for key, dimension in dimensions.items():
        expected = expected.join(dimension, key, "left")
    actual = lookup_star(facts, dimensions, ["a", "b"])
    assert (
        get_physical_plan(actual)
        .partition("Range (0, 420")[0]
        .count("Exchange hashpartitioning")
        == 2
    )
    assert_same_rows(actual.select(expected.columns), expected)


def make_validated_lines(session):
    return session.range(600).selectExpr(
        "int(id % 5) AS order_date_key",
        "id % 7 AS customer_key",
        "id % 4 AS product_key",
        "string(id % 3) AS source_db",
        "id AS order_id",
        "if(id % 11 = 0, 'bad', NULL) AS fault",
    )


def test_fact_merge_range_partitions_by_date(small_tasks, monkeypatch):
    lines = make_validated_lines(small_tasks)
    inserted = merge_lines(lines).inserted()
    assert "Exchange rangepartitioning(order_date_key" in get_physical_plan(inserted)
    assert len(get_shuffle_partition_counts(inserted, "product_key")) == 1
    monkeypatch.undo()
    assert_same_rows(inserted, merge_lines(lines).inserted())


@pytest.mark.parametrize("copies", [1, 900])
def test_merge_avoids_join_when_target_has_no_hot_keys(
    small_tasks, monkeypatch, copies
):
    lines = make_validated_lines(small_tasks)
    target = small_tasks.range(-copies, 300).select(greatest("id", lit(0)).alias("id"))
    target = target.selectExpr(
        "nullif(id, 3) AS order_id",
        "nullif(id % 6, 5) AS product_key",
        "id % 11 AS customer_key",
        "int(id % 5) AS order_date_key",
    )
    actual = merge_lines(lines, target=target)
    assert ("Join" in get_physical_plan(actual.updated_target())) == (copies > 1)
    monkeypatch.undo()
    expected = merge_lines(lines, target=target)
    for method in ("updated_target", "inserted", "outcomes", "set_aside"):
        assert_same_rows(getattr(actual, method)(), getattr(expected, method)())


def test_summary_shuffles_facts_once(small_tasks, monkeypatch):
    facts = make_validated_lines(small_tasks).selectExpr(
        "20240101 + 100 * order_date_key AS order_date_key",
        "product_key",
        "customer_key",
        "int(order_id) AS quantity",
        "decimal(order_id) AS total_price",
    )
    summary = summarise(facts)
    assert len(get_shuffle_partition_counts(summary, "product_key")) == 1
    monkeypatch.undo()
    assert_same_rows(summary, summarise(facts))


def test_intermediate_and_published_tables_are_compressed_with_zstd(spark):
    df = spark.range(10)
    specs = [
        TableSpec.like("rows", df, partition=partition_fn)
        for partition_fn in (None, lambda: col("id") % 2)
    ]
    for table in (
        Scratch(spark).keep(df),
        *(Store(spark).replace(spec, df) for spec in specs),
    ):
        assert {path.split(".")[-2] for path in table.inputFiles()} == {"zstd"}


def test_fact_staging_join_sizes_shuffles_by_input(small_tasks, odd_location):
    assert_sized_by_input(staging.fact_staging_join, small_tasks, odd_location, 2)


def test_line_dedup_and_master_order_join_share_one_shuffle(
    small_tasks, odd_location, monkeypatch
):
    extracts = open_extracts(small_tasks, odd_location)
    masters = small_tasks.range(1000).selectExpr(
        "chr(97 + id % 2) AS source_db",
        "id DIV 2 AS order_id",
        "'a' AS master_source",
        "id DIV 4 AS master_order_id",
    )
    assigned = consolidation._assign_lines_to_masters(extracts, masters)
    assert (
        get_physical_plan(assigned)
        .partition("FileScan")[0]
        .count("Exchange hashpartitioning")
        == 2
    )
    monkeypatch.undo()
    assert_same_rows(
        assigned, consolidation._assign_lines_to_masters(extracts, masters)
    )


def test_flat_export_shuffles_facts_twice(small_tasks, odd_location):
    flattened = flatten_star(open_warehouse(small_tasks, odd_location))
    assert (
        get_physical_plan(flattened)
        .partition("FileScan")[0]
        .count("Exchange hashpartitioning")
        == 2
    )
    assert_same_rows(
        flattened, run_sql(read_reference_sql(star_flat_export), odd_location)
    )


def test_streaming_fact_merge_range_partitions_by_date(small_tasks, monkeypatch):
    facts = make_validated_lines(small_tasks).selectExpr(
        "*",
        "source_db AS first_source",
        "source_db AS last_source",
        "order_id AS first_order_id",
    )
    combined = order_lines._combine_facts(facts, DEFAULT_OPTIONS).drop("latest")
    assert re.findall(r"Exchange (\w+)", get_physical_plan(combined)) == [
        "rangepartitioning"
    ]
    monkeypatch.undo()
    assert_same_rows(
        combined, order_lines._combine_facts(facts, DEFAULT_OPTIONS).drop("latest")
    )


def test_union_distinct_uses_one_shuffle_sized_by_input(small_tasks, odd_location):
    assert_sized_by_input(union_distinct, small_tasks, odd_location, 1)


def test_order_line_join_sizes_shuffles_by_input(small_tasks, odd_location):
    assert_sized_by_input(staging.order_line_join, small_tasks, odd_location, 2)


def test_append_deduplicates_with_shuffles_sized_by_input(small_tasks, odd_location):
    partition_counts = []

    class SpyStore(Store):
        def write(self, spec, rows, replacing=None):
            partition_counts.extend(get_shuffle_partition_counts(rows, "order_id"))
            return super().write(spec, rows, replacing)

    store = SpyStore(small_tasks)
    lines = open_extracts(small_tasks, odd_location).table(ORDER_DETAILS)
    for extract in (lines.filter("order_id % 2 = 0"), lines):
        append_order_lines(store, extract)
    assert min(partition_counts) > 2
    assert_same_rows(store.read(LINE_ARCHIVE.name), lines.distinct())


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrame of every Parquet write, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


def get_write_shuffle_flags(writes, table: str) -> list[bool]:
    """Return whether each write to ``table`` rebalanced its rows by partition."""
    return [
        "REBALANCE" in get_physical_plan(df)
        for path, df in writes.items()
        if f"/{table}/" in path
    ]


def test_copied_and_merged_facts_are_written_without_a_shuffle(
    small_tasks, odd_location, writes
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    report = warehouse_catalog(small_tasks, odd_location)
    assert get_write_shuffle_flags(writes, "fact_orders") == [False, False]
    assert_same_rows(
        report, run_sql(read_reference_sql(warehouse_catalog), odd_location)
    )


@pytest.mark.parametrize(
    "partition, scattered", [("id DIV 100", False), ("id % 50", True)]
)
def test_write_rebalances_only_unclustered_input(
    small_tasks, writes, partition, scattered
):
    df = Scratch(small_tasks).keep(small_tasks.range(5000, numPartitions=4))
    small_tasks.conf.set("spark.sql.files.minPartitionNum", "4")
    spec = TableSpec.like("rows", df, partition=lambda: expr(partition))
    table = Store(small_tasks).replace(spec, df)
    assert (
        get_write_shuffle_flags(writes, "rows") == [scattered]
        and len(table.inputFiles()) < 54
    )
    assert_same_rows(table, df)


def test_compaction_merges_files_within_each_partition(small_tasks):
    df = small_tasks.range(100)
    store = Store(small_tasks)
    spec = TableSpec.like("rows", df, partition=lambda: col("id") % 2)
    store.publish([store.write(spec, df, ()) for _ in range(9)])
    store.compact(spec)
    assert (
        len(store.read("rows").inputFiles()) == 10 and store.read("rows").count() == 900
    )


@pytest.mark.parametrize(
    "threshold, products",
    [("10m", 3000), ("-1", 3000), ("-1", 1)],
    ids=["broadcast orders", "hot order", "hot line"],
)
def test_order_line_dedup_shuffle_is_sized_by_input_for_any_join_strategy(
    small_tasks, odd_rows, tmp_path, threshold, products
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shipper = odd_rows["src_shippers"][0]
    order = {"source_db": shipper["source_db"], "order_id": 10**9}
    extra_rows = {
        "src_orders": [order | {"ship_via": shipper["shipper_id"]}],
        "src_order_details": [
            order | {"product_id": n % products} for n in range(3000)
        ],
    }
    tables = odd_rows | {
        name: odd_rows[name] + rows for name, rows in extra_rows.items()
    }
    location = write_tables(tmp_path, tables)
    flattened = staging.order_line_join(small_tasks, location)
    assert get_shuffle_partition_counts(flattened, "product_id")[0] >= 12
    assert_same_rows(
        flattened, run_sql(read_reference_sql(staging.order_line_join), location)
    )


def test_refresh_does_not_materialize_extra_copy_of_updated_facts(
    small_tasks, odd_location, writes
):
    report = warehouse_refresh(small_tasks, odd_location)
    assert not any({"changed", "order_id"} <= set(df.columns) for df in writes.values())
    assert_same_rows(
        report, run_sql(read_reference_sql(warehouse_refresh), odd_location)
    )


def test_upsert_materializes_only_required_merge_decisions(
    small_tasks, odd_location, writes
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    lines = make_validated_lines(small_tasks)
    target = lines.filter("order_id < 50").drop("source_db", "fault")
    materialized = merge_lines(lines, Scratch(small_tasks), target)
    expected = merge_lines(lines, None, target)
    decisions = small_tasks.read.parquet(*writes)
    assert decisions.filter(
        "outcome = 'matched' OR _latest.order_id = order_id"
    ).isEmpty()
    for method in ("updated_target", "inserted", "outcomes", "set_aside"):
        assert_same_rows(getattr(materialized, method)(), getattr(expected, method)())
    merged = fact_orders_upsert(small_tasks, odd_location)
    assert get_write_shuffle_flags(writes, "fact_orders") == [False]
    assert_same_rows(
        merged, run_sql(read_reference_sql(fact_orders_upsert), odd_location)
    )
