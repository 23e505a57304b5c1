"""Check streams against reference SQL under batching, reordering, duplicates and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starwright.errors import OutputInUse, SchemaMismatch, TableNotFound
from starwright.sources.store import Store
from starwright.streaming import order_lines, orders, product_feed
from starwright.streaming.runner import TriggerOptions
from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql,
    read_reference_sql,
    write_rows,
)
from tests.test_build import SOURCES, make_sale

NUM_LANDING_BATCHES = 3
ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


class LandingZone:
    """Source directory that receives the streamed tables' rows in out-of-order batches."""

    def __init__(
        self, base_dir: Path, rows: dict[str, list[dict]], streamed_tables: list[str]
    ):
        self.location = str(base_dir / "sources")
        self.output = str(base_dir / "output")
        self._streamed = {name: rows[name] for name in streamed_tables}
        for name in rows.keys() - self._streamed.keys():
            write_rows(Path(self.location, f"{name}.parquet"), name, rows[name])

    def land(self, batch_id: int) -> None:
        for name, rows in self._streamed.items():
            path = Path(self.location, f"{name}.parquet", f"{batch_id}.parquet")
            write_rows(path, name, rows[batch_id::NUM_LANDING_BATCHES])


def run_with_interruptions(job, spark, landing: LandingZone, monkeypatch):
    """Run the first batch, then inject failures just before and just after publishing the second.

    Return the result after the first batch and the final result after recovery.
    """
    landing.land(0)
    initial = job(spark, landing.location, landing.output, ONE_FILE_PER_BATCH)
    for batch_id in range(1, NUM_LANDING_BATCHES):
        landing.land(batch_id)

    for fail_after_publish in (False, True):

        def inject_failure(
            store, *args, publish=Store.publish, should_publish=fail_after_publish
        ):
            if should_publish:
                publish(store, *args)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Store, "publish", inject_failure)
            job(spark, landing.location, landing.output, ONE_FILE_PER_BATCH)
    return initial, job(spark, landing.location, landing.output, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "job, streamed",
    [
        (order_lines.stream_line_validation, ["src_order_details"]),
        (orders.stream_daily_orders, ["src_orders"]),
        (orders.stream_order_line_join, ["src_orders", "src_order_details"]),
        (orders.stream_reconcile_counts, ["src_orders", "src_order_details"]),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, odd_rows, odd_location, tmp_path, monkeypatch, job, streamed
):
    initial, final = run_with_interruptions(
        job, spark, LandingZone(tmp_path, odd_rows, streamed), monkeypatch
    )
    assert_same_rows(final, run_sql(read_reference_sql(job), odd_location))
    assert to_multiset(initial) != to_multiset(final)


def test_facts_honour_source_precedence_and_quarantine_once(
    spark, odd_rows, odd_location, tmp_path, monkeypatch
):
    job = order_lines.stream_fact_orders
    landing = LandingZone(tmp_path, odd_rows, ["src_order_details"])
    _, final = run_with_interruptions(job, spark, landing, monkeypatch)
    assert_same_rows(final, run_sql(read_reference_sql(job), odd_location))
    assert_quarantine_matches_single_batch(
        job, spark, landing, odd_location, "fact_orders_quarantine"
    )


def test_product_surrogate_keys_are_stable_across_batches(
    spark, odd_rows, odd_location, tmp_path, monkeypatch
):
    monkeypatch.setattr(product_feed, "_PRODUCTS_PER_BUCKET", 1)
    job = product_feed.stream_dim_products
    landing = LandingZone(tmp_path, odd_rows, ["src_product_feed"])
    initial, final = run_with_interruptions(job, spark, landing, monkeypatch)
    expected = run_sql(read_reference_sql(job), odd_location)
    assert_same_rows(final.drop("product_key"), expected.drop_columns("product_key"))
    assert_same_rows(final.select("product_key"), expected.select(["product_key"]))
    key_columns = ("product_key", "old_key", "product_id")
    assert to_multiset(initial.select(*key_columns)) < to_multiset(
        final.select(*key_columns)
    )
    assert_quarantine_matches_single_batch(
        job, spark, landing, odd_location, "dim_products_quarantine"
    )


def assert_quarantine_matches_single_batch(
    job, spark, landing: LandingZone, full_input_location: str, table: str
):
    single_batch_output = Store(spark).location
    job(spark, full_input_location, single_batch_output)
    expected = Store(spark, single_batch_output).read(table)
    assert not expected.isEmpty()
    assert_same_rows(Store(spark, landing.output).read(table), expected)


def test_missing_extract_error_includes_table_name(spark, tmp_path):
    with pytest.raises(TableNotFound, match="src_orders"):
        orders.stream_daily_orders(spark, str(tmp_path))
    write_rows(tmp_path / "src_order_details.parquet", "src_order_details", [])
    with pytest.raises(TableNotFound, match="src_orders"):
        order_lines.stream_fact_orders(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_rows(tmp_path / "src_orders.parquet", "src_order_details", [])
    with pytest.raises(SchemaMismatch, match="customer_id"):
        orders.stream_daily_orders(spark, str(tmp_path))


def test_stream_rejects_output_location_used_by_another_stream(
    spark, odd_location, tmp_path
):
    orders.stream_reconcile_counts(spark, odd_location, str(tmp_path))
    with pytest.raises(OutputInUse):
        orders.stream_daily_orders(spark, odd_location, str(tmp_path))


def test_order_line_loads_after_late_arriving_header(
    spark, odd_rows, odd_location, tmp_path
):
    job = order_lines.stream_fact_orders
    landing = LandingZone(tmp_path, odd_rows, ["src_orders"])
    landing.land(0)
    initial = job(spark, landing.location, landing.output)
    for batch_id in range(1, NUM_LANDING_BATCHES):
        landing.land(batch_id)
    final = job(spark, landing.location, landing.output)
    assert initial.count() < final.count()
    assert_same_rows(final, run_sql(read_reference_sql(job), odd_location))
    assert_quarantine_matches_single_batch(
        job, spark, landing, odd_location, "fact_orders_quarantine"
    )


def test_backfill_loads_regardless_of_file_age(spark, odd_rows, odd_location, tmp_path):
    job = order_lines.stream_fact_orders
    landing = LandingZone(tmp_path, odd_rows, ["src_order_details"])
    landing.land(0)
    job(spark, landing.location, landing.output)
    table_dir = Path(landing.location, "src_order_details.parquet")
    two_years_ago = (table_dir / "0.parquet").stat().st_mtime - 2 * 365 * 86_400
    for batch_id, mtime in ((1, two_years_ago), (2, 1)):
        landing.land(batch_id)
        os.utime(table_dir / f"{batch_id}.parquet", (mtime, mtime))
    final = job(spark, landing.location, landing.output)
    assert_same_rows(final, run_sql(read_reference_sql(job), odd_location))


def test_fact_stream_skips_duplicates_and_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    def load_and_get_partitions(batch_id, lines):
        name = "src_order_details"
        write_rows(
            Path(landing.location, f"{name}.parquet", f"{batch_id}.parquet"),
            name,
            lines,
        )
        order_lines.stream_fact_orders(spark, landing.location, landing.output)
        return Store(spark, landing.output).folders("fact_orders")

    monkeypatch.setattr(order_lines, "_BY_DAY_FROM_BYTES", 0)
    sales = [
        make_sale("a", 1, day=3),
        make_sale("a", 2, day=4),
        make_sale("a", 0, day=4),
    ]
    dimensions = {
        "dw_products": [{"product_key": 1, "product_id": 1}],
        "dw_customers": [{"customer_key": 1, "customer_id": "ABCD"}],
        "dw_suppliers": [{"supplier_key": 1, "supplier_id": 1}],
    }
    landing = LandingZone(
        tmp_path, SOURCES | dimensions | {"src_orders": sales}, ["src_order_details"]
    )
    before = load_and_get_partitions(0, sales[:2])
    after = load_and_get_partitions(1, sales)
    assert after[19970903] == before[19970903] and after[19970904] != before[19970904]


def test_replayed_product_changes_do_not_rewrite_buckets(spark, odd_rows, tmp_path):
    landing = LandingZone(tmp_path, odd_rows, ["src_product_feed"])
    paths_per_run = []
    for batch_id in (0, NUM_LANDING_BATCHES):
        landing.land(batch_id)
        product_feed.stream_dim_products(spark, landing.location, landing.output)
        paths_per_run.append(Store(spark, landing.output).paths("dim_products"))
    assert paths_per_run[0] == paths_per_run[1]
