"""Test that jobs on an existing warehouse are idempotent and touch only the affected data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import isnull

from starwright.operators.constraints import enforce_constraints
from starwright.plans import maintenance, refresh
from starwright.plans.build import quarantine_summary
from starwright.plans.dimensions import dim_suppliers_upsert
from starwright.plans.facts import load_facts
from starwright.plans.maintenance_sql import FACT_PERIOD_RELOAD_SQL
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import DataLocations
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.sources.warehouse import EXPORT_NAMES, open_warehouse
from starwright.tables import FACT_ORDERS
from tests.support import assert_same_rows, run_sql, write_tables
from tests.test_build import SOURCES, rows, make_sale


@pytest.fixture
def site(spark, odd_location, tmp_path):
    """Publish the edge-case warehouse for in-place updates and return the data locations."""
    exported = open_warehouse(spark, odd_location)
    store = Store(spark, str(tmp_path))
    store.publish(store.write(spec, exported.table(spec)) for spec in EXPORT_NAMES)
    return DataLocations(odd_location, store.location)


def get_fact_paths(spark, locations, month):
    return Store(spark, locations.warehouse).paths(FACT_ORDERS.name, [month])


def test_in_place_refresh_matches_copy_and_skips_unaffected_partitions(
    spark, site, monkeypatch
):
    copy_location = Store(spark).location
    original_paths = get_fact_paths(spark, site, 202212)
    report = refresh.warehouse_refresh(spark, site.sources, output=copy_location)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "load_facts", lambda *_: 1 / 0)
        refresh.warehouse_refresh(spark, site, output=site.warehouse)
    assert_same_rows(
        refresh.warehouse_refresh(spark, site, output=site.warehouse), report
    )
    assert original_paths and get_fact_paths(spark, site, 202212) == original_paths

    rerun_report = refresh.warehouse_refresh(
        spark, site, output=site.warehouse
    ).collect()
    assert {(row.rows_inserted, row.rows_changed) for row in rerun_report} == {(0, 0)}
    for spec in EXPORT_NAMES:
        assert_same_rows(
            *(open_warehouse(spark, loc).table(spec) for loc in (site, copy_location))
        )


def test_unrecovered_lines_remain_held_after_retry(spark, odd_location, tmp_path):
    first = refresh.dropped_lines_retry(spark, odd_location, str(tmp_path))
    extracts = open_extracts(spark, odd_location)
    warehouse = open_warehouse(spark, str(tmp_path))
    second = refresh.retry_held_lines(extracts, warehouse, Store(spark, str(tmp_path)))
    assert first.filter("recovered").count() and not second.filter("recovered").count()
    assert_same_rows(
        second.drop("first_reason"), first.filter("NOT recovered").drop("first_reason")
    )


def test_period_reload_supports_partial_months_and_is_idempotent(spark, site):
    period = {"first_day": date(2024, 2, 1), "last_day": date(2024, 3, 30)}
    original_paths = get_fact_paths(spark, site, 202401)
    result_df = maintenance.fact_period_reload(spark, site, site.warehouse, **period)
    sql = FACT_PERIOD_RELOAD_SQL.replace(
        "20240101 AND 20240331", "20240201 AND 20240330"
    )
    assert_same_rows(result_df, run_sql(sql, site.sources))

    first_run_facts = open_warehouse(spark, site).facts
    maintenance.fact_period_reload(spark, site, site.warehouse, **period)
    assert_same_rows(open_warehouse(spark, site).facts, first_run_facts)
    assert original_paths and get_fact_paths(spark, site, 202401) == original_paths


def test_backfill_updates_only_null_shipped_dates_and_is_idempotent(spark, site):
    before = open_warehouse(spark, site).facts
    original_paths = get_fact_paths(spark, site, 202212)
    num_filled = (
        maintenance.shipped_date_backfill(spark, site, site.warehouse)
        .filter("filled")
        .count()
    )
    after = open_warehouse(spark, site).facts
    is_unshipped = isnull("shipped_date_key")
    assert (
        0
        < num_filled
        == before.filter(is_unshipped).count() - after.filter(is_unshipped).count()
    )
    assert_same_rows(after.drop("shipped_date_key"), before.drop("shipped_date_key"))
    assert maintenance.shipped_date_backfill(spark, site).filter("filled").isEmpty()
    assert get_fact_paths(spark, site, 202212) == original_paths


def test_constrained_rewrite_satisfies_constraints_without_data_loss(spark, site):
    before = open_warehouse(spark, site)
    valid_df = maintenance.fact_constrained_rewrite(spark, site, site.warehouse)
    enforce_constraints(valid_df, FACT_ORDERS, before.table)
    quarantined_df = (
        Store(spark, site.warehouse).read("fact_orders_quarantine").drop("reason")
    )
    assert_same_rows(valid_df.unionByName(quarantined_df), before.facts.distinct())
    assert_same_rows(
        maintenance.fact_constrained_rewrite(spark, site, site.warehouse), valid_df
    )


def test_dimension_duplicate_repair_is_idempotent(spark, site):
    fact_count = open_warehouse(spark, site).facts.count()
    assert not maintenance.dimension_duplicate_repair(
        spark, site, site.warehouse
    ).isEmpty()
    assert maintenance.dimension_duplicate_repair(spark, site).isEmpty()
    assert open_warehouse(spark, site).facts.count() == fact_count


def test_held_lines_persist_across_extracts_and_load_after_recovery(spark, tmp_path):
    def write_extract(name, order_id, customer_id, **tables):
        sales = [make_sale("a", order_id, customer_id=customer_id)]
        tables = SOURCES | {"src_orders": sales, "src_order_details": sales} | tables
        return write_tables(tmp_path / name, tables)

    output = str(tmp_path / "output")
    late_customers = [{"source_db": "a", "customer_id": "LATE", "company_name": "Late"}]
    refresh.dropped_lines_retry(spark, write_extract("first", 1, "LATE"), output)
    second_extract = write_extract("second", 2, "NEVER", src_customers=late_customers)
    retried_df = refresh.dropped_lines_retry(spark, second_extract, output)
    assert dict(retried_df.select("order_id", "recovered").collect()) == {
        1: True,
        2: False,
    }

    refresh.warehouse_refresh(spark, second_extract, output=output)
    tables = ("fact_orders", "held_lines", "recovered_lines")
    assert [rows(Store(spark, output), name, "order_id") for name in tables] == [
        [(1,)],
        [(2,)],
        [],
    ]


def test_in_place_jobs_preserve_quarantined_facts_without_duplicates(spark, site):
    def read_quarantine():
        return Store(spark, site.warehouse).read("fact_orders_quarantine")

    maintenance.fact_constrained_rewrite(spark, site, site.warehouse)
    initial_df = read_quarantine()
    summary = quarantine_summary(spark, site).collect()
    assert sum(row.row_count for row in summary) == initial_df.count()
    for _ in range(2):
        maintenance.fact_period_reload(spark, site, site.warehouse)
    assert (
        initial_df.count()
        < read_quarantine().count()
        == read_quarantine().distinct().count()
    )
    assert_same_rows(
        read_quarantine().filter(isnull("source_db")).to(initial_df.schema), initial_df
    )


def test_fact_merge_prunes_unaffected_month_partitions(spark, site, odd_rows, tmp_path):
    feb_orders = [
        row for row in odd_rows["src_orders"] if str(row["order_date"])[:7] == "2024-02"
    ]
    sources = write_tables(tmp_path / "sources", odd_rows | {"src_orders": feb_orders})
    warehouse = open_warehouse(spark, site)
    load = load_facts(
        open_extracts(spark, sources), warehouse, Scratch(spark), warehouse
    )
    scanned_paths = [
        path for path in load.stored.inputFiles() if "/fact_orders/" in path
    ]
    assert scanned_paths and all("/part=202402/" in path for path in scanned_paths)

    exported_df, _ = open_warehouse(spark, sources).split_facts({202402})
    plan = exported_df._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(order_date_key,20240200)" in plan


def test_publishing_one_dimension_keeps_other_exported_tables_readable(
    spark, odd_rows, tmp_path
):
    location = write_tables(tmp_path, odd_rows)
    merged_df = dim_suppliers_upsert(spark, location, location)
    assert open_warehouse(spark, location).suppliers.count() == merged_df.count()
    assert open_warehouse(spark, location).facts.count() == len(
        odd_rows["dw_order_facts"]
    )
