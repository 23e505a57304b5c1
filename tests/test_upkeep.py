"""Tests that catalog views, history, inferred members and summaries stay correct across runs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starwright.cli import main
from starwright.errors import InvalidOptions
from starwright.options import BuildOptions
from starwright.plans import history, summary
from starwright.plans.build import warehouse_build
from starwright.plans.catalog import publish_to_catalog
from starwright.plans.inferred import fact_inferred_members
from starwright.plans.refresh import warehouse_refresh
from starwright.reports.revenue import revenue_by_category_quarter
from starwright.reports.star import star_flat_export
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import DataLocations
from starwright.sources.store import Store
from starwright.sources.warehouse import open_warehouse
from starwright.streaming.order_lines import stream_fact_orders
from starwright.tables import FACT_ORDERS, PRODUCT_FEED
from tests.support import assert_same_rows, write_tables
from tests.test_build import SOURCES, rows, make_sale


def test_options_apply_to_the_build_and_to_later_refreshes_and_reports(spark, tmp_path):
    def write_extracts(name, year):
        overrides = {"order_date": datetime(year, 1, 1)}
        sales = [
            make_sale("a", year, **overrides),
            make_sale("b", year + 100, quantity=9, **overrides),
        ]
        tables = SOURCES | {"src_orders": sales, "src_order_details": sales}
        return write_tables(tmp_path / name, tables)

    warehouse = str(tmp_path / "warehouse")
    options = (
        "--calendar 1960-01-01 2000-01-01 --first b --shipped --discounted".split()
    )
    assert main(["build", write_extracts("first", 1965), warehouse, *options]) == 0
    warehouse_refresh(spark, write_extracts("second", 1966), warehouse, warehouse)
    store = Store(spark, warehouse)
    assert rows(
        store, "fact_orders", "order_id", "shipped_date_key", "total_price"
    ) == [
        (1965, 19970903, 81),
        (1966, 19970903, 81),
    ]
    products = rows(store, "dim_products", "product_id", "product_name", "unit_price")
    assert products[0] == (1, "Tea", 20)

    yearly_df = revenue_by_category_quarter(spark, warehouse).filter("level = 1")
    assert sorted(yearly_df.select("year", "revenue").collect()) == [
        (1965, 81),
        (1966, 81),
    ]
    exported_rows = star_flat_export(spark, warehouse).collect()
    assert {row.order_day for row in exported_rows} == {
        date(1965, 1, 1),
        date(1966, 1, 1),
    }


def test_streaming_facts_match_batch_build_with_options(spark, tmp_path):
    sales = [make_sale("a", 1), make_sale("b", 101, quantity=9)]
    tables = SOURCES | {"src_orders": sales, "src_order_details": sales}
    extracts = write_tables(tmp_path / "extracts", tables)
    warehouse = str(tmp_path / "warehouse")
    options = BuildOptions(
        first_sources=("b",), shipped_dates=True, discounted_totals=True
    )
    warehouse_build(spark, extracts, warehouse, options)
    facts_df = stream_fact_orders(spark, DataLocations(extracts, warehouse))
    actual_df = facts_df.select("order_id", "shipped_date_key", "total_price")
    assert actual_df.collect() == [(1, 19970903, 81)]
    assert_same_rows(facts_df, Store(spark, warehouse).read("fact_orders"))


def test_conflicting_options_are_rejected(spark, empty_location):
    with pytest.raises(InvalidOptions, match="not before"):
        BuildOptions(date(2000, 1, 1), date(2000, 1, 1))
    store = Store(spark)
    store.upcoming().publish([], {"run": 1})
    with pytest.raises(InvalidOptions, match="begun with"):
        options = BuildOptions(shipped_dates=True)
        warehouse_build(spark, empty_location, store.location, options, resume=True)


def test_catalog_views_show_only_published_rows_and_can_be_recreated(
    spark, odd_location, tmp_path
):
    warehouse = open_warehouse(spark, odd_location)
    store = Store(spark, str(tmp_path / "o'k here"))
    publish_to_catalog(warehouse, store, "by_name")
    staged_write = store.write(FACT_ORDERS, warehouse.facts.limit(3))
    assert_same_rows(spark.sql("SELECT * FROM by_name.fact_orders"), warehouse.facts)

    Store(spark, store.location).publish([staged_write], reset=True)
    assert spark.table("by_name.fact_orders").count() == 3
    assert not spark.catalog.tableExists("by_name.dim_time")
    spark.sql("DROP VIEW by_name.fact_orders")
    assert (
        main(["sql", store.location, "SELECT count(*) FROM by_name.fact_orders"]) == 0
    )
    assert spark.table("by_name.fact_orders").count() == 3


def test_late_arriving_change_splits_version_and_replay_is_noop(spark, tmp_path):
    def load_changes(name, *changes):
        feed = [
            {
                "feed_id": day,
                "product_id": 1,
                "product_name": product_name,
                "discontinued": "0",
            }
            | dict.fromkeys(("changed_at", "landed_at"), datetime(2026, 1, day))
            for day, product_name in changes
        ]
        location = write_tables(tmp_path / name, {"src_product_feed": feed})
        history.apply_changes(store, open_extracts(spark, location).table(PRODUCT_FEED))
        return rows(
            store, "dim_products_history", "version", "product_name", "is_current"
        )

    store = Store(spark)
    assert load_changes("first", (1, "Tea"), (3, "Tea"), (4, None)) == [
        (1, "Tea", True)
    ]
    assert load_changes("late", (2, "Chai")) == [
        (1, "Tea", False),
        (2, "Chai", False),
        (3, "Tea", True),
    ]
    paths_before = list(map(store.paths, store.tables))
    load_changes("replay", (2, "Chai"), (4, None))
    assert list(map(store.paths, store.tables)) == paths_before
    assert rows(store, "dim_products_history_quarantine", "reason") == [
        ("product_name: null",)
    ]


def test_inferred_member_stays_unresolved_until_source_record_arrives(spark, tmp_path):
    sales = [make_sale("a", 1, customer_id="new")]
    tables = SOURCES | {"src_orders": sales, "src_order_details": sales}
    output = str(tmp_path / "warehouse")
    first_run_df = fact_inferred_members(
        spark, write_tables(tmp_path / "first", tables), output
    )
    resolved = [
        ("dw_products", "1", 1, True, "Green Tea", 1),
        ("dw_suppliers", "1", 1, True, "Mill", 1),
    ]
    assert sorted(first_run_df.collect()) == [
        ("dw_customers", "NEW", 1, False, "Unknown", 1),
        *resolved,
    ]

    tables["src_customers"] = [
        {"source_db": "a", "customer_id": "New", "company_name": "Shop"}
    ]
    locations = DataLocations(write_tables(tmp_path / "second", tables), output)
    second_run_df = fact_inferred_members(spark, locations, output)
    assert sorted(second_run_df.collect()) == [
        ("dw_customers", "NEW", 1, True, "Shop", 1),
        *resolved,
    ]


def test_summary_refresh_updates_only_changed_month_partitions(spark, odd_location):
    store = Store(spark)
    facts_df = store.replace(FACT_ORDERS, open_warehouse(spark, odd_location).facts)
    summary.refresh_summary(store)
    partitions_before = store.folders(summary.SALES_SUMMARY)
    store.publish([store.write(FACT_ORDERS, facts_df.limit(0), replacing=[202402])])
    for _ in range(2):
        assert summary.refresh_summary(store).filter("order_month = 202402").isEmpty()
        assert (
            store.folders(summary.SALES_SUMMARY) | {202402: partitions_before[202402]}
            == partitions_before
        )
