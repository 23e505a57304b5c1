"""Test warehouse build rules on a small hand-written dataset. All values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from starwright import tables
from starwright.errors import ConstraintViolation, OutputInUse, TableNotFound
from starwright.plans.build import (
    STAR_TABLES,
    Build,
    build_status,
    dim_customers,
    dim_suppliers,
    quarantine_summary,
    warehouse_build,
)
from starwright.sources.extracts import database_columns, database_table, open_extracts
from starwright.sources.store import Store
from tests.support import assert_same_rows, write_tables

DAY = datetime(1997, 9, 3)


def product(db, product_id, name, price, supplier=1, category=1):
    return {
        "source_db": db,
        "product_id": product_id,
        "product_name": name,
        "unit_price": price and Decimal(price),
        "supplier_id": supplier,
        "category_id": category,
        "discontinued": False,
    }


def make_sale(db, order_id, product_id=1, day=3, **overrides):
    """Build a single-line order as one row usable in both the orders and order details tables."""
    order = {
        "customer_id": "ABCD",
        "order_date": DAY.replace(day=day),
        "required_date": DAY,
    }
    line = {
        "product_id": product_id,
        "unit_price": Decimal(10),
        "quantity": 3,
        "discount": 0.1,
    }
    shipping = {"ship_via": 1, "shipped_date": DAY, "entered_at": DAY}
    return {"source_db": db, "order_id": order_id} | order | line | shipping | overrides


SALES = [
    make_sale("a", 10),
    make_sale("a", 10),
    make_sale("a", 11),
    make_sale("b", 20, quantity=9),
    make_sale("a", 12, day=4, customer_id="onlyb "),
    make_sale("a", 13, day=5, quantity=40000),
    make_sale("b", 23, day=5, quantity=7),
    make_sale("a", 14, order_date=DAY.replace(hour=10)),
    make_sale("a", 15, product_id=3),
    make_sale("a", 16, ship_via=None),
]
SOURCES = {
    "src_categories": [
        {"source_db": db, "category_id": 1, "category_name": "Food"} for db in "ab"
    ],
    "src_shippers": [
        {"source_db": db, "shipper_id": 1, "company_name": f"Vans {db}", "phone": "1"}
        for db in "ab"
    ],
    "src_suppliers": [
        {"source_db": "a", "supplier_id": 1, "company_name": "Mill"},
        {"source_db": "b", "supplier_id": 123456, "company_name": "Farm"},
    ],
    "src_customers": [
        {
            "source_db": "a",
            "customer_id": "abcd",
            "company_name": "Old",
            "city": "Here",
        },
        {
            "source_db": "b",
            "customer_id": "ABCD",
            "company_name": "New",
            "city": "x" * 16,
        },
        {"source_db": "a", "customer_id": "ONLYB", "company_name": None},
        {"source_db": "b", "customer_id": "ONLYB", "company_name": "Late"},
    ],
    "src_products": [
        product("a", 1, "Tea", 18),
        product("b", 1, "Green Tea", 20, supplier=123456),
        product("a", 2, "Ale", None),
        product("b", 2, "A" * 41, 19),
        product("b", 3, "Jam", 25),
        product("a", 4, "Salt", 5, category=None),
        product("a", 5, "Rye", 7),
    ],
    "src_orders": SALES,
    "src_order_details": SALES,
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sources"), SOURCES)


@pytest.fixture(scope="module")
def built(spark, sources):
    store = Store(spark)
    Build(open_extracts(spark, sources), store).run()
    return store


def rows(store, table_name, *columns):
    return sorted(map(tuple, store.read(table_name).select(*columns).collect()))


def assert_same_star_tables(spark, location, expected: Store):
    for spec in STAR_TABLES[1:]:
        assert_same_rows(
            Store(spark, location).read(spec.name), expected.read(spec.name)
        )


def test_later_source_updates_only_name(built):
    columns = ("product_key", "product_id", "product_name", "unit_price")
    assert rows(built, "dim_products", *columns) == [
        (1, 1, "Green Tea", 18),
        (2, 2, "Ale", None),
        (3, 5, "Rye", 7),
        (4, 3, "Jam", 25),
    ]
    customers = rows(
        built, "dim_customers", "customer_key", "customer_id", "company_name", "city"
    )
    assert customers == [(1, "abcd ", "New", "Here"), (2, "ONLYB", "Late", None)]
    assert rows(built, "dim_suppliers", "supplier_code") == [("1    ",), ("123456",)]


def test_merged_fact_uses_later_order_id_and_first_valid_measures(built):
    columns = (
        "order_date_key",
        "order_id",
        "supplier_key",
        "total_price",
        "shipper_company",
    )
    assert rows(built, "fact_orders", *columns, "shipped_date_key") == [
        (19970903, 20, 1, 30, "Vans a", None),
        (19970904, 12, 1, 30, "Vans a", None),
        (19970905, 23, 2, 70, "Vans b", None),
    ]


def test_report_counts_raw_and_loaded_rows(built):
    counts = dict(rows(built, "row_counts", "table_name", "row_counts"))
    assert len(counts) == 12
    assert (counts["a.order_details"], counts["b.order_details"]) == (8, 2)
    assert counts["dw.fact_orders"] == 3


def test_rejected_rows_are_quarantined_with_reason(spark, sources):
    assert sorted(map(tuple, quarantine_summary(spark, sources).collect())) == [
        ("dim_customers", "a", "company_name: null", 1),
        ("dim_products", "a", "category_id: unknown", 1),
        ("dim_products", "b", "product_name: too long", 1),
        ("fact_orders", "a", "merge key: repeated", 1),
        ("fact_orders", "a", "order_date", 1),
        ("fact_orders", "a", "quantity: out of range", 1),
        ("fact_orders", "a", "shipper", 1),
        ("fact_orders", "a", "source_product", 1),
    ]


def test_strict_build_fails_on_rejected_rows_and_preserves_existing_warehouse(
    spark, sources
):
    existing_store = Store(spark)
    Build(open_extracts(spark, sources), existing_store, strict=True).run(
        [tables.DIM_SUPPLIERS]
    )
    with pytest.raises(ConstraintViolation, match="product_name: too long"):
        warehouse_build(spark, sources, existing_store.location, strict=True)
    reopened_store = Store(spark, existing_store.location)
    assert reopened_store.tables == existing_store.tables
    assert reopened_store.paths("dim_suppliers") == existing_store.paths(
        "dim_suppliers"
    )


def test_single_dimension_rebuild_preserves_others_and_fails_if_facts_exist(
    spark, sources, built
):
    location = Store(spark).location
    dim_suppliers(spark, sources, location)
    dim_customers(spark, sources, location)
    assert {"dim_customers", "dim_suppliers"} <= set(Store(spark, location).tables)
    with pytest.raises(OutputInUse):
        dim_customers(spark, sources, built.location)


def test_table_violating_constraints_is_not_published(spark, sources):
    class DuplicatingStore(Store):
        def write(self, spec, df, replacing=None):
            return super().write(spec, df.union(df), replacing)

    store = DuplicatingStore(spark)
    with pytest.raises(ConstraintViolation, match="primary key: repeated"):
        Build(open_extracts(spark, sources), store).run([tables.DIM_SUPPLIERS])
    assert not store.tables and not store.upcoming().tables


def test_failed_build_resumes_without_rebuilding_completed_tables(
    spark, sources, built
):
    class FailingStore(Store):
        def write(self, spec, df, replacing=None):
            if spec == tables.FACT_ORDERS:
                df = df.filter(assert_true(col("order_id") != 23, "power cut").isNull())
            return super().write(spec, df, replacing)

    failing_store = FailingStore(spark)
    with pytest.raises(SparkRuntimeException, match="power cut"):
        Build(open_extracts(spark, sources), failing_store).run()
    assert not Store(spark, failing_store.location).tables
    assert build_status(spark, failing_store.location).count() == 4
    completed_paths = failing_store.upcoming().paths("dim_products")

    warehouse_build(spark, sources, failing_store.location, resume=True)
    assert Store(spark, failing_store.location).paths("dim_products") == completed_paths
    assert not failing_store.upcoming().tables
    assert_same_star_tables(spark, failing_store.location, built)
    status = {
        row[0]: tuple(row[1:])
        for row in build_status(spark, failing_store.location).collect()
    }
    assert status["dim_time"] == (1, 28858, None, None)
    assert status["fact_orders"] == (2, 3, 13, 130)


def test_build_from_separate_databases_replaces_existing_warehouse(
    spark, sources, built, odd_location, tmp_path
):
    extracts = open_extracts(spark, sources)
    db_dirs = {db: str(tmp_path / db) for db in "ab"}
    existing_store = Store(spark)
    Build(open_extracts(spark, odd_location), existing_store).run([tables.DIM_PRODUCTS])
    with pytest.raises(TableNotFound):
        warehouse_build(spark, db_dirs, existing_store.location)
    assert Store(spark, existing_store.location).tables == existing_store.tables

    for name in SOURCES:
        spec = getattr(tables, name.removeprefix("src_").upper())
        columns = database_columns(spec)
        for db, db_dir in db_dirs.items():
            source_df = (
                extracts.table(spec).filter(col("source_db") == db).select(*columns)
            )
            source_df.toDF(*columns.values()).write.parquet(
                str(Path(db_dir, database_table(spec)))
            )
    warehouse_build(spark, db_dirs, existing_store.location)
    assert_same_star_tables(spark, existing_store.location, built)
