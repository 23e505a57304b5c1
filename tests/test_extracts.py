from __future__ import annotations

import pytest

from starwright.errors import SchemaMismatch, TableNotFound
from starwright.sources.extracts import open_extracts, scan_databases
from starwright.tables import ORDER_DETAILS, SHIPPERS

REORDERED_SHIPPERS_SCHEMA = "Phone string, Extra int, ShipperID int, companyname string"


def test_scan_databases_resolves_columns_by_name_from_paths_and_catalog(
    spark, tmp_path
):
    shippers_df = spark.createDataFrame(
        [(None, 0, 1, "Vans")] * 2, REORDERED_SHIPPERS_SCHEMA
    )
    shippers_df.write.parquet(str(tmp_path / "east" / "Shippers"))
    spark.sql("CREATE DATABASE west_sales")
    shippers_df.limit(1).write.saveAsTable("west_sales.shippers")

    locations = {"east": str(tmp_path / "east"), "west": "catalog:west_sales"}
    scanned_df = scan_databases(spark, locations, SHIPPERS)
    assert scanned_df.dtypes[2] == ("shipper_id", "bigint")
    assert sorted(map(tuple, scanned_df.collect())) == [
        ("OLTP", database, 1, "Vans", None) for database in ("east", "east", "west")
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(TableNotFound, match="Order Details"):
        scan_databases(spark, {"a": str(tmp_path)}, ORDER_DETAILS)
    with pytest.raises(TableNotFound, match="default.order_details"):
        scan_databases(spark, {"a": "catalog:default"}, ORDER_DETAILS)
    with pytest.raises(TableNotFound, match="src_order_details"):
        open_extracts(spark, str(tmp_path)).table(ORDER_DETAILS)


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    shippers_df = spark.createDataFrame(
        [("1", 0, 1, "Vans")], REORDERED_SHIPPERS_SCHEMA
    )
    shippers_df.drop("Phone").write.parquet(str(tmp_path / "Shippers"))
    with pytest.raises(SchemaMismatch, match="lacks the columns Phone"):
        scan_databases(spark, {"a": str(tmp_path)}, SHIPPERS)
