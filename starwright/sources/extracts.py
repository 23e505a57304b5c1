"""Readers for the source order databases.

Sources are either stacked extracts (one ``src_<table>.parquet`` per table with a ``source_db``
column) or separate databases with native table and column names (``Order Details``, ``OrderID``).
In both cases, jobs get one DataFrame per table containing the rows from all databases.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starwright.errors import SchemaMismatch, TableNotFound
from starwright.functions.text import customer_code
from starwright.operators.conform import select_declared_columns
from starwright.operators.reshape import union_with_label
from starwright.operators.skew import KeyProfile
from starwright.schema import TableReader, TableSpec
from starwright.sources.locations import Location, Sources, get_source_locations
from starwright.tables import ORDERS, PRODUCTS

_CATALOG_PREFIX = "catalog:"
# Metadata columns added during extraction; not present in the source databases.
_EXTRACT_COLUMNS = ("source_db", "entered_at")


class Extracts:
    """The raw source tables, including duplicate rows. Each table is opened lazily."""

    def __init__(self, reader: TableReader):
        self.table = cache(reader)

    @cached_property
    def order_keys(self) -> KeyProfile:
        """Key distribution of orders by customer, shipper and primary key."""
        orders = self.table(ORDERS).withColumn("customer_code", customer_code())
        return KeyProfile(
            orders, ["customer_code"], ["source_db", "ship_via"], ORDERS.primary_key
        )

    @cached_property
    def product_keys(self) -> KeyProfile:
        """Key distribution of products by product ID, supplier and category."""
        key_sets = ["product_id"], ["supplier_id"], ["source_db", "category_id"]
        return KeyProfile(self.table(PRODUCTS), *key_sets)

    def distinct(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Deduplicate a table by primary key and select the key and ``columns`` (default: all).

        Rows with the same key are identical, so any one can be kept. Spark deduplicates map-side
        before the shuffle, so a heavily duplicated row does not become a hot key, and a subsequent
        join on the key needs no second shuffle.
        """
        deduplicated = self.table(spec).dropDuplicates(list(spec.primary_key))
        return (
            deduplicated.select(*spec.primary_key, *columns)
            if columns
            else deduplicated
        )

    def replacing(self, spec: TableSpec, df: DataFrame) -> Extracts:
        """Return new extracts with one table replaced by ``df``, such as a filtered subset."""
        return Extracts(
            lambda requested: df if requested == spec else self.table(requested)
        )


def open_extracts(spark: SparkSession, location: Location | Sources) -> Extracts:
    """Open the order databases from one folder of stacked extracts or per-database locations."""
    sources = get_source_locations(location)
    if isinstance(sources, Mapping):
        return Extracts(
            lambda spec: select_declared_columns(
                scan_databases(spark, sources, spec), spec
            )
        )
    return Extracts(
        lambda spec: read_with_schema(
            spark, f"{sources}/{extract_name(spec)}.parquet", spec.schema
        )
    )


def scan_databases(
    spark: SparkSession, locations: Mapping[str, str], spec: TableSpec
) -> DataFrame:
    """Union one table across all databases, labelling each row with its source.

    Each location is a folder of Parquet tables, or ``catalog:<database>`` for a database in the
    Spark catalog, where table names use underscores instead of spaces.
    """
    if not locations:
        raise TableNotFound(f"no database to read {database_table(spec)} from")
    columns = database_columns(spec)
    schema = StructType(
        [StructField(columns[name], spec.field(name).type) for name in columns]
    )

    def read_table(location: str) -> DataFrame:
        if location.startswith(_CATALOG_PREFIX):
            return _read_catalog(
                spark, f"{location.removeprefix(_CATALOG_PREFIX)}.{spec.name}", schema
            )
        return read_with_schema(spark, f"{location}/{database_table(spec)}", schema)

    tables_by_db = {
        db: read_table(location).toDF(*columns) for db, location in locations.items()
    }
    return union_with_label(
        {"OLTP": union_with_label(tables_by_db, "source_db")}, "source_type"
    )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, resolving columns by name.

    Raises ``SchemaMismatch`` for missing columns, which Spark would otherwise fill with nulls.
    """
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise TableNotFound(f"no table at {path}") from None
    _require_columns(path, actual_columns, schema.names)
    return spark.read.schema(schema).parquet(path)


def extract_name(spec: TableSpec) -> str:
    """Return the table's extract name, e.g. ``src_order_details``."""
    return f"src_{spec.name}"


def database_table(spec: TableSpec) -> str:
    """``Order Details`` for the order details."""
    return spec.name.replace("_", " ").title()


def database_columns(spec: TableSpec) -> dict[str, str]:
    """Map non-metadata columns to their source database names, e.g. ``order_id`` to ``OrderID``."""
    return {
        name: "".join(
            "ID" if word == "id" else word.title() for word in name.split("_")
        )
        for name in spec.columns
        if name not in _EXTRACT_COLUMNS
    }


def _read_catalog(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise TableNotFound(f"no table {name} in the catalog")
    df = spark.table(name)
    _require_columns(name, df.columns, schema.names)
    return df.to(schema)


def _require_columns(
    table: str, actual: Iterable[str], expected: Iterable[str]
) -> None:
    present = {name.lower() for name in actual}
    missing = [name for name in expected if name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{table} lacks the columns {', '.join(missing)}")
