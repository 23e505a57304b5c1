"""Read an existing warehouse, either published by this library or exported by another system."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.functions.dates import in_partitions
from starwright.functions.text import pad
from starwright.options import OPTIONS_METADATA_KEY, BuildOptions
from starwright.schema import TableReader, TableSpec
from starwright.session import run_concurrently
from starwright.sources.calendar import build_calendar
from starwright.sources.extracts import read_with_schema
from starwright.sources.locations import Location, get_warehouse_location
from starwright.sources.store import StagedWrite, Store
from starwright.tables import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SUPPLIERS,
    DIM_TIME,
    FACT_ORDERS,
)

# Table names in an exported warehouse, where each is stored as a plain ``<name>.parquet``.
EXPORT_NAMES = {
    DIM_PRODUCTS: "dw_products",
    DIM_CUSTOMERS: "dw_customers",
    DIM_SUPPLIERS: "dw_suppliers",
    FACT_ORDERS: "dw_order_facts",
}


class Warehouse:
    """The current star schema tables, opened lazily and without validation."""

    def __init__(self, reader: TableReader, store: Store | None = None):
        self.table, self._store = cache(reader), store
        self.options = BuildOptions.from_note(
            store and store.notes.get(OPTIONS_METADATA_KEY)
        )

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMERS)

    @property
    def suppliers(self) -> DataFrame:
        return self.table(DIM_SUPPLIERS)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_ORDERS)

    def split_facts(self, months: Collection[int]) -> tuple[DataFrame, DataFrame]:
        """Split the facts into those in ``months`` and the rest, using partition pruning."""
        if self._is_published(FACT_ORDERS):
            other_months = self._store.folders(FACT_ORDERS.name).keys() - months
            return tuple(
                self._store.read(FACT_ORDERS.name, subset)
                for subset in (months, other_months)
            )
        in_months = in_partitions("order_date_key", months)
        return self.facts.filter(in_months), self.facts.filter(~in_months)

    def lives_in(self, store: Store, spec: TableSpec = FACT_ORDERS) -> bool:
        """Return whether the table is published at the same location as ``store``."""
        return self._is_published(spec) and self._store.location == store.location

    def copy_to(self, store: Store, specs: Iterable[TableSpec]) -> None:
        """Publish copies of the tables to ``store``, skipping those already read from it."""
        missing = [spec for spec in specs if not self.lives_in(store, spec)]
        if missing:
            tasks = (
                lambda spec=spec: store.write(spec, self.table(spec))
                for spec in missing
            )
            writes = run_concurrently(store.spark, *tasks)
            store.publish(writes, {OPTIONS_METADATA_KEY: self.options.to_note()})

    def with_drafts(self, writes: Iterable[StagedWrite]) -> Warehouse:
        """Return a view of the warehouse in which staged ``writes`` replace their dimensions."""
        staged = {write.spec: write.rows for write in writes}
        return Warehouse(
            lambda spec: staged[spec] if spec in staged else self.table(spec),
            self._store,
        )

    def _is_published(self, spec: TableSpec) -> bool:
        return self._store is not None and spec.name in self._store.tables


def open_warehouse(spark: SparkSession, location: Location) -> Warehouse:
    """Open the warehouse at ``location``, preferring published tables over exported ones."""
    return published_warehouse(Store(spark, get_warehouse_location(location)))


def published_warehouse(store: Store) -> Warehouse:
    """Return the warehouse in an open store, preferring published tables over exported ones."""

    def read_table(spec: TableSpec) -> DataFrame:
        if spec.name in store.tables:
            return store.read(spec.name)
        return _read_exported(store, spec)

    return Warehouse(read_table, store)


def with_supplier_code(suppliers: DataFrame) -> DataFrame:
    """Add ``supplier_code``, the supplier ID padded to the dimension's fixed width."""
    width = DIM_SUPPLIERS.field("supplier_code").pad_to
    return suppliers.withColumn("supplier_code", pad("supplier_id", width))


def _read_exported(store: Store, spec: TableSpec) -> DataFrame:
    # Exports omit derived data: the calendar and the supplier code.
    if spec == DIM_TIME:
        options = BuildOptions.from_note(store.notes.get(OPTIONS_METADATA_KEY))
        return build_calendar(store.spark, options.calendar_start, options.calendar_end)
    schema = StructType(
        [field for field in spec.schema if field.name != "supplier_code"]
    )
    df = read_with_schema(
        store.spark, f"{store.location}/{EXPORT_NAMES[spec]}.parquet", schema
    )
    return with_supplier_code(df).select(*spec.columns) if spec == DIM_SUPPLIERS else df
