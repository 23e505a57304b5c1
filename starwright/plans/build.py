"""Full warehouse build: load the calendar and dimensions first, then the facts.

Each table is written, validated against its spec and then marked complete, so an interrupted build
can be resumed from the warehouse location alone. Readers see the previous warehouse until the last
table is complete, and then switch to the new one atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starwright.audits.counts import build_row_count_report
from starwright.errors import (
    ConstraintViolation,
    InvalidOptions,
    OutputInUse,
    TableNotFound,
)
from starwright.functions.money import GRAND_TOTAL_TYPE, sum_amount, sum_units
from starwright.operators.constraints import enforce_constraints
from starwright.operators.lookup import lookup, lookup_star
from starwright.operators.reshape import union_with_label
from starwright.options import DEFAULT_OPTIONS, OPTIONS_METADATA_KEY, BuildOptions
from starwright.plans.dimensions import DIMENSIONS, load_dimension, with_hex_picture
from starwright.plans.facts import load_facts
from starwright.plans.load import Load, quarantine_name
from starwright.schema import TEXT, TableSpec
from starwright.session import run_concurrently
from starwright.sources.calendar import build_calendar
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location, Sources, get_warehouse_location
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store
from starwright.sources.warehouse import Warehouse, published_warehouse
from starwright.tables import (
    CATEGORIES,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SUPPLIERS,
    DIM_TIME,
    FACT_ORDERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCT_AND_SUPPLIER,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)

# Maps each star schema table to the source tables it is loaded from.
_SOURCES = {
    DIM_TIME: (),
    DIM_PRODUCTS: (PRODUCTS, CATEGORIES),
    DIM_CUSTOMERS: (CUSTOMERS,),
    DIM_SUPPLIERS: (SUPPLIERS,),
    FACT_ORDERS: (ORDER_DETAILS, ORDERS, SHIPPERS, PRODUCTS),
}
STAR_TABLES = tuple(_SOURCES)

FULL_OPTIONS = BuildOptions(
    calendar_start=date(1960, 1, 1),
    calendar_end=date(2100, 1, 1),
    first_sources=("b",),
    shipped_dates=True,
    discounted_totals=True,
)

_RUN_METADATA_KEY = "run"
_QUARANTINE_REASON_SCHEMA = StructType().add("source_db", TEXT).add("reason", TEXT)


class Build:
    """A single run of a warehouse build from ``extracts`` into ``store``.

    A ``strict`` build fails on invalid rows instead of quarantining them.
    """

    def __init__(
        self,
        extracts: Extracts,
        store: Store,
        options: BuildOptions = DEFAULT_OPTIONS,
        *,
        strict: bool = False,
    ):
        self._spark = store.spark
        self._extracts = extracts
        self._strict = strict
        self._store = store
        self._upcoming = store.upcoming()
        self._options = options

    def run(
        self, tables: Sequence[TableSpec] = STAR_TABLES, *, resume: bool = False
    ) -> DataFrame:
        """Publish ``tables`` and their ``row_counts`` report, and return the report.

        A build that includes the fact table overwrites the entire store. With ``resume``, an
        incomplete build reuses the tables completed by previous runs, preserving their keys.
        """
        includes_facts = FACT_ORDERS in tables
        if not includes_facts and FACT_ORDERS.name in self._store.tables:
            raise OutputInUse(
                f"the facts at {self._store.location} use the keys that a rebuilt dimension would"
                " change; upsert the dimension, or rebuild the whole warehouse"
            )
        self._open_sources(tables)
        staging = self._upcoming
        previous_runs = staging.notes.get(_RUN_METADATA_KEY, 0) if resume else 0
        if (
            previous_runs
            and (saved_options := published_warehouse(staging).options) != self._options
        ):
            raise InvalidOptions(f"the build to resume was begun with {saved_options}")
        metadata = {
            _RUN_METADATA_KEY: previous_runs + 1,
            OPTIONS_METADATA_KEY: self._options.to_note(),
        }
        staging.publish([], metadata, reset=not previous_runs)

        pending = [
            spec
            for spec in tables
            if _completion_metadata_key(spec) not in staging.notes
        ]
        dimension_jobs = (
            partial(self._finish, spec) for spec in pending if spec != FACT_ORDERS
        )
        run_concurrently(self._spark, *dimension_jobs)
        if FACT_ORDERS in pending:
            self._finish(FACT_ORDERS)

        counts = build_row_count_report(
            self._extracts, published_warehouse(staging), tables
        )
        report = staging.replace(TableSpec.like("row_counts", counts), counts)
        self._store.switch_to(staging, reset=includes_facts)
        return report

    def _open_sources(self, tables: Sequence[TableSpec]) -> None:
        """Open the required sources up front to fail fast on a missing table or column."""
        required = {source for spec in tables for source in _SOURCES[spec]}
        run_concurrently(
            self._spark, *(partial(self._extracts.table, spec) for spec in required)
        )

    def _finish(self, spec: TableSpec) -> None:
        staged_writes = self._write(spec)
        enforce_constraints(
            staged_writes[0].rows, spec, published_warehouse(self._upcoming).table
        )
        self._upcoming.publish(
            staged_writes,
            {_completion_metadata_key(spec): self._upcoming.notes[_RUN_METADATA_KEY]},
        )

    def _write(self, spec: TableSpec) -> Sequence[StagedWrite]:
        if spec == DIM_TIME:
            date_range = self._options.calendar_start, self._options.calendar_end
            return [
                self._upcoming.write(spec, build_calendar(self._spark, *date_range))
            ]
        with Scratch(self._spark) as scratch:
            staged_writes = self._load(spec, scratch).write(self._upcoming)
        if self._strict:
            _require_empty_quarantine(staged_writes.quarantine.rows, spec)
        return staged_writes

    def _load(self, spec: TableSpec, scratch: Scratch) -> Load:
        if spec == FACT_ORDERS:
            return load_facts(
                self._extracts, published_warehouse(self._upcoming), scratch
            )
        dimension = next(
            dimension for dimension in DIMENSIONS if dimension.spec == spec
        )
        return load_dimension(dimension, self._extracts, scratch, options=self._options)


def warehouse_build(
    spark: SparkSession,
    source: Location | Sources,
    output: str | None = None,
    options: BuildOptions = DEFAULT_OPTIONS,
    *,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from the order databases and return source and target row counts.

    Existing data at ``output`` is overwritten. ``resume`` continues an incomplete build there, and
    ``strict`` fails the build on invalid rows instead of quarantining them.
    """
    build = Build(
        open_extracts(spark, source), Store(spark, output), options, strict=strict
    )
    return build.run(resume=resume)


def warehouse_build_configured(
    spark: SparkSession,
    source: Location | Sources,
    output: str | None = None,
    options: BuildOptions = FULL_OPTIONS,
) -> DataFrame:
    """Rebuild the warehouse with ``options`` and return the denormalised facts.

    The defaults use a wider calendar, source ``b`` first, shipped dates and net totals. Each fact
    includes its dimensions' natural keys and names and its order week, so the result shows the
    effect of all four options.
    """
    warehouse = published_warehouse(
        _rebuild(spark, source, output, STAR_TABLES, options)
    )
    attributes = {
        DIM_PRODUCTS: {
            "product_name": "product_name",
            "category_name": "category_name",
        },
        DIM_CUSTOMERS: {"customer_name": "company_name"},
        DIM_SUPPLIERS: {"supplier_name": "company_name"},
    }
    facts = _join_facts_to_dimensions(warehouse, attributes)
    weeks = warehouse.table(DIM_TIME).select("time_key", "week_of_year")
    weeks = weeks.toDF("order_date_key", "order_week")
    facts_with_week = lookup(facts, weeks, "order_date_key", profile=warehouse.facts)
    return facts_with_week.select(*facts.columns, "order_week")


def build_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the run number, row count and totals of each completed table in the latest build."""
    published = Store(spark, location)
    staging = published.upcoming()
    store = staging if _RUN_METADATA_KEY in staging.notes else published

    def summarise_table(spec: TableSpec) -> DataFrame:
        quantity = lit(None).cast("bigint")
        price = lit(None).cast(GRAND_TOTAL_TYPE)
        if spec == FACT_ORDERS:
            quantity = sum_units("quantity")
            price = sum_amount("total_price")
        return store.read(spec.name).agg(
            lit(store.notes[_completion_metadata_key(spec)]).alias("finished_in_run"),
            F.count("*").alias("row_counts"),
            quantity.alias("total_quantity"),
            price.alias("total_price"),
        )

    completed = [
        spec for spec in STAR_TABLES if _completion_metadata_key(spec) in store.notes
    ]
    if not completed:
        raise TableNotFound(f"no build has finished a table at {location}")
    return union_with_label(
        {spec.name: summarise_table(spec) for spec in completed}, "table_name"
    )


def dim_products(
    spark: SparkSession, source: Location | Sources, output: str | None = None
) -> DataFrame:
    """Load the product dimension from all order databases, with denormalised categories.

    Products whose category is missing from their own source are quarantined. The quarantine table
    and row counts are published with the dimension. The returned picture is hex-encoded.
    """
    products = _rebuild(spark, source, output, [DIM_PRODUCTS]).read(DIM_PRODUCTS.name)
    return with_hex_picture(products)


def dim_customers(
    spark: SparkSession, source: Location | Sources, output: str | None = None
) -> DataFrame:
    """Load the customer dimension from all order databases.

    ID matching ignores case and trailing spaces. Variants of an ID within a source are deduplicated
    to the lowest value. The dimension keeps the variant first inserted, padded to five characters.
    """
    return _rebuild(spark, source, output, [DIM_CUSTOMERS]).read(DIM_CUSTOMERS.name)


def dim_suppliers(
    spark: SparkSession, source: Location | Sources, output: str | None = None
) -> DataFrame:
    """Load the supplier dimension from all order databases.

    ``supplier_code`` is the ID as a string padded to five characters; longer IDs are not truncated.
    """
    return _rebuild(spark, source, output, [DIM_SUPPLIERS]).read(DIM_SUPPLIERS.name)


def fact_orders(
    spark: SparkSession, source: Location | Sources, output: str | None = None
) -> DataFrame:
    """Load the dimensions and facts, and return the facts with each dimension's natural key."""
    return _join_facts_to_dimensions(
        published_warehouse(_rebuild(spark, source, output, STAR_TABLES)), {}
    )


def quarantine_summary(spark: SparkSession, location: Location | Sources) -> DataFrame:
    """Count quarantined rows by table, source and reason.

    If no quarantine table has been published yet, a trial build reports what would be quarantined.
    Existing facts that were removed by a rewrite have no source.
    """
    store = Store(
        spark,
        None if isinstance(location, Mapping) else get_warehouse_location(location),
    )
    if not any(quarantine_name(spec) in store.tables for spec in STAR_TABLES):
        store = _rebuild(spark, location, None, STAR_TABLES)
    quarantines = {
        spec.name: store.read(quarantine_name(spec)).to(_QUARANTINE_REASON_SCHEMA)
        for spec in STAR_TABLES
        if quarantine_name(spec) in store.tables
    }
    quarantined_df = union_with_label(quarantines, "table_name")
    return quarantined_df.groupBy(*quarantined_df.columns).agg(
        F.count("*").alias("row_count")
    )


def _rebuild(
    spark: SparkSession,
    source: Location | Sources,
    output: str | None,
    tables: Sequence[TableSpec],
    options: BuildOptions = DEFAULT_OPTIONS,
) -> Store:
    store = Store(spark, output)
    Build(open_extracts(spark, source), store, options).run(tables)
    return store


def _join_facts_to_dimensions(
    warehouse: Warehouse, attributes: Mapping[TableSpec, Mapping[str, str]]
) -> DataFrame:
    """Return the facts with each dimension's natural key and the requested ``attributes``."""
    lookups = {}
    for dimension in DIMENSIONS:
        columns = (
            col(name).alias(alias)
            for alias, name in attributes.get(dimension.spec, {}).items()
        )
        dimension_df = dimension.identify(warehouse.table(dimension.spec))
        lookups[dimension.key] = dimension_df.select(
            dimension.key, dimension.member, *columns
        )
    facts = lookup_star(warehouse.facts, lookups, PRODUCT_AND_SUPPLIER)
    natural_keys = (dimension.member for dimension in DIMENSIONS)
    return facts.select(
        *FACT_ORDERS.columns, *natural_keys, *chain(*attributes.values())
    )


def _completion_metadata_key(spec: TableSpec) -> str:
    return f"{spec.name} finished in run"


def _require_empty_quarantine(quarantine: DataFrame, spec: TableSpec) -> None:
    reason_counts = sorted(quarantine.groupBy("reason").count().collect())
    if reason_counts:
        details = "; ".join(
            f"{reason} ({count} rows)" for reason, count in reason_counts
        )
        raise ConstraintViolation(
            f"a strict load of {spec.name} cannot set rows aside: {details}"
        )
