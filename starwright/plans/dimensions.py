"""Load the product, customer and supplier dimensions.

All three use the same upsert logic. Sources are applied in ascending ``source_db`` order. New
members are inserted with all their attributes and the next surrogate key; existing members have
only their name updated. Rows that violate the dimension's constraints are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from starwright import tables
from starwright.functions.text import customer_code
from starwright.operators.constraints import (
    field_violations,
    first_violation,
    no_violation,
)
from starwright.operators.keys import assign_surrogate_keys, get_max_key, build_key_map
from starwright.operators.lookup import lookup
from starwright.operators.merge import Merge, MergeRule
from starwright.options import DEFAULT_OPTIONS, BuildOptions
from starwright.plans.load import Load, split_by_reason
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.sources.warehouse import Warehouse, open_warehouse, with_supplier_code


@dataclass(frozen=True)
class Dimension:
    """Defines how the dimension table ``spec`` is loaded from ``source``."""

    spec: TableSpec
    source: TableSpec
    rule: MergeRule

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.spec.primary_key[0]

    @property
    def member(self) -> str:
        """The natural key column, which identifies a member across databases."""
        return self.rule.keys[0]

    def identify(self, df: DataFrame) -> DataFrame:
        """Return source or target rows with the natural key column, ``member``."""
        return df

    def stage(self, extracts: Extracts) -> DataFrame:
        """Return the source rows, with a quarantine ``reason`` on those that cannot be merged."""
        return self.identify(extracts.table(self.source)).withColumn(
            "reason", no_violation()
        )

    def complete(self, new_rows: DataFrame, extracts: Extracts) -> DataFrame:
        """Enrich new rows with the columns that the merge does not use."""
        return new_rows

    def keys_in(self, warehouse: Warehouse) -> DataFrame:
        """Return the mapping from natural key to surrogate key in ``warehouse``."""
        return build_key_map(
            self.identify(warehouse.table(self.spec)), self.member, self.key
        )


class _ProductDimension(Dimension):
    """Product dimension, denormalised with the category from each product's own source."""

    def stage(self, extracts: Extracts) -> DataFrame:
        category_names = extracts.distinct(tables.CATEGORIES, "category_name")
        products = lookup(
            extracts.table(self.source),
            category_names.withColumn("has_category", lit(True)),
            tables.CATEGORIES.primary_key,
            profile=extracts.product_keys,
        )
        reason = first_violation({"category_id: unknown": isnull("has_category")})
        return products.withColumn("reason", reason).drop("has_category")

    def complete(self, new_rows: DataFrame, extracts: Extracts) -> DataFrame:
        # Descriptions and pictures can be kilobytes each, so join them after the last shuffle.
        category_details = extracts.distinct(
            tables.CATEGORIES, "description", "picture"
        )
        return lookup(new_rows, category_details, tables.CATEGORIES.primary_key)


class _CustomerDimension(Dimension):
    """Customer dimension, where ID matching ignores case and trailing spaces."""

    def identify(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.member, customer_code())


class _SupplierDimension(Dimension):
    def complete(self, new_rows: DataFrame, extracts: Extracts) -> DataFrame:
        return with_supplier_code(new_rows)


PRODUCT = _ProductDimension(
    tables.DIM_PRODUCTS, tables.PRODUCTS, MergeRule(("product_id",), ("product_name",))
)
CUSTOMER = _CustomerDimension(
    tables.DIM_CUSTOMERS,
    tables.CUSTOMERS,
    MergeRule(("customer_code",), ("company_name",), tiebreak="customer_id"),
)
SUPPLIER = _SupplierDimension(
    tables.DIM_SUPPLIERS,
    tables.SUPPLIERS,
    MergeRule(("supplier_id",), ("company_name",)),
)
DIMENSIONS = (PRODUCT, CUSTOMER, SUPPLIER)


def load_dimension(
    dimension: Dimension,
    extracts: Extracts,
    scratch: Scratch,
    standing: Warehouse | None = None,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> Load:
    """Merge all sources into an empty dimension, or into the existing one in ``standing``.

    Existing rows keep their keys and are neither deleted nor revalidated. New surrogate keys
    continue from the current maximum, ordered by source and then natural key, so reruns assign the
    same keys. If ``standing`` is given, its saved options override ``options``.
    """
    first_sources = (standing.options if standing else options).first_sources
    spec = dimension.spec
    rule = replace(dimension.rule, first=first_sources)
    target = dimension.identify(standing.table(spec)) if standing else None
    incoming, rejected = split_by_reason(dimension.stage(extracts))
    merge = Merge(
        incoming,
        rule,
        target,
        insert_fault=first_violation(field_violations(incoming, spec.fields)),
        update_fault=first_violation(
            field_violations(incoming, map(spec.field, rule.update))
        ),
        scratch=scratch,
    )
    new_rows = assign_surrogate_keys(
        merge.inserted(),
        dimension.key,
        [rule.load_order(), dimension.member],
        scratch,
        after=get_max_key(target, dimension.key) if standing else 0,
    )
    return Load(
        spec,
        inserted=dimension.complete(new_rows, extracts),
        quarantine=merge.set_aside().unionByName(rejected.distinct()),
        stored=merge.updated_target() if standing else None,
    )


def load_dimensions(
    spark: SparkSession,
    extracts: Extracts,
    scratch: Scratch,
    standing: Warehouse | None = None,
) -> list[Load]:
    """Merge the three dimensions concurrently."""
    jobs = (
        partial(load_dimension, dim, extracts, scratch, standing) for dim in DIMENSIONS
    )
    return run_concurrently(spark, *jobs)


def upsert_dimension(
    dimension: Dimension, extracts: Extracts, standing: Warehouse, store: Store
) -> DataFrame:
    """Upsert the sources into an existing dimension and return the published table.

    ``old_key`` is the surrogate key for existing rows and null for inserted rows.
    """
    with Scratch(store.spark) as scratch:
        load = load_dimension(dimension, extracts, scratch, standing)
        merged = load.publish(store, in_place=standing.lives_in(store, dimension.spec))
    key = col(dimension.key)
    old_key = when(
        key <= get_max_key(standing.table(dimension.spec), dimension.key), key
    )
    return merged.select(key, old_key.alias("old_key"), *merged.columns[1:])


def with_hex_picture(df: DataFrame) -> DataFrame:
    """Encode the category picture as a hex string."""
    return df.withColumn("picture", F.hex("picture"))


def dim_products_upsert(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Upsert source products into the existing product dimension.

    Existing products keep their keys and only the name is updated. ``old_key`` is null for inserts.
    """
    return with_hex_picture(_upsert(PRODUCT, spark, location, output))


def dim_customers_upsert(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Upsert source customers into the existing dimension, leaving stored IDs unchanged."""
    return _upsert(CUSTOMER, spark, location, output)


def dim_suppliers_upsert(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Upsert source suppliers into the existing supplier dimension."""
    return _upsert(SUPPLIER, spark, location, output).drop("supplier_code")


def _upsert(
    dimension: Dimension, spark: SparkSession, location: Location, output: str | None
) -> DataFrame:
    extracts = open_extracts(spark, location)
    warehouse = open_warehouse(spark, location)
    return upsert_dimension(dimension, extracts, warehouse, Store(spark, output))
