"""Handle late-arriving dimensions by loading facts against placeholders that are completed later.

The ``inferred_members`` table tracks every placeholder and whether it has been ``completed``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, length, lit

from starwright.operators.conform import conform_to_schema
from starwright.operators.constraints import any_null
from starwright.operators.keys import assign_surrogate_keys, get_max_key
from starwright.operators.lookup import lookup
from starwright.operators.merge import MergeRule, merge
from starwright.operators.reshape import union_with_label, union_all
from starwright.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    SUPPLIER,
    Dimension,
    load_dimension,
)
from starwright.plans.facts import load_facts
from starwright.plans.staging import LINE_KEY, raw_lines, resolve_lines
from starwright.schema import BIGINT, BOOLEAN, TEXT, Field, TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location, get_warehouse_location
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store
from starwright.sources.warehouse import (
    EXPORT_NAMES,
    Warehouse,
    published_warehouse,
    with_supplier_code,
)
from starwright.tables import DIM_CUSTOMERS, ORDERS, PRODUCTS

INFERRED_MEMBERS = TableSpec(
    "inferred_members",
    (
        Field("table_name", TEXT),
        Field("member_key", BIGINT),
        Field("completed", BOOLEAN),
    ),
    primary_key=("table_name", "member_key"),
)
_PLACEHOLDER_DEFAULTS = {
    "product_name": "Unknown",
    "category_name": "Unknown",
    "company_name": "Unknown",
    "discontinued": False,
}


def add_placeholders(extracts: Extracts, store: Store) -> None:
    """Publish placeholder members for order lines blocked only by missing dimension members."""
    warehouse = published_warehouse(store)
    with Scratch(store.spark) as scratch:
        early_lines = scratch.keep(
            _find_early_arriving_lines(extracts, warehouse, scratch)
        )

        def write_placeholders(dimension: Dimension) -> StagedWrite:
            placeholders = _build_placeholders(
                dimension, early_lines, warehouse, scratch
            )
            return store.write(dimension.spec, placeholders, replacing=())

        staged_writes = run_concurrently(
            store.spark, *(partial(write_placeholders, dim) for dim in DIMENSIONS)
        )
    statuses = _union_member_keys(write.rows for write in staged_writes).withColumn(
        "completed", lit(False)
    )
    store.publish(
        [*staged_writes, store.write(INFERRED_MEMBERS, statuses, replacing=())]
    )


def complete_placeholders(extracts: Extracts, store: Store) -> None:
    """Update pending placeholders with the rows a load would insert, preserving surrogate keys."""
    warehouse, statuses = published_warehouse(store), store.read(INFERRED_MEMBERS.name)
    with Scratch(store.spark) as scratch:

        def complete_members(dimension: Dimension) -> tuple[DataFrame, StagedWrite]:
            spec = dimension.spec
            key = dimension.key
            existing = warehouse.table(dimension.spec)
            pending = statuses.filter(
                (col("table_name") == EXPORT_NAMES[spec]) & ~col("completed")
            )
            placeholders = existing.join(
                pending.withColumnRenamed("member_key", key), key, "semi"
            )
            members = dimension.identify(placeholders).select(dimension.member, key)
            source_rows = load_dimension(
                dimension, extracts, scratch, options=warehouse.options
            ).inserted
            updates = scratch.keep(
                conform_to_schema(
                    source_rows.drop(key).join(members, dimension.member), spec
                )
            )
            rule = MergeRule((key,), tuple(spec.columns[1:]), sequence=(key,))
            return updates, store.write(spec, merge(existing, updates, rule))

        completed, staged_writes = zip(
            *run_concurrently(
                store.spark, *(partial(complete_members, dim) for dim in DIMENSIONS)
            )
        )
        statuses = statuses.unionByName(
            _union_member_keys(completed).withColumn("completed", lit(True))
        )
        statuses = statuses.groupBy("table_name", "member_key").agg(
            F.max("completed").alias("completed")
        )
        store.publish([*staged_writes, store.write(INFERRED_MEMBERS, statuses)])


def fact_inferred_members(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Merge order lines using placeholders for missing members, and return a placeholder report.

    Placeholders, facts and completed members are published in that order to preserve referential
    integrity. Placeholders with no source record yet remain pending for the next run.
    """
    extracts = open_extracts(spark, location)
    store = Store(spark, output)
    existing_store = Store(spark, get_warehouse_location(location))
    tracking_specs = (
        [INFERRED_MEMBERS] if INFERRED_MEMBERS.name in existing_store.tables else []
    )
    published_warehouse(existing_store).copy_to(store, [*EXPORT_NAMES, *tracking_specs])
    if not tracking_specs:
        store.replace(INFERRED_MEMBERS, spark.range(0))

    add_placeholders(extracts, store)
    with Scratch(spark) as scratch:
        warehouse = published_warehouse(store)
        load_facts(extracts, warehouse, scratch, warehouse).publish(
            store, in_place=True
        )
    complete_placeholders(extracts, store)
    return union_all(_build_report(dimension, store) for dimension in DIMENSIONS)


def _find_early_arriving_lines(
    extracts: Extracts, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Return lines missing only dimension members, with their customer and supplier IDs."""
    lines = resolve_lines(
        raw_lines(extracts).select(*LINE_KEY), extracts, warehouse
    ).filter(
        col("reason").isin("product", "supplier", "customer")
        & ~any_null(["order_date_key", "required_date_key"])
    )
    enriched = lines = scratch.keep(lines)
    for spec, id_column in ((PRODUCTS, "supplier_id"), (ORDERS, "customer_id")):
        enriched = lookup(
            enriched,
            extracts.distinct(spec, id_column),
            spec.primary_key,
            profile=lines,
        )
    has_valid_length = length("customer_code").between(
        1, DIM_CUSTOMERS.field("customer_id").width
    )
    return CUSTOMER.identify(enriched).filter(
        isnotnull("supplier_id") & (isnotnull("customer_key") | has_valid_length)
    )


def _build_placeholders(
    dimension: Dimension, early_lines: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    key, natural_key = dimension.key, dimension.member
    # Existing facts may contain orphaned keys, which must not be assigned to placeholders.
    used_keys = (
        warehouse.table(dimension.spec).select(key).union(warehouse.facts.select(key))
    )
    missing = early_lines.filter(isnull(key)).select(natural_key).distinct()
    df = assign_surrogate_keys(
        missing, key, [natural_key], scratch, after=get_max_key(used_keys, key)
    )
    df = df.withColumnRenamed("customer_code", "customer_id")
    df = df.withColumns(
        {name: lit(value) for name, value in _PLACEHOLDER_DEFAULTS.items()}
    )
    return conform_to_schema(
        with_supplier_code(df) if dimension == SUPPLIER else df, dimension.spec
    )


def _union_member_keys(member_dfs) -> DataFrame:
    """Union the surrogate keys from one DataFrame per dimension, given in ``DIMENSIONS`` order."""
    keys_by_table = {
        EXPORT_NAMES[dimension.spec]: df.select(col(dimension.key).alias("member_key"))
        for dimension, df in zip(DIMENSIONS, member_dfs)
    }
    return union_with_label(keys_by_table, "table_name")


def _build_report(dimension: Dimension, store: Store) -> DataFrame:
    warehouse = published_warehouse(store)
    key = col(dimension.key).alias("member_key")
    members = dimension.identify(warehouse.table(dimension.spec)).select(
        key,
        col(dimension.member).cast("string").alias("member_id"),
        col(*dimension.rule.update).alias("member_name"),
    )
    fact_counts = warehouse.facts.groupBy(key).agg(count("*").alias("fact_rows"))
    matches_dimension = col("table_name") == EXPORT_NAMES[dimension.spec]
    return (
        store.read(INFERRED_MEMBERS.name)
        .filter(matches_dimension)
        .join(members, "member_key")
        .join(fact_counts, "member_key", "left")
        .fillna({"fact_rows": 0})
        .select(
            "table_name",
            "member_id",
            "member_key",
            "completed",
            "member_name",
            "fact_rows",
        )
    )
