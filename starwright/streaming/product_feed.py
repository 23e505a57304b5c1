"""Streaming job that merges the product change feed into a copy of the product dimension.

Changes can arrive late or be duplicated, so each dimension row tracks the versions (``changed_at``,
then ``feed_id``) that its name and its other columns came from.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starwright.operators.conform import select_declared_columns
from starwright.operators.constraints import field_violations, first_violation
from starwright.operators.incremental import append_new_rows
from starwright.operators.keys import assign_surrogate_keys
from starwright.operators.lookup import lookup
from starwright.operators.merge import MergeRule, collapse_loads
from starwright.plans.dimensions import PRODUCT
from starwright.plans.feed import parse_feed, feed_quarantine_spec
from starwright.plans.load import split_by_reason
from starwright.schema import BIGINT, TIMESTAMP, Field, TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store, collect_partitions
from starwright.sources.warehouse import open_warehouse
from starwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    repartition_table,
    read_stream,
    run_stream,
    open_stream_store,
)
from starwright.tables import DIM_PRODUCTS, PRODUCT_FEED, PRODUCTS

REFUSED_CHANGES = feed_quarantine_spec(DIM_PRODUCTS)

_VERSION = StructType().add("changed_at", TIMESTAMP).add("feed_id", BIGINT)
_TRACKED_PRODUCTS = DIM_PRODUCTS.extended(
    Field("old_key", BIGINT),
    Field("first_version", _VERSION),
    Field("last_version", _VERSION),
)
_FROM_LAST = ("product_name", "last_version")
_WIDE = ("description", "picture")
_FROM_FIRST = tuple(
    name
    for name in _TRACKED_PRODUCTS.columns
    if name not in ("product_key", "old_key", "product_id", *_FROM_LAST, *_WIDE)
)
_BY_VERSION = MergeRule(("product_id",), _FROM_LAST, sequence=("changed_at", "feed_id"))

_BUCKETS = "product buckets"
_PRODUCTS_PER_BUCKET = 100_000
# Row count and maximum key, published with the dimension to avoid a full scan per micro-batch.
_TOTALS = TableSpec(
    "product_totals", (Field("products", BIGINT), Field("last_key", BIGINT))
)


def stream_dim_products(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streaming product changes into a copy of the existing dimension.

    A product's name comes from its latest valid change; a new product's other columns come from its
    earliest. Surrogate keys never change once assigned, and ``old_key`` is null for new products.
    """
    store = open_stream_store(spark, output, "dim_products")
    if _BUCKETS not in store.notes:
        _copy_dimension(open_warehouse(spark, location).products, store)
    feed = read_stream(spark, location, PRODUCT_FEED, pace)
    run_stream(feed, store, partial(_apply_feed, store, location), pace)
    output_columns = [name for name in DIM_PRODUCTS.columns[1:] if name not in _WIDE]
    return store.read(DIM_PRODUCTS.name).select(
        "product_key", "old_key", *output_columns
    )


def _bucketed_spec(num_buckets: int) -> TableSpec:
    """Return the spec hash-bucketed by product ID, so a batch rewrites only affected buckets."""
    return replace(
        _TRACKED_PRODUCTS, partition=lambda: pmod(F.hash("product_id"), num_buckets)
    )


def _get_bucket_count(num_products: int) -> int:
    return max(math.ceil(num_products / _PRODUCTS_PER_BUCKET), 1)


def _compute_totals(products: DataFrame) -> DataFrame:
    return products.agg(
        count("*").alias("products"), F.max("product_key").alias("last_key")
    )


def _copy_dimension(products: DataFrame, store: Store) -> None:
    totals_write = store.write(_TOTALS, _compute_totals(products))
    num_buckets = _get_bucket_count(totals_write.rows.first().products)
    dim_write = store.write(
        _bucketed_spec(num_buckets), products.withColumn("old_key", col("product_key"))
    )
    store.publish([dim_write, totals_write], {_BUCKETS: num_buckets})


def _apply_feed(
    store: Store, location: Location, batch: DataFrame, scratch: Scratch
) -> list[StagedWrite]:
    required_buckets = _get_bucket_count(store.read(_TOTALS.name).first().products)
    if required_buckets > 2 * store.notes[_BUCKETS]:
        repartition_table(
            store, _bucketed_spec(required_buckets), {_BUCKETS: required_buckets}
        )
    extracts = open_extracts(store.spark, location)
    parsed = parse_feed(batch.withColumn("message", struct(*batch.columns)))
    staged = PRODUCT.stage(extracts.replacing(PRODUCTS, parsed))
    parse_error = when(
        col("bad_columns") != "", concat("bad_columns", lit(": unreadable"))
    )
    violation = first_violation(field_violations(staged, DIM_PRODUCTS.fields))
    reason = coalesce(parse_error, "reason", violation)
    accepted, rejected = split_by_reason(
        scratch.keep(staged.withColumn("reason", reason))
    )
    product_writes, quarantine_write = run_concurrently(
        store.spark,
        lambda: _upsert_products(store, extracts, accepted.drop("message"), scratch),
        lambda: append_new_rows(
            store, REFUSED_CHANGES, rejected.select("message.*", "reason")
        ),
    )
    return [*product_writes, quarantine_write]


def _upsert_products(
    store: Store, extracts: Extracts, valid_changes: DataFrame, scratch: Scratch
) -> list[StagedWrite]:
    spec = _bucketed_spec(store.notes[_BUCKETS])
    totals = store.read(_TOTALS.name)
    version = struct(*_BY_VERSION.sequence)
    versioned = valid_changes.withColumns(
        {"first_version": version, "last_version": version}
    )
    changes = scratch.keep(collapse_loads(versioned, _BY_VERSION))
    changes = scratch.keep(
        _filter_effective_changes(
            changes, store.read(spec.name, collect_partitions(changes, spec))
        )
    )
    inserts = changes.filter("is_new")
    updates = changes.filter("NOT is_new")

    max_key = totals.first().last_key or 0
    new_products = assign_surrogate_keys(
        inserts, "product_key", ["product_id"], scratch, after=max_key
    )
    affected_buckets = collect_partitions(updates, spec)
    merged = _apply_changes(
        store.read(spec.name, affected_buckets), updates, extracts
    ).unionByName(
        select_declared_columns(PRODUCT.complete(new_products, extracts), spec)
    )
    totals = totals.union(_compute_totals(new_products)).agg(
        F.sum("products"), F.max("last_key")
    )
    return [
        store.write(spec, merged, affected_buckets),
        store.write(_TOTALS, totals.toDF(*_TOTALS.columns)),
    ]


def _filter_effective_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep changes for new products and those ``newer`` or ``older`` than all stored versions."""
    version_bounds = stored.groupBy("product_id").agg(
        struct(
            F.min("first_version").alias("first"), F.max("last_version").alias("last")
        )
    )
    flags = {
        "is_new": isnull("seen"),
        "newer": coalesce(col("last_version") > col("seen.last"), lit(True)),
        # Rows copied from the existing dimension have no first version, so no change is older.
        "older": col("first_version") < col("seen.first"),
    }
    joined = changes.join(
        version_bounds.toDF("product_id", "seen"), "product_id", "left"
    )
    return joined.withColumns(flags).filter("newer OR older").drop("seen")


def _apply_changes(
    stored: DataFrame, changes: DataFrame, extracts: Extracts
) -> DataFrame:
    change = col("change")
    change_structs = changes.select("product_id", struct("*").alias("change"))
    joined = (
        lookup(stored, change_structs, "product_id")
        .withColumn("old", struct(*_WIDE))
        .drop(*_WIDE)
    )
    # Join pictures last to avoid copying them onto the change rows.
    joined = joined.select("*", "change.source_db", "change.category_id")
    joined = PRODUCT.complete(joined, extracts)
    update_exprs = {
        name: when(change[flag], change[name]).otherwise(col(name))
        for names, flag in ((_FROM_LAST, "newer"), (_FROM_FIRST, "older"))
        for name in names
    }
    for name in _WIDE:
        update_exprs[name] = when(change["older"], col(name)).otherwise(
            col("old")[name]
        )
    return joined.withColumns(update_exprs).select(stored.columns)
