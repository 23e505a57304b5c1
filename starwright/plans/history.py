"""Maintain the SCD Type 2 product history, which the product dimension does not track.

A late-arriving change can split a version or make a later change redundant, so accepted changes
are also stored in a change log, from which each load rebuilds the history of affected products.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct

from starwright.operators.constraints import first_violation
from starwright.operators.incremental import append_new_rows
from starwright.operators.keys import assign_surrogate_keys, rank_within_groups
from starwright.operators.lookup import lookup
from starwright.operators.merge import keep_last_per_key
from starwright.plans.feed import parse_feed, feed_quarantine_spec
from starwright.plans.load import split_by_reason
from starwright.schema import BOOLEAN, INT, TIMESTAMP, Field, TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.tables import DIM_PRODUCTS, PRODUCT_FEED

_TRACKED_FIELDS = (
    *map(
        PRODUCT_FEED.field,
        ("product_name", "supplier_id", "category_id", "quantity_per_unit"),
    ),
    *map(DIM_PRODUCTS.field, ("unit_price", "discontinued")),
)
PRODUCT_CHANGES = TableSpec(
    "product_changes",
    (
        *map(PRODUCT_FEED.field, ("feed_id", "product_id", "changed_at")),
        *_TRACKED_FIELDS,
    ),
    primary_key=("feed_id",),
)
PRODUCT_HISTORY = TableSpec(
    "dim_products_history",
    (
        PRODUCT_FEED.field("product_id"),
        Field("version", INT),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
        Field("is_current", BOOLEAN),
        *_TRACKED_FIELDS,
    ),
    primary_key=("product_id", "version"),
)
_BUCKETS_METADATA_KEY = "history buckets"


def apply_changes(store: Store, feed: DataFrame, num_buckets: int = 16) -> None:
    """Apply one feed load to the stored history, ignoring rows that were already processed.

    The first load hash-partitions the tables by product into ``num_buckets`` buckets. Later loads
    rewrite only the buckets with new changes.
    """
    num_buckets = store.notes.get(_BUCKETS_METADATA_KEY, num_buckets)
    log_spec, history_spec = (
        replace(spec, partition=lambda: pmod(F.hash("product_id"), num_buckets))
        for spec in (PRODUCT_CHANGES, PRODUCT_HISTORY)
    )
    required_columns = ("product_id", "product_name", "discontinued")
    violations = {f"{name}: null": isnull(name) for name in required_columns}
    violations["unit_price: unreadable"] = col("bad_columns").contains("unit_price")
    parsed = parse_feed(feed.withColumn("message", struct(*feed.columns)))
    with Scratch(store.spark) as scratch:
        validated = scratch.keep(
            parsed.withColumn("reason", first_violation(violations))
        )
        accepted, rejected = split_by_reason(validated)
        rejected = rejected.select("message.*", "reason")
        log_write, quarantine_write = run_concurrently(
            store.spark,
            lambda: append_new_rows(store, log_spec, accepted),
            lambda: append_new_rows(
                store, feed_quarantine_spec(history_spec), rejected
            ),
        )
        changes, untouched = log_write.rows, None
        if log_spec.name in store.tables:
            affected_ids = scratch.keep(log_write.rows.select("product_id").distinct())
            prior_changes = lookup(
                store.read(log_spec.name, log_write.partitions),
                affected_ids,
                "product_id",
                "semi",
            )
            changes = changes.unionByName(prior_changes)
            existing = store.read(history_spec.name, log_write.partitions)
            untouched = lookup(existing, affected_ids, "product_id", "anti")
        versions = _build_versions(changes, scratch)
        versions = versions if untouched is None else versions.unionByName(untouched)
        history_write = store.write(
            history_spec, versions, replacing=log_write.partitions
        )
    store.publish(
        [log_write, quarantine_write, history_write],
        {_BUCKETS_METADATA_KEY: num_buckets},
    )
    for append_write in (log_write, quarantine_write):
        store.compact(append_write.spec)


def dim_products_history(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    cutoff: date = date(2026, 3, 1),
) -> DataFrame:
    """Build the SCD Type 2 product history, applying late-arriving changes in event-time order.

    Rows landed before ``cutoff`` are published first, then the rest. A change starts a new version
    if its name, supplier, category, pack size, price or discontinued flag differs from the previous.
    """
    feed = open_extracts(spark, location).table(PRODUCT_FEED)
    store = Store(spark, output)
    before_cutoff = col("landed_at") < lit(cutoff).cast(TIMESTAMP)
    for load_filter in (before_cutoff, ~before_cutoff):
        apply_changes(store, feed.filter(load_filter))
    return store.read(PRODUCT_HISTORY.name)


def _build_versions(changes: DataFrame, scratch: Scratch) -> DataFrame:
    """Build versions by self-joining adjacent changes on their sequence numbers.

    A window function would process all of a product's rows in a single task.
    """
    tracked_values = struct(*(field.name for field in _TRACKED_FIELDS)).alias("values")
    events = keep_last_per_key(changes, ["product_id", "changed_at"], "feed_id")
    events = events.select(
        "product_id", col("changed_at").alias("valid_from"), tracked_values
    )
    events = assign_surrogate_keys(
        events, "place", ["product_id", "valid_from"], scratch
    )
    previous_events = events.withColumn("place", col("place") + 1)
    version_starts = events.join(
        previous_events, ["place", "product_id", "values"], "anti"
    )

    versions = rank_within_groups(
        version_starts, "version", ["product_id"], ["valid_from"], scratch
    )
    version_ends = versions.select("product_id", col("version") - 1, "valid_from")
    version_ends = version_ends.toDF("product_id", "version", "valid_to")
    periods = versions.join(version_ends, ["product_id", "version"], "left")
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(*version_ends.columns, "valid_from", is_current, "values.*")
