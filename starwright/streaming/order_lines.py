"""Streaming jobs that validate order lines and merge them into a fact table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from starwright.functions.dates import day_of
from starwright.functions.money import gross_total
from starwright.operators.constraints import domain_violations, first_violation
from starwright.operators.incremental import append_new_rows, upsert
from starwright.operators.lookup import prefilter_by_keys
from starwright.operators.merge import keep_first_per_key
from starwright.operators.shuffles import estimate_tasks_unless_skewed, in_ranges
from starwright.operators.skew import estimated_bytes
from starwright.options import BuildOptions
from starwright.plans.dimensions import DIMENSIONS
from starwright.plans.facts import FACT_MERGE, validate_lines
from starwright.plans.lines import LINE_ARCHIVE
from starwright.plans.load import quarantine_name
from starwright.plans.staging import LINE_KEY, LOOKUPS, resolve_lines, with_details
from starwright.schema import BIGINT, TEXT, Field
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import StagedWrite, Store, collect_partitions
from starwright.sources.warehouse import Warehouse, open_warehouse
from starwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    repartition_table,
    read_stream,
    run_stream,
    open_stream_store,
)
from starwright.tables import FACT_ORDERS, ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS

# Track each fact's source line so that a late-arriving line can still take precedence.
STREAMED_FACTS = replace(
    FACT_ORDERS.extended(
        Field("first_source", TEXT),
        Field("first_order_id", BIGINT),
        Field("last_source", TEXT),
    ),
    primary_key=FACT_MERGE.keys,
)
_DAILY_FACTS = replace(STREAMED_FACTS, partition=lambda: col("order_date_key"))
_BY_DAY = "facts by day"
_LOOKUP_FILES = "lookup files"
# Smaller tables stay partitioned by month, since daily partitions would produce tiny files.
_BY_DAY_FROM_BYTES = 64 << 20

REFUSED_LINES = replace(
    LINE_ARCHIVE.extended(Field("reason", TEXT)), name=quarantine_name(FACT_ORDERS)
)

CLEAN_LINES = replace(LINE_ARCHIVE, name="clean_lines")
INVALID_LINES = replace(
    LINE_ARCHIVE.extended(Field("outcome", TEXT)), name=quarantine_name(CLEAN_LINES)
)


def stream_fact_orders(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streaming order lines into a fact table, independent of arrival order.

    For each product, customer and day, the fact comes from the valid line with the first source's
    lowest order ID, and ``order_id`` is the last source's lowest. Lines that arrive before their
    order or dimension member are quarantined and retried when the lookup tables change.
    Source precedence, shipped dates and totals follow the warehouse's build options.
    """
    store = open_stream_store(spark, output, "fact_orders")
    lines = read_stream(spark, location, ORDER_DETAILS, pace)
    if not run_stream(lines, store, partial(_merge_lines, store, location), pace):
        _retry_early_lines(
            store, open_extracts(spark, location), open_warehouse(spark, location)
        )
    return store.read(STREAMED_FACTS.name).select(*FACT_ORDERS.columns)


def stream_line_validation(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Route each incoming line once to the clean or quarantine table, and count the outcomes.

    The fact table's constraints apply: price, quantity and discount are required, and quantity and
    total must fit their types. Counts are grouped by source and entry date.
    """
    store = open_stream_store(spark, output, "line_validation")
    lines = read_stream(spark, location, ORDER_DETAILS, pace)
    run_stream(
        _with_validation_outcome(lines), store, partial(_route_lines, store), pace
    )
    return (
        store.read(CLEAN_LINES.name)
        .withColumn("outcome", lit("accepted"))
        .unionByName(store.read(INVALID_LINES.name))
        .groupBy("source_db", day_of("entered_at").alias("entry_day"), "outcome")
        .agg(count("*").alias("line_count"))
    )


def _merge_lines(
    store: Store, location: Location, batch: DataFrame, scratch: Scratch
) -> list[StagedWrite]:
    # Reopen for each micro-batch so a long-running query sees new orders and dimension members.
    extracts = open_extracts(store.spark, location)
    warehouse = open_warehouse(store.spark, location)
    _retry_early_lines(store, extracts, warehouse)
    lines = scratch.keep(_resolve_and_validate_lines(batch, extracts, warehouse))
    if _BY_DAY not in store.notes:
        total_bytes = sum(map(estimated_bytes, [lines, *map(store.read, store.tables)]))
        if total_bytes > _BY_DAY_FROM_BYTES:
            repartition_table(store, _DAILY_FACTS, {_BY_DAY: True})
    return run_concurrently(
        store.spark,
        lambda: _upsert_facts(store, lines, extracts, warehouse.options),
        lambda: append_new_rows(
            store, REFUSED_LINES, lines.filter(isnotnull("reason"))
        ),
    )


def _retry_early_lines(store: Store, extracts: Extracts, warehouse: Warehouse) -> None:
    """Retry lines quarantined for a failed lookup, if the lookup tables' files have changed."""
    source_readers = (
        partial(extracts.table, spec) for spec in (ORDERS, PRODUCTS, SHIPPERS)
    )
    dimension_readers = (
        partial(warehouse.table, dimension.spec) for dimension in DIMENSIONS
    )
    lookup_tables = run_concurrently(store.spark, *source_readers, *dimension_readers)
    fingerprints = [
        (sorted(table.inputFiles()), estimated_bytes(table)) for table in lookup_tables
    ]
    metadata = {_LOOKUP_FILES: sha256(repr(fingerprints).encode()).hexdigest()}
    if REFUSED_LINES.name not in store.tables:
        store.publish([], metadata)
    if metadata.items() <= store.notes.items():
        return

    unmatched = store.read(REFUSED_LINES.name).filter(col("reason").isin(*LOOKUPS))
    retried = _resolve_and_validate_lines(
        unmatched.withColumnRenamed("reason", "before"), extracts, warehouse
    )
    with Scratch(store.spark) as scratch:
        changed = scratch.keep(retried.filter(~col("reason").eqNullSafe(col("before"))))
        months = collect_partitions(changed, REFUSED_LINES)
        unchanged = store.read(REFUSED_LINES.name, months).join(
            changed, list(LINE_KEY), "anti"
        )
        rejected = (
            changed.filter(isnotnull("reason"))
            .select(unchanged.columns)
            .union(unchanged)
        )
        quarantine_write = store.write(REFUSED_LINES, rejected, replacing=months)
        fact_write = _upsert_facts(store, changed, extracts, warehouse.options)
        store.publish([fact_write, quarantine_write], metadata)


def _resolve_and_validate_lines(
    lines: DataFrame, extracts: Extracts, warehouse: Warehouse
) -> DataFrame:
    """Resolve dimension keys and set ``reason`` to each line's first failed lookup or constraint."""
    for spec in (ORDERS, PRODUCTS):
        prefiltered = prefilter_by_keys(
            extracts.table(spec), lines.select(*spec.primary_key)
        )
        extracts = extracts.replacing(spec, prefiltered)
    validated = validate_lines(
        resolve_lines(lines, extracts, warehouse), extracts, warehouse.options
    )
    return validated.withColumn("reason", coalesce("reason", "fault"))


def _upsert_facts(
    store: Store, lines: DataFrame, extracts: Extracts, options: BuildOptions
) -> StagedWrite:
    source = col("source_db")
    valid_lines = lines.filter(isnull("reason"))
    facts = with_details(valid_lines, extracts, options.discounted_totals).withColumns(
        {
            "first_source": source,
            "first_order_id": col("order_id"),
            "last_source": source,
        }
    )
    spec = _DAILY_FACTS if _BY_DAY in store.notes else STREAMED_FACTS
    return upsert(store, spec, facts, partial(_combine_facts, options=options))


def _combine_facts(facts: DataFrame, options: BuildOptions) -> DataFrame:
    """Merge existing and incoming rows into one per merge key, independent of merge order."""
    first_load_order, last_load_order = (
        replace(
            FACT_MERGE, sequence=(source_column,), first=options.first_sources
        ).load_order()
        for source_column in ("first_source", "last_source")
    )
    # Bitwise NOT reverses the sort order of the IDs and, unlike negation, cannot overflow.
    precedence = struct(last_load_order, bitwise_not("order_id"))
    latest = max_by(struct("last_source", "order_id"), precedence).alias("latest")
    sort_key = struct(first_load_order, "first_order_id")
    # Few rows share a key, so range-partitioning raw rows shuffles far less than partial aggregates.
    facts = in_ranges(
        facts, FACT_MERGE.keys, estimate_tasks_unless_skewed(facts, FACT_MERGE.keys)
    )
    deduped = keep_first_per_key(facts, FACT_MERGE.keys, sort_key, latest)
    return deduped.withColumns(
        {name: col("latest")[name] for name in ("last_source", "order_id")}
    )


def _with_validation_outcome(lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first fact table constraint each line violates, if any."""
    priced = lines.withColumn("total_price", gross_total())
    out_of_range = domain_violations(
        priced, map(FACT_ORDERS.field, ("quantity", "total_price"))
    )
    violations = {
        "null_price": isnull("unit_price"),
        "null_quantity": isnull("quantity"),
        "null_discount": isnull("discount"),
        "quantity_range": out_of_range["quantity"],
        "total_overflow": out_of_range["total_price"],
    }
    return priced.withColumn("outcome", first_violation(violations)).drop("total_price")


def _route_lines(
    store: Store, batch: DataFrame, _scratch: Scratch
) -> list[StagedWrite]:
    is_valid = isnull("outcome")
    return run_concurrently(
        store.spark,
        lambda: append_new_rows(store, CLEAN_LINES, batch.filter(is_valid)),
        lambda: append_new_rows(store, INVALID_LINES, batch.filter(~is_valid)),
    )
