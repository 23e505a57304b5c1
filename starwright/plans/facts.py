"""Load the order fact table.

The grain is one row per product, customer and order date. Sources are merged in ascending
``source_db`` order: new keys are inserted, and matched rows have only their ``order_id`` updated.
Unless overridden by the warehouse options, totals are gross and the shipped date is null.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from starwright.functions.money import discount_rate
from starwright.operators.constraints import field_violations, first_violation
from starwright.operators.merge import Merge, MergeRule, keep_first_per_key
from starwright.options import DEFAULT_OPTIONS, BuildOptions
from starwright.plans.load import Load, split_by_reason
from starwright.plans.staging import (
    DETAIL_COLUMNS,
    raw_lines,
    resolve_lines,
    with_details,
)
from starwright.schema import TEXT, Field
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store, collect_partitions
from starwright.sources.warehouse import Warehouse, open_warehouse
from starwright.tables import FACT_ORDERS

# This key order clusters the lines of an order, which share most of their column values.
FACT_MERGE = MergeRule(
    keys=("order_date_key", "customer_key", "product_key"),
    update=("order_id",),
    tiebreak="order_id",
    in_ranges=True,
)

FACT_ORDER_LINES = replace(
    FACT_ORDERS.extended(Field("source_db", TEXT, required=True)),
    name="fact_order_lines",
    primary_key=("order_id", "product_key", "customer_key", "order_date_key"),
)


def validate_lines(
    lines: DataFrame, extracts: Extracts, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add a ``fault`` column with the first fact constraint each resolved line violates, if any."""
    lines = lines if options.shipped_dates else lines.drop("shipped_date_key")
    enriched = with_details(lines, extracts, options.discounted_totals)
    violations = field_violations(enriched, FACT_ORDERS.fields)
    if options.discounted_totals:
        invalid_discount = isnotnull("discount") & discount_rate().isNull()
        violations = {"discount: out of range": invalid_discount, **violations}
    return enriched.withColumn("fault", first_violation(violations)).drop(
        *DETAIL_COLUMNS
    )


def prepare_lines(
    extracts: Extracts, dimensions: Warehouse, scratch: Scratch
) -> DataFrame:
    """Resolve and validate all source lines, materializing them so the joins run only once."""
    resolved = resolve_lines(raw_lines(extracts), extracts, dimensions)
    return scratch.keep(validate_lines(resolved, extracts, dimensions.options))


def merge_lines(
    validated: DataFrame,
    scratch: Scratch | None = None,
    target: DataFrame | None = None,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> Merge:
    """Merge validated lines. Violations block only inserts, as updates set just ``order_id``."""
    rule = replace(FACT_MERGE, first=options.first_sources)
    return Merge(validated, rule, target, insert_fault=col("fault"), scratch=scratch)


def load_facts(
    extracts: Extracts,
    dimensions: Warehouse,
    scratch: Scratch,
    existing: Warehouse | None = None,
) -> Load:
    """Merge the lines from all sources into an empty fact table, or the one in ``existing``.

    Lines are quarantined if they fail a lookup, duplicate a merge key within their source, or
    violate a column constraint.
    """
    staged, rejected = split_by_reason(prepare_lines(extracts, dimensions, scratch))
    # A line can match only within its order month, so prune all other partitions.
    months = collect_partitions(staged, FACT_ORDERS) if existing else None
    affected, untouched = existing.split_facts(months) if existing else (None, None)
    merge = merge_lines(staged, scratch, affected, dimensions.options)
    return Load(
        FACT_ORDERS,
        inserted=with_details(
            merge.inserted(), extracts, dimensions.options.discounted_totals
        ),
        quarantine=merge.set_aside().unionByName(rejected.distinct()).drop("fault"),
        stored=merge.updated_target() if existing else None,
        partitions=months,
        untouched=untouched,
    )


def fact_orders_upsert(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Upsert order lines into the existing fact table without refreshing the dimensions.

    All existing rows are retained, including invalid ones, and a match updates only ``order_id``.
    The job is idempotent.
    """
    extracts = open_extracts(spark, location)
    existing = open_warehouse(spark, location)
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        load = load_facts(extracts, existing, scratch, existing)
        return load.publish(store, in_place=existing.lives_in(store))


def fact_order_lines(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Load a fact table at order line grain, with shipped dates and discounted totals.

    Same-day orders remain separate. Lines duplicated across sources are taken from the first one.
    """
    extracts = open_extracts(spark, location)
    resolved = resolve_lines(
        raw_lines(extracts), extracts, open_warehouse(spark, location)
    )
    validated = validate_lines(
        resolved, extracts, BuildOptions(shipped_dates=True, discounted_totals=True)
    )
    validated = validated.withColumn("reason", coalesce("reason", "fault")).drop(
        "fault"
    )
    with Scratch(spark) as scratch:
        accepted, rejected = split_by_reason(scratch.keep(validated))
        deduplicated = keep_first_per_key(
            accepted, FACT_ORDER_LINES.primary_key, "source_db"
        )
        facts = with_details(deduplicated, extracts, discounted=True)
        return Load(FACT_ORDER_LINES, facts, rejected.distinct()).publish(
            Store(spark, output)
        )
