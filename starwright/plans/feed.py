"""Parse and merge the product feed, which contains updated product rows exported as text."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct

from starwright.functions.dates import date_key, day_of, month_partition
from starwright.functions.text import failed_to_parse, concat_matching_names, parse
from starwright.operators.conform import conform_to_schema
from starwright.operators.merge import MergeRule, collapse_loads, keep_last_per_key
from starwright.plans.load import quarantine_name
from starwright.schema import BIGINT, TEXT, Field, TableSpec
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.tables import DIM_PRODUCTS, DIM_SUPPLIERS, PRODUCT_FEED

PARSED_COLUMNS = (
    "unit_price",
    "units_in_stock",
    "units_on_order",
    "reorder_level",
    "discontinued",
)

CONFORMED_FEED = TableSpec(
    "conformed_feed",
    (
        Field("feed_id", BIGINT),
        Field("product_id", BIGINT),
        DIM_SUPPLIERS.field("supplier_code"),
        Field("product_name", TEXT),
        Field("quantity_per_unit", TEXT),
        *(Field(name, DIM_PRODUCTS.field(name).type) for name in PARSED_COLUMNS),
        Field("category_name", TEXT),
        Field("bad_columns", TEXT),
    ),
)

_DAILY_MERGE_RULE = MergeRule(
    ("product_id",), ("product_name",), sequence=("load_day", "source_db")
)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse feed values into the product dimension's types, listing failures in ``bad_columns``."""
    parsed = {
        name: parse(name, DIM_PRODUCTS.field(name).type)
        for name in sorted(PARSED_COLUMNS)
    }
    bad_columns = concat_matching_names(
        {name: failed_to_parse(name, parsed[name]) for name in parsed}
    )
    return feed.withColumns({**parsed, "bad_columns": bad_columns})


def feed_quarantine_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine spec for a table loaded from the feed: raw columns plus ``reason``."""
    return replace(
        PRODUCT_FEED.extended(Field("reason", TEXT)),
        name=quarantine_name(table),
        partition=lambda: month_partition(date_key("landed_at")),
    )


def conform_schema(spark: SparkSession, location: Location) -> DataFrame:
    """Convert the product feed to the warehouse types and report parse failures.

    Unparseable values become null and their columns are listed in ``bad_columns``. Blank strings
    also become null but do not count as failures.
    """
    feed = parse_feed(open_extracts(spark, location).table(PRODUCT_FEED)).distinct()
    return conform_to_schema(
        feed.withColumnRenamed("supplier_id", "supplier_code"), CONFORMED_FEED
    )


def multi_load_merge(spark: SparkSession, location: Location) -> DataFrame:
    """Backfill daily product loads in one batch, as if they were merged sequentially.

    A load is the data landed by one source on one day, deduplicated to each product's latest
    version. The name comes from a product's last load and the other columns from its first.
    """
    attributes = ("product_name", "supplier_id", "category_id", "quantity_per_unit")
    versions = (
        open_extracts(spark, location)
        .table(PRODUCT_FEED)
        .filter(isnotnull("product_id"))
        .withColumn("load_day", day_of("landed_at"))
        .select(*_DAILY_MERGE_RULE.keys_in_load, *attributes, "changed_at", "feed_id")
    )
    loads = keep_last_per_key(
        versions, _DAILY_MERGE_RULE.keys_in_load, struct("changed_at", "feed_id")
    )
    merged = collapse_loads(
        loads.drop("changed_at", "feed_id"),
        _DAILY_MERGE_RULE,
        F.min("load_day").alias("first_load_day"),
        F.max("load_day").alias("last_load_day"),
        count("*").alias("loads"),
    )
    return merged.drop(*_DAILY_MERGE_RULE.sequence)
