"""Detect stale warehouse rows, which arise because a merge updates one column and never deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from starwright.functions.dates import calendar_key, date_key, month_partition
from starwright.functions.text import concat_matching_names
from starwright.operators.lookup import lookup
from starwright.operators.merge import keep_first_per_key
from starwright.plans.facts import FACT_MERGE, load_facts
from starwright.plans.staging import DETAIL_COLUMNS, MEASURES, filter_orders
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.store import collect_partitions
from starwright.sources.warehouse import open_warehouse
from starwright.tables import CATEGORIES, FACT_ORDERS, ORDERS, PRODUCTS

_BASE_PRODUCT_ATTRIBUTES = (
    "discontinued",
    "quantity_per_unit",
    "reorder_level",
    "unit_price",
)
_PRODUCT_ATTRIBUTES = ("category_name", *_BASE_PRODUCT_ATTRIBUTES)
_FACT_ATTRIBUTES = ("supplier_key", "required_date_key", *MEASURES, *DETAIL_COLUMNS)


def dimension_drift(spark: SparkSession, location: Location) -> DataFrame:
    """Find stored products that are missing from all sources or differ from their first source.

    The former are ``retired``. The latter are ``stale``, with the changes in ``stale_columns``.
    """
    extracts = open_extracts(spark, location)
    raw_df = extracts.table(PRODUCTS).select(
        *PRODUCTS.primary_key, "category_id", *_BASE_PRODUCT_ATTRIBUTES
    )
    current_df = lookup(
        keep_first_per_key(raw_df, ["product_id"], "source_db"),
        extracts.distinct(CATEGORIES, "category_name"),
        CATEGORIES.primary_key,
        profile=raw_df,
    ).select("product_id", struct(*_PRODUCT_ATTRIBUTES).alias("current"))

    is_retired = isnull("current")
    stale_columns = when(is_retired, "").otherwise(_stale_columns(_PRODUCT_ATTRIBUTES))
    return (
        lookup(open_warehouse(spark, location).products, current_df, "product_id")
        .withColumn("stale_columns", stale_columns)
        .filter(is_retired | (col("stale_columns") != ""))
        .withColumn("status", when(is_retired, "retired").otherwise("stale"))
        .select("product_key", "product_id", "status", "stale_columns")
    )


def fact_drift(spark: SparkSession, location: Location) -> DataFrame:
    """Find facts that reloading their day would update or delete, with stored and source totals.

    Only days with an order in the extracts are checked. A fact is ``stale`` if a reload would
    produce different values, and ``gone`` if a reload would not produce it at all.
    """
    extracts = open_extracts(spark, location)
    warehouse = open_warehouse(spark, location)
    order_date_key = calendar_key("order_date", *warehouse.options.calendar_days).alias(
        "order_date_key"
    )
    dates_df = checkpointed(
        extracts.table(ORDERS).select(order_date_key).dropna().distinct()
    )
    candidate_facts_df, _ = warehouse.split_facts(
        collect_partitions(dates_df, FACT_ORDERS)
    )
    stored_months = collect_partitions(candidate_facts_df, FACT_ORDERS)
    in_stored_months = month_partition(date_key("order_date")).isin(*stored_months)
    with Scratch(spark) as scratch:
        reloaded_df = load_facts(
            filter_orders(extracts, in_stored_months, scratch), warehouse, scratch
        ).inserted
        attributes_struct = struct(*_FACT_ATTRIBUTES).alias("current")
        current_df = checkpointed(
            reloaded_df.select(*FACT_MERGE.keys, attributes_struct)
        )
    in_scope_df = lookup(candidate_facts_df, dates_df, "order_date_key", "semi")
    is_missing = isnull("current")
    comparison_df = lookup(
        in_scope_df, current_df, FACT_MERGE.keys, profile=candidate_facts_df
    ).select(
        "product_key",
        "customer_key",
        "order_date_key",
        "order_id",
        when(is_missing, "gone").otherwise("stale").alias("status"),
        when(is_missing, "")
        .otherwise(_stale_columns(_FACT_ATTRIBUTES))
        .alias("stale_columns"),
        col("total_price").alias("stored_total"),
        col("current.total_price").alias("source_total"),
    )
    return comparison_df.filter(
        (col("status") == "gone") | (col("stale_columns") != "")
    )


def _stale_columns(columns: Sequence[str]) -> Column:
    """Concatenate the names of the ``columns`` that differ from the ``current`` struct."""
    current = col("current")
    return concat_matching_names(
        {name: ~col(name).eqNullSafe(current[name]) for name in columns}
    )
