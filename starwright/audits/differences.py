"""Detect discrepancies between the source databases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
)

from starwright.functions.text import customer_code
from starwright.operators.merge import keep_first_per_key
from starwright.operators.reshape import union_with_label
from starwright.plans.consolidation import match_renumbered_orders
from starwright.plans.dimensions import CUSTOMER, SUPPLIER, Dimension
from starwright.plans.staging import MEASURES
from starwright.sources.extracts import Extracts, extract_name, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.tables import ORDER_DETAILS, ORDERS


def source_conflicts(spark: SparkSession, location: Location) -> DataFrame:
    """List customer and supplier attributes where a later source conflicts with the first.

    A load resolves these silently, taking the name from the later source and all other attributes
    from the earlier one. Values are compared exactly, and null differs from an empty string.
    """
    extracts = open_extracts(spark, location)
    conflicts_by_table = {
        extract_name(dimension.source): _find_conflicts(dimension, extracts)
        for dimension in (CUSTOMER, SUPPLIER)
    }
    return union_with_label(conflicts_by_table, "table_name")


def source_order_diff(
    spark: SparkSession, location: Location, a: str = "a", b: str = "b"
) -> DataFrame:
    """Compare the orders of two databases by order id.

    Each id either exists in only one database, refers to different orders, refers to the same
    order with different lines, or matches in both.
    """
    extracts = open_extracts(spark, location)
    in_a = col("source_db") == a
    in_b = col("source_db") == b
    presence_flags = bool_or(in_a).alias("in_a"), bool_or(in_b).alias("in_b")

    def values_differ(*columns: Column) -> Column:
        # Each database has one version of a row, so the maximum is simply that version's value.
        values_a, values_b = (
            struct(*(F.max(when(in_db, c)) for c in columns)) for in_db in (in_a, in_b)
        )
        return values_a != values_b

    headers_df = (
        extracts.table(ORDERS)
        .filter(in_a | in_b)
        .groupBy("order_id")
        .agg(
            *presence_flags,
            values_differ(col("order_date"), customer_code()).alias("other_order"),
        )
    )
    # The literal distinguishes a line with all-null measures from a missing line.
    line_counts_df = (
        extracts.table(ORDER_DETAILS)
        .filter(in_a | in_b)
        .groupBy("order_id", "product_id")
        .agg(
            *presence_flags,
            values_differ(lit(True), *map(col, MEASURES)).alias("differs"),
        )
        .groupBy("order_id")
        .agg(
            count_if("in_a").alias("lines_a"),
            count_if("in_b").alias("lines_b"),
            count_if("differs").alias("differing_lines"),
        )
    )
    status = (
        when(~col("in_b"), "only_a")
        .when(~col("in_a"), "only_b")
        .when(col("other_order"), "other_order")
        .when(col("differing_lines") > 0, "lines_differ")
        .otherwise("same")
    )
    comparison_df = headers_df.join(line_counts_df, "order_id", "left").fillna(0)
    return comparison_df.select(
        "order_id", status.alias("status"), *line_counts_df.columns[1:]
    )


def renumbered_orders(spark: SparkSession, location: Location) -> DataFrame:
    """Find orders whose id in a later database differs from their id in the first.

    An id-based comparison treats these as two orders, and a line-grain fact table double-counts
    them. See ``match_renumbered_orders`` for the matching criteria.
    """
    with Scratch(spark) as scratch:
        return checkpointed(
            match_renumbered_orders(open_extracts(spark, location), scratch)
        )


def _find_conflicts(dimension: Dimension, extracts: Extracts) -> DataFrame:
    source = dimension.source
    attributes = [name for name in source.columns if name not in source.primary_key]
    members_df = dimension.identify(extracts.table(source)).select(
        col(dimension.member).cast("string").alias("member_id"),
        "source_db",
        col(source.primary_key[-1]).alias("spelling"),
        array(*attributes).alias("values"),
    )
    # Deduplicating to one row per member and database bounds the window partition size.
    member_window = Window.partitionBy("member_id").orderBy("source_db")
    comparison_df = keep_first_per_key(
        members_df, ["member_id", "source_db"], "spelling"
    ).select(
        "member_id",
        lit(attributes).alias("column_name"),
        first("source_db").over(member_window).alias("first_source"),
        col("source_db").alias("other_source"),
        first("values").over(member_window).alias("first_value"),
        col("values").alias("other_value"),
    )
    has_conflict = ~col("first_value").eqNullSafe(col("other_value"))
    exploded_df = comparison_df.filter(has_conflict).select(
        "member_id",
        "first_source",
        "other_source",
        inline(arrays_zip("column_name", "first_value", "other_value")),
    )
    return exploded_df.filter(has_conflict).select(*comparison_df.columns)
