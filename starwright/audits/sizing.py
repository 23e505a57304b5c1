"""Single-pass estimates for sizing a load before it runs. Sketches keep memory usage constant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from starwright.functions.text import customer_code
from starwright.operators.reshape import union_with_label
from starwright.sources.extracts import extract_name, open_extracts
from starwright.sources.locations import Location
from starwright.tables import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, SUPPLIERS

# A theta sketch of 2**14 entries is exact up to that many keys and within about 1% beyond.
_SKETCH_BITS = 14
# With this many counters, the frequent-items sketch error is below 0.05% of the row count.
_MAX_TRACKED_ITEMS = 10_000
# Sketches are first merged in this many groups, so that no task receives one from every partition.
_MERGE_GROUPS = 1024


def estimate_key_overlap(df: DataFrame, key: Column, a: str, b: str) -> DataFrame:
    """Estimate distinct key counts for databases ``a`` and ``b``, their union and intersection."""
    keys_df = df.select("source_db", xxhash64(key).alias("key"), _merge_group())
    partials_df = keys_df.groupBy("group").agg(
        *(
            theta_sketch_agg(
                when(col("source_db") == database, col("key")), _SKETCH_BITS
            )
            for database in (a, b)
        )
    )
    union_exprs = (theta_union_agg(side, _SKETCH_BITS) for side in "ab")
    sketches_df = partials_df.toDF("group", "a", "b").agg(*union_exprs)
    return sketches_df.toDF("a", "b").select(
        theta_sketch_estimate("a").alias("keys_a"),
        theta_sketch_estimate("b").alias("keys_b"),
        theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS)).alias("keys_either"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("keys_both"),
    )


def estimate_frequent_values(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Return each ``key_value`` estimated to make up at least ``share`` of the non-null values."""
    max_items = int(1 / share) + 1
    num_counters = max(max_items, _MAX_TRACKED_ITEMS)
    partials_df = df.filter(value.isNotNull()).select(
        value.alias("value"), _merge_group()
    )
    partials_df = partials_df.groupBy("group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    # Spark cannot combine zero sketches, so group by a constant to return no rows on empty input.
    summary_df = partials_df.groupBy(lit("all")).agg(
        F.sum("rows").alias("total"), top_k.alias("top")
    )
    return (
        summary_df.select("total", inline("top"))
        .filter(col("count") >= col("total") * share)
        .select(
            col("item").cast("string").alias("key_value"),
            col("count").alias("estimated_rows"),
        )
    )


def approx_source_overlap(
    spark: SparkSession, location: Location, a: str = "a", b: str = "b"
) -> DataFrame:
    """Estimate two databases' key counts and overlap, so overlap is not mistaken for data loss."""
    extracts = open_extracts(spark, location)
    keys_by_table = {
        PRODUCTS: col("product_id"),
        CUSTOMERS: customer_code(),
        SUPPLIERS: col("supplier_id"),
        ORDER_DETAILS: struct("order_id", "product_id"),
    }
    overlaps_by_table = {
        extract_name(spec): estimate_key_overlap(extracts.table(spec), key, a, b)
        for spec, key in keys_by_table.items()
    }
    return union_with_label(overlaps_by_table, "table_name")


def approx_hot_keys(
    spark: SparkSession, location: Location, share: float = 0.0075
) -> DataFrame:
    """Find hot product and customer keys in the extracts that would skew a plain join.

    The default share is guaranteed to find every key with at least 1% of rows and none below 0.5%.
    """
    extracts = open_extracts(spark, location)
    hot_keys_by_column = {
        "product_id": estimate_frequent_values(
            extracts.table(ORDER_DETAILS), col("product_id"), share
        ),
        "customer_id": estimate_frequent_values(
            extracts.table(ORDERS), customer_code(), share
        ),
    }
    return union_with_label(hot_keys_by_column, "column_name")


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("group")
