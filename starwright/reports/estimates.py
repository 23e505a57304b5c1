"""Approximate per-category metrics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from starwright.functions.dates import key_month
from starwright.reports.star import dated_facts, with_category
from starwright.schema import MONEY, TableSpec
from starwright.sources.locations import Location
from starwright.sources.store import Store
from starwright.sources.warehouse import Warehouse, open_warehouse

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
_SKETCH_LG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Money values below this limit round-trip through a double with all four decimal places intact.
_EXACT_DOUBLE_LIMIT = 10**11


def monthly_customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a customer HLL sketch and exact ``fact_rows`` per category and ``order_month``."""
    facts = dated_facts(warehouse).filter(isnotnull("customer_key"))
    return (
        with_category(facts, warehouse)
        .groupBy("category_name", key_month("order_date_key").alias("order_month"))
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("customer_key", _SKETCH_LG_K).alias("customers"),
        )
    )


def roll_up_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct customer estimates per month, year and ``all`` time."""
    year = (col("order_month") / 100).cast("int")
    month = col("order_month") % 100
    periods = array(
        format_string("%d-%02d", year, month), year.cast("string"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def approx_active_customers(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category by month, year and all time from stored sketches.

    Distinct counts are not additive, but the monthly sketches in ``customer_sketches`` can be
    merged into any longer period without rescanning the fact table.
    """
    sketches = monthly_customer_sketches(open_warehouse(spark, location))
    spec = TableSpec.like("customer_sketches", sketches)
    return roll_up_customers(Store(spark, output).replace(spec, sketches))


def approx_line_total_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line totals in each category.

    Every estimate is a value present in the data. Spark's quantile summary stores doubles, which
    lose precision for very large totals, so their exact decimals are recovered by joining back to
    the facts on the double value.
    """
    warehouse = open_warehouse(spark, location)
    total = col("total_price")
    # Wrap the category in a struct to make the join key null-safe.
    category = struct("category_name").alias("category")
    estimates = percentile_approx(
        total.cast("double"), list(_QUANTILES.values()), _RANK_ACCURACY
    )
    quantiles = (
        with_category(warehouse.facts.filter(total.isNotNull()), warehouse)
        .groupBy(category)
        .agg(count("*").alias("fact_rows"), estimates.alias("estimates"))
        .select(
            "category",
            "fact_rows",
            posexplode("estimates").alias("position", "estimate"),
        )
    )
    large_totals = warehouse.facts.filter(
        ~total.between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
    )
    exact_totals = (
        with_category(large_totals, warehouse)
        .groupBy(category, total.cast("double").alias("estimate"))
        .agg(F.min(total).alias("original"))
    )
    quantile_value = coalesce("original", col("estimate").try_cast(MONEY))
    return (
        quantiles.join(exact_totals, ["category", "estimate"], "left")
        .groupBy("category.category_name", "fact_rows")
        .agg(
            *(
                F.max(when(col("position") == position, quantile_value)).alias(name)
                for position, name in enumerate(_QUANTILES)
            )
        )
    )
