"""Reorder alerts and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from starwright.operators.lookup import lookup
from starwright.operators.pairs import find_frequent_pairs
from starwright.reports.star import dated_facts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.warehouse import open_warehouse


def reorder_alerts(spark: SparkSession, location: Location) -> DataFrame:
    """List active products at or below their reorder level, with sales and latest supplier.

    ``available`` is units in stock plus units on order. The product dimension has no supplier
    column, so the supplier is taken from the facts on the product's latest order date.
    """
    warehouse = open_warehouse(spark, location)
    available = sum(
        coalesce(name, lit(0)) for name in ("units_in_stock", "units_on_order")
    )
    low_stock = warehouse.products.withColumn("available", available).filter(
        ~col("discontinued") & (col("available") <= col("reorder_level"))
    )
    # The minimum of this struct picks the latest order date, then the lowest non-null supplier key.
    sort_key = struct(
        (-col("order_date_key")).alias("age"),
        isnull("supplier_key").alias("unknown"),
        "supplier_key",
    )
    sales = (
        dated_facts(warehouse)
        .groupBy("product_key")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.max("order_date_key").alias("last_order_date_key"),
            F.min(sort_key)["supplier_key"].alias("last_supplier_key"),
        )
    )
    alerts = low_stock.select(
        "product_key", "product_name", "available", "reorder_level"
    )
    return alerts.join(sales, "product_key", "left").fillna({"units_sold": 0})


def products_bought_together(spark: SparkSession, location: Location) -> DataFrame:
    """Find product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrence to that expected if purchases were independent.
    """
    order_lines = (
        open_warehouse(spark, location).facts.select("order_id", "product_key").dropna()
    )
    with Scratch(spark) as scratch:
        basket_items = scratch.keep(order_lines.distinct().toDF("basket", "item"))
        pairs = scratch.keep(find_frequent_pairs(basket_items, scratch))
        return checkpointed(_with_lift(pairs, basket_items))


def _with_lift(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    total_baskets = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()
    enriched = pairs = pairs.toDF("product_key_1", "product_key_2", "baskets_both")
    for side in (1, 2):
        basket_counts = item_counts.toDF(f"product_key_{side}", f"baskets_{side}")
        enriched = lookup(enriched, basket_counts, f"product_key_{side}", profile=pairs)
    pair_count = col("baskets_both").cast("double")
    first_count = col("baskets_1").cast("double")
    lift = pair_count * total_baskets / (first_count * col("baskets_2"))
    return enriched.select(*pairs.columns, "baskets_1", "baskets_2", lift.alias("lift"))
