"""Dry runs of the dimension loads that preview staging, merge actions and key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from starwright.operators.keys import assign_surrogate_keys, get_max_key
from starwright.operators.lookup import lookup
from starwright.plans.dimensions import CUSTOMER, with_hex_picture
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.warehouse import open_warehouse
from starwright.tables import CATEGORIES, CUSTOMERS, DIM_PRODUCTS, PRODUCTS


def product_category_join(spark: SparkSession, location: Location) -> DataFrame:
    """Join each source's products to the categories from the same source.

    Products with no matching category are excluded, as they are from the dimension.
    """
    extracts = open_extracts(spark, location)
    products = lookup(
        extracts.distinct(PRODUCTS),
        with_hex_picture(extracts.distinct(CATEGORIES)),
        CATEGORIES.primary_key,
        "inner",
        profile=extracts.table(PRODUCTS),
    )
    return products.select("source_db", *DIM_PRODUCTS.columns[1:])


def merge_match_split(spark: SparkSession, location: Location) -> DataFrame:
    """Classify each incoming customer by merge action: insert, update or unchanged.

    Each row is compared only with the existing dimension. ``matches`` counts the stored rows with
    the same customer code. A row is ``unchanged`` only if all of them already have its name.
    """
    extracts = open_extracts(spark, location)
    # Wrap the name in a struct so that min and max do not skip nulls.
    name = struct("company_name")
    existing = (
        CUSTOMER.identify(open_warehouse(spark, location).customers)
        .groupBy("customer_code")
        .agg(
            count("*").alias("matches"),
            F.min("customer_key").alias("customer_key"),
            F.min(name).alias("lowest_name"),
            F.max(name).alias("highest_name"),
        )
    )
    action = (
        when(isnull("matches"), "insert")
        .when((name == col("lowest_name")) & (name == col("highest_name")), "unchanged")
        .otherwise("update")
    )
    incoming = CUSTOMER.identify(extracts.distinct(CUSTOMERS, "company_name"))
    raw = CUSTOMER.identify(extracts.table(CUSTOMERS))
    return lookup(incoming, existing, "customer_code", profile=raw).select(
        "source_db",
        "customer_id",
        coalesce("matches", lit(0)).alias("matches"),
        "customer_key",
        action.alias("action"),
    )


def surrogate_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Map each customer code to its existing surrogate key, or the next available one if it is new.

    New codes get consecutive keys, ordered by the first source that contains them and then by code.
    """
    warehouse = open_warehouse(spark, location)
    existing_keys = CUSTOMER.keys_in(warehouse)
    new_codes = (
        CUSTOMER.identify(open_extracts(spark, location).table(CUSTOMERS))
        .groupBy("customer_code")
        .agg(F.min("source_db").alias("source_db"))
        .join(existing_keys, "customer_code", "anti")
    )
    new_keys = assign_surrogate_keys(
        new_codes,
        "customer_key",
        ["source_db", "customer_code"],
        Scratch(spark),
        after=get_max_key(warehouse.customers, "customer_key"),
    )
    return existing_keys.withColumn("is_new", lit(False)).unionByName(
        new_keys.drop("source_db").withColumn("is_new", lit(True))
    )
