"""Rule-based detection of customer codes that belong to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, explode, when

from starwright.functions.text import extract_digits, normalize_text
from starwright.operators.components import connected_components, star_edges
from starwright.operators.lookup import lookup
from starwright.plans.dimensions import CUSTOMER
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.tables import CUSTOMERS


def customer_duplicate_groups(spark: SparkSession, location: Location) -> DataFrame:
    """Group customer codes linked transitively by phone, or by name and postal code.

    Each group is identified by its lowest code. An unmatched code forms a group of one.
    """
    customers = CUSTOMER.identify(open_extracts(spark, location).table(CUSTOMERS))
    phone = extract_digits("phone")
    name = normalize_text("company_name")
    postal_code = normalize_text("postal_code")
    match_keys = array(
        when(phone.isNotNull(), array(phone)),
        when(name.isNotNull() & postal_code.isNotNull(), array(name, postal_code)),
    )
    keyed_codes = customers.select(
        "customer_code", explode(match_keys).alias("trait")
    ).dropna()
    with Scratch(spark) as scratch:
        components = connected_components(
            star_edges(keyed_codes, "trait", "customer_code"), scratch
        )
        linked = checkpointed(components.toDF("customer_code", "group_code"))

    group_sizes = linked.groupBy("group_code").agg((count("*") + 1).alias("group_size"))
    grouped = (
        customers.select("customer_code")
        .distinct()
        .join(linked, "customer_code", "left")
        .withColumn("group_code", coalesce("group_code", "customer_code"))
    )
    result = lookup(grouped, group_sizes, "group_code", profile=linked).fillna(
        {"group_size": 1}
    )
    return result.select("customer_code", "group_code", "group_size")
