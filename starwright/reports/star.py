"""Star schema views shared by the reports, and a denormalized export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.functions.dates import calendar_day, is_calendar_key
from starwright.operators.lookup import lookup, lookup_star
from starwright.schema import TableSpec
from starwright.sources.locations import Location
from starwright.sources.store import Store
from starwright.sources.warehouse import Warehouse, open_warehouse
from starwright.tables import PRODUCT_AND_SUPPLIER


def dated_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts whose ``order_date_key`` is a valid date in the warehouse's calendar."""
    calendar_range = warehouse.options.calendar_days
    return warehouse.facts.filter(is_calendar_key("order_date_key", *calendar_range))


def with_order_day(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    calendar_range = warehouse.options.calendar_days
    return facts.withColumn(
        "order_day", calendar_day("order_date_key", *calendar_range)
    )


def with_category(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``category_name`` of each row's product; null for an unknown product."""
    categories = warehouse.products.select("product_key", "category_name")
    return lookup(facts, categories, "product_key", profile=warehouse.facts)


def flatten_star(warehouse: Warehouse) -> DataFrame:
    """Join dimension attributes to every fact and convert its three date keys to dates."""
    dimensions = {
        "product_key": warehouse.products.select(
            "product_key", "product_name", "category_name"
        ),
        "customer_key": _select_company_columns(warehouse.customers, "customer"),
        "supplier_key": _select_company_columns(warehouse.suppliers, "supplier"),
    }
    facts = lookup_star(warehouse.facts, dimensions, PRODUCT_AND_SUPPLIER)
    roles = ("order", "required", "shipped")
    calendar_range = warehouse.options.calendar_days
    return facts.select(
        "order_id",
        *(
            calendar_day(f"{role}_date_key", *calendar_range).alias(f"{role}_day")
            for role in roles
        ),
        *(name for dimension in dimensions.values() for name in dimension.columns[1:]),
        "shipper_company",
        "quantity",
        "total_price",
    )


def star_flat_export(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Export the star schema as one wide table, ``flat_orders``, for reporting tools.

    The joins neither drop nor duplicate facts; unmatched keys produce null attributes.
    """
    flat_orders = flatten_star(open_warehouse(spark, location))
    return Store(spark, output).replace(
        TableSpec.like("flat_orders", flat_orders), flat_orders
    )


def _select_company_columns(dimension: DataFrame, role: str) -> DataFrame:
    companies = dimension.select(f"{role}_key", "company_name", "country")
    return companies.toDF(f"{role}_key", f"{role}_name", f"{role}_country")
