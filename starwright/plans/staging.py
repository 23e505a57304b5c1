"""Stage order lines as fact rows by resolving their dimension keys.

Each line requires an order, shipper and product from the same source, three surrogate keys and two
date keys. Lookups that depend only on the order or only on the product run on those smaller
tables first, so the lines are shuffled at most twice. Only numeric columns go through those
shuffles; the shipper's string columns and the total price are added afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from starwright.functions.dates import calendar_key
from starwright.functions.money import gross_total, net_total
from starwright.operators.constraints import any_null, first_violation
from starwright.operators.lookup import lookup
from starwright.operators.shuffles import repartition_for_dedup, estimate_task_count
from starwright.operators.skew import KeyProfile, fits_broadcast
from starwright.options import DEFAULT_OPTIONS, BuildOptions
from starwright.plans.dimensions import CUSTOMER, PRODUCT, SUPPLIER
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.warehouse import Warehouse, open_warehouse
from starwright.tables import ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS

LINE_KEY = ORDER_DETAILS.primary_key
MEASURES = ("unit_price", "quantity", "discount")
DATE_ROLES = ("order_date", "required_date", "shipped_date")
DATE_KEYS = tuple(f"{role}_key" for role in DATE_ROLES)
DETAIL_COLUMNS = ("total_price", "shipper_company", "shipper_phone")

_SHIPPER_JOIN_KEY = ("source_db", "ship_via")

# Required lookups in the order they are checked, each mapped to the column that is null on a miss.
LOOKUPS = {
    "order": "has_order",
    "shipper": "has_shipper",
    "source_product": "has_product",
    "product": "product_key",
    "supplier": "supplier_key",
    "customer": "customer_key",
    "order_date": "order_date_key",
    "required_date": "required_date_key",
}
_MATCH_FLAGS = ("has_order", "has_shipper", "has_product")


def raw_lines(extracts: Extracts) -> DataFrame:
    """Return the raw order lines, including duplicates."""
    return extracts.table(ORDER_DETAILS).select(*LINE_KEY, *MEASURES)


def filter_orders(extracts: Extracts, condition: Column, scratch: Scratch) -> Extracts:
    """Filter the extracts to the orders that match ``condition`` and their order lines."""
    extracts = extracts.replacing(ORDERS, extracts.table(ORDERS).filter(condition))
    order_ids = extracts.distinct(ORDERS).select(*ORDERS.primary_key)
    lines = lookup(raw_lines(extracts), order_ids, ORDERS.primary_key, "semi")
    return extracts.replacing(ORDER_DETAILS, scratch.keep(lines))


def resolve_lines(
    lines: DataFrame, extracts: Extracts, dimensions: Warehouse
) -> DataFrame:
    """Return all lines with their resolved keys and the first failed lookup, if any, as ``reason``."""
    reason = first_violation({name: isnull(column) for name, column in LOOKUPS.items()})
    return (
        _join_lookups(lines, extracts, dimensions)
        .withColumn("reason", reason)
        .drop(*_MATCH_FLAGS)
    )


def stage_lines(
    lines: DataFrame, extracts: Extracts, dimensions: Warehouse
) -> DataFrame:
    """Return the lines that match every lookup. Spark optimises this into inner joins."""
    matched = _join_lookups(lines, extracts, dimensions).filter(
        ~any_null(LOOKUPS.values())
    )
    return matched.drop(*_MATCH_FLAGS)


def unresolved_lines(
    lines: DataFrame, extracts: Extracts, dimensions: Warehouse
) -> DataFrame:
    """Return the distinct lines that fail a lookup, with their original columns and a ``reason``."""
    failed = resolve_lines(lines, extracts, dimensions).filter(isnotnull("reason"))
    return failed.select(*lines.columns, "reason").distinct()


def with_details(
    lines: DataFrame, extracts: Extracts, discounted: bool = False
) -> DataFrame:
    """Add ``total_price`` and the shipper's name and phone to resolved lines."""
    total = net_total(gross_total()) if discounted else gross_total()
    return with_shipper(lines.withColumn("total_price", total), extracts, "left")


def with_shipper(df: DataFrame, extracts: Extracts, how: str) -> DataFrame:
    """Add ``shipper_company`` and ``shipper_phone`` by joining on ``source_db`` and ``ship_via``."""
    return lookup(
        df,
        _build_shipper_lookup(extracts),
        _SHIPPER_JOIN_KEY,
        how,
        profile=extracts.order_keys,
    )


def with_date_keys(
    orders: DataFrame, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add a date key for each of an order's three dates, null if the date is not in the calendar."""
    keys = (calendar_key(role, *options.calendar_days) for role in DATE_ROLES)
    return orders.withColumns(dict(zip(DATE_KEYS, keys)))


def join_lines_to_headers(extracts: Extracts, *header_columns: str) -> DataFrame:
    """Inner join the raw lines to orders from the same source, adding ``header_columns``.

    Duplicate lines are co-located in partitions sized from the input, so deduplicating afterwards
    needs no shuffle. Duplicates of a hot key may already have been removed.
    """
    lines = raw_lines(extracts)
    orders = extracts.table(ORDERS).select(*ORDERS.primary_key, *header_columns)
    num_tasks = estimate_task_count(lines, orders)
    orders = _deduplicate_orders(orders, extracts, num_tasks)
    join_key = ORDERS.primary_key
    profile = KeyProfile(lines, join_key, LINE_KEY)
    joined = lookup(lines, orders, join_key, "inner", profile=profile, tasks=num_tasks)
    if num_tasks and (
        fits_broadcast(orders, join_key) or profile.hot_keys(join_key) is not None
    ):
        # Unlike a plain shuffle join, a broadcast or salted join does not co-locate duplicates.
        return repartition_for_dedup(joined, LINE_KEY, num_tasks, profile)
    return joined


def fact_staging_join(spark: SparkSession, location: Location) -> DataFrame:
    """Resolve order line keys against the existing dimensions, without validating measures.

    Each distinct line appears either here or in ``dropped_lines``. Duplicate dimension members
    resolve to their lowest surrogate key.
    """
    extracts = open_extracts(spark, location)
    staged = stage_lines(raw_lines(extracts), extracts, open_warehouse(spark, location))
    # Deduplicate after the orders join, whose shuffle has already co-located the duplicates.
    return with_details(staged.dropDuplicates(list(LINE_KEY)), extracts).select(
        *LINE_KEY,
        "product_key",
        "customer_key",
        "supplier_key",
        "order_date_key",
        "required_date_key",
        *MEASURES,
        *DETAIL_COLUMNS,
    )


def dropped_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Return the lines dropped during staging, with the failed lookup and the amount lost.

    ``reason`` is the first failed lookup among ``order``, ``shipper``, ``source_product``,
    ``product``, ``supplier``, ``customer``, ``order_date`` and ``required_date``.
    """
    extracts = open_extracts(spark, location)
    dropped = unresolved_lines(
        raw_lines(extracts), extracts, open_warehouse(spark, location)
    )
    return dropped.select(*LINE_KEY, "reason", gross_total().alias("lost_total"))


def order_line_join(spark: SparkSession, location: Location) -> DataFrame:
    """Join order lines to the order headers and shippers from the same source.

    Source values are not modified. Lines with no matching order or shipper are excluded.
    """
    extracts = open_extracts(spark, location)
    header_columns = ("customer_id", "order_date", "required_date")
    joined = join_lines_to_headers(extracts, *header_columns, "ship_via").distinct()
    return with_shipper(joined, extracts, "inner").select(
        *LINE_KEY, *header_columns, *MEASURES, "shipper_company", "shipper_phone"
    )


def date_role_lookup(spark: SparkSession, location: Location) -> DataFrame:
    """Resolve each order's three dates to date keys; only the shipped date key may be null.

    Timestamps are not truncated, so only midnight on a day in the calendar resolves to a key.
    """
    orders = with_date_keys(open_extracts(spark, location).table(ORDERS))
    deduped = orders.select(*ORDERS.primary_key, *DATE_KEYS).dropDuplicates(
        list(ORDERS.primary_key)
    )
    return deduped.filter(~any_null(["order_date_key", "required_date_key"]))


def _join_lookups(
    lines: DataFrame, extracts: Extracts, dimensions: Warehouse
) -> DataFrame:
    num_tasks = estimate_task_count(lines, extracts.table(ORDERS))
    products = _resolve_product_keys(extracts, dimensions)
    orders = _resolve_order_keys(extracts, dimensions, num_tasks)
    profile = KeyProfile(lines, PRODUCTS.primary_key, ORDERS.primary_key)
    with_product = lookup(lines, products, PRODUCTS.primary_key, profile=profile)
    return lookup(
        with_product, orders, ORDERS.primary_key, profile=profile, tasks=num_tasks
    )


def _resolve_product_keys(extracts: Extracts, dimensions: Warehouse) -> DataFrame:
    """Resolve each source product's product key and, from that source's ``supplier_id``, supplier key."""
    raw = extracts.table(PRODUCTS).select(*PRODUCTS.primary_key, "supplier_id")
    resolved = lookup(
        raw, PRODUCT.keys_in(dimensions), "product_id", profile=extracts.product_keys
    )
    suppliers = SUPPLIER.keys_in(dimensions)
    resolved = lookup(resolved, suppliers, "supplier_id", profile=extracts.product_keys)
    deduped = resolved.drop("supplier_id").dropDuplicates(list(PRODUCTS.primary_key))
    return deduped.withColumn("has_product", lit(True))


def _resolve_order_keys(
    extracts: Extracts, dimensions: Warehouse, num_tasks: int | None
) -> DataFrame:
    """Resolve each source order's customer key and date keys."""
    raw = with_date_keys(
        CUSTOMER.identify(extracts.table(ORDERS)), dimensions.options
    ).select(*ORDERS.primary_key, "customer_code", "ship_via", *DATE_KEYS)
    shippers = _build_shipper_lookup(extracts).select(
        *_SHIPPER_JOIN_KEY, lit(True).alias("has_shipper")
    )
    resolved = lookup(
        raw, CUSTOMER.keys_in(dimensions), "customer_code", profile=extracts.order_keys
    )
    resolved = lookup(
        resolved, shippers, _SHIPPER_JOIN_KEY, profile=extracts.order_keys
    )
    # Deduplicate last so that the join with the lines can reuse the partitioning.
    deduped = _deduplicate_orders(resolved.drop("customer_code"), extracts, num_tasks)
    return deduped.withColumn("has_order", lit(True))


def _deduplicate_orders(
    orders: DataFrame, extracts: Extracts, num_tasks: int | None
) -> DataFrame:
    """Deduplicate orders, partitioning them for a join with the lines in ``num_tasks`` tasks."""
    repartitioned = repartition_for_dedup(
        orders, ORDERS.primary_key, num_tasks, extracts.order_keys
    )
    return repartitioned.dropDuplicates(list(ORDERS.primary_key))


def _build_shipper_lookup(extracts: Extracts) -> DataFrame:
    shippers = extracts.distinct(SHIPPERS, "company_name", "phone")
    return shippers.toDF(*_SHIPPER_JOIN_KEY, "shipper_company", "shipper_phone")
