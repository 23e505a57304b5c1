"""Deduplicate orders that were copied or renumbered across source databases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from starwright.functions.money import gross_total, sum_amount
from starwright.operators.components import connected_components
from starwright.operators.keys import rank_within_groups
from starwright.operators.lookup import lookup
from starwright.operators.reshape import union_all
from starwright.operators.shuffles import (
    estimate_tasks_unless_skewed,
    repartition_by_keys,
)
from starwright.plans.dimensions import CUSTOMER
from starwright.plans.staging import MEASURES
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Extracts, open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch
from starwright.sources.store import Store
from starwright.tables import ORDER_DETAILS, ORDERS

_ORDER_KEY = list(ORDERS.primary_key)
_MASTER_KEY = ["master_source", "master_order_id"]
# Order IDs are unique in a database, so an exact-match group has at most one header per database.
_EXACT_MATCH_KEY = ["order_id", "customer_code", "order_date"]
_FINGERPRINT_COLUMNS = ["customer_code", "order_date", "line_count", "products"]
_MATCH_TIERS = (("measures", "dates"), ("measures",), ("dates",))


def match_renumbered_orders(extracts: Extracts, scratch: Scratch) -> DataFrame:
    """Match renumbered orders in each later database one-to-one with orders in the first.

    Candidates share a customer, order date and set of products. An order is excluded if the other
    database has an exact match on ID, customer and order date. Candidates with equal measures and
    equal required and shipped dates are matched first, in ID order, then those that agree on either
    measures or dates. Orders that differ in both are treated as separate sales.
    """
    unmatched = scratch.keep(_find_match_candidates(extracts, scratch))
    matches = []
    is_later_source = col("source_db") == col("later_source")
    for match_columns in _MATCH_TIERS:
        group_keys = ["later_source", *_FINGERPRINT_COLUMNS, *match_columns]
        ranked = rank_within_groups(
            unmatched, "rank", [*group_keys, "source_db"], ["order_id"], scratch
        )
        pair_window = Window.partitionBy(*group_keys, "rank")
        pair_columns = {
            "paired": count("*").over(pair_window) == 2,
            "first_order_id": F.max(when(~is_later_source, col("order_id"))).over(
                pair_window
            ),
        }
        flagged = scratch.keep(ranked.withColumns(pair_columns))
        matches.append(flagged.filter(col("paired") & is_later_source))
        unmatched = flagged.filter("NOT paired").select(unmatched.columns)
    return union_all(matches).select(
        *_ORDER_KEY, "first_source", "first_order_id", "line_count"
    )


def order_consolidation(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Merge copied and renumbered orders into master orders, so each sale is counted once.

    The master is the first header by database and ID, and each product's line comes from the first
    header that has one. ``surplus_gross`` is the gross amount of the order's duplicate lines.
    Publishes ``order_masters`` (the header-to-master mapping), ``master_orders``, ``master_lines``
    and ``master_lines_quarantine`` (duplicate lines and lines without a header).
    """
    extracts = open_extracts(spark, location)
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        headers = scratch.keep(_resolve_master_orders(extracts, scratch))
        master_mapping = headers.select(*_ORDER_KEY, *_MASTER_KEY)
        lines = scratch.keep(_assign_lines_to_masters(extracts, master_mapping))
        master_headers = headers.filter(struct(*_ORDER_KEY) == struct(*_MASTER_KEY))
        tables = {
            "order_masters": master_mapping,
            "master_orders": master_headers.drop(*_MASTER_KEY),
            "master_lines": lines.filter(isnull("reason")).drop("reason"),
            "master_lines_quarantine": lines.filter(isnotnull("reason")),
        }
        writes = (
            partial(store.write, TableSpec.like(*item), item[1])
            for item in tables.items()
        )
        store.publish(run_concurrently(spark, *writes))
    return _build_report(store)


def _lines_by_order(extracts: Extracts) -> DataFrame:
    """Deduplicate order lines. Unless the order key is skewed, per-order steps reuse the shuffle."""
    lines = extracts.table(ORDER_DETAILS)
    partitioned = repartition_by_keys(
        lines, _ORDER_KEY, estimate_tasks_unless_skewed(lines, _ORDER_KEY)
    )
    return partitioned.dropDuplicates(list(ORDER_DETAILS.primary_key))


def _assign_lines_to_masters(
    extracts: Extracts, master_mapping: DataFrame
) -> DataFrame:
    """Return each distinct line with its master key and its quarantine ``reason``, if any."""
    raw_lines = extracts.table(ORDER_DETAILS)
    lines = lookup(
        _lines_by_order(extracts), master_mapping, _ORDER_KEY, profile=raw_lines
    )
    # Lines without a header fall back to their own order key so they are not grouped together.
    sale_key = (
        coalesce(master_col, order_col)
        for master_col, order_col in zip(_MASTER_KEY, _ORDER_KEY)
    )
    row_num = row_number().over(
        Window.partitionBy(*sale_key, "product_id").orderBy(*_ORDER_KEY)
    )
    reason = when(isnull("master_source"), "order").when(row_num > 1, "surplus")
    return lines.withColumn("reason", reason)


def _find_match_candidates(extracts: Extracts, scratch: Scratch) -> DataFrame:
    """Return one row per order and ``later_source`` for both sides of a possible renumbering."""
    # Compare sets by hash to avoid collecting an order's lines into a single row.
    serialised_line = struct("product_id", *MEASURES).cast("string")
    fingerprints = (
        _lines_by_order(extracts)
        .groupBy(*_ORDER_KEY)
        .agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("product_id")).alias("products"),
            bit_xor(xxhash64(serialised_line)).alias("measures"),
        )
    )
    headers = CUSTOMER.identify(extracts.distinct(ORDERS)).select(
        "source_db",
        *_EXACT_MATCH_KEY,
        struct("required_date", "shipped_date").cast("string").alias("dates"),
        collect_set("source_db")
        .over(Window.partitionBy(*_EXACT_MATCH_KEY))
        .alias("twin_sources"),
    )
    orders = scratch.keep(headers.join(fingerprints, _ORDER_KEY).dropna())
    sources = orders.groupBy(*_FINGERPRINT_COLUMNS).agg(
        collect_set("source_db").alias("sources")
    )
    orders = lookup(
        orders, sources.filter(size("sources") > 1), _FINGERPRINT_COLUMNS, "inner"
    )

    first_source = array_min("sources")
    source_db = col("source_db")
    later_sources = when(
        source_db == first_source, array_except("sources", "twin_sources")
    )
    later_sources = later_sources.when(
        ~array_contains("twin_sources", first_source), array(source_db)
    )
    source_columns = {
        "first_source": first_source,
        "later_source": explode(later_sources),
    }
    return orders.withColumns(source_columns).drop("sources", "twin_sources")


def _resolve_master_orders(extracts: Extracts, scratch: Scratch) -> DataFrame:
    """Map each header to the first in its connected component of exact and renumbered matches."""
    header_key = struct(*_ORDER_KEY)
    exact_matches = CUSTOMER.identify(extracts.distinct(ORDERS)).select(
        header_key.alias("node"),
        F.min(header_key).over(Window.partitionBy(*_EXACT_MATCH_KEY)).alias("parent"),
    )
    original_key = col("first_source").alias("source_db"), col("first_order_id").alias(
        "order_id"
    )
    renumbered_matches = match_renumbered_orders(extracts, scratch).select(
        header_key, struct(*original_key)
    )
    edges = exact_matches.filter(col("node") != col("parent")).union(renumbered_matches)
    parents = connected_components(edges, scratch).select("node.*", "parent.*")
    headers = extracts.distinct(ORDERS).join(
        parents.toDF(*_ORDER_KEY, *_MASTER_KEY), _ORDER_KEY, "left"
    )
    return headers.withColumns(
        {
            name: coalesce(name, fallback)
            for name, fallback in zip(_MASTER_KEY, _ORDER_KEY)
        }
    )


def _build_report(store: Store) -> DataFrame:
    def label_amounts(kind: str, df: DataFrame, amount) -> DataFrame:
        return df.select(*_MASTER_KEY, lit(kind), amount).toDF(
            *_ORDER_KEY, "kind", "amount"
        )

    duplicate_lines = store.read("master_lines_quarantine").filter(
        col("reason") == "surplus"
    )
    labelled_dfs = [
        label_amounts("header", store.read("order_masters"), lit(None)),
        label_amounts("line", store.read("master_lines"), gross_total()),
        label_amounts("surplus", duplicate_lines, gross_total()),
    ]
    kind, amount = col("kind"), col("amount")
    totals = (
        union_all(labelled_dfs)
        .groupBy(*_ORDER_KEY)
        .agg(
            count_if(kind == "header").alias("header_count"),
            count_if(kind == "line").alias("line_count"),
            sum_amount(when(kind == "line", amount)).alias("gross"),
            sum_amount(when(kind == "surplus", amount)).alias("surplus_gross"),
        )
    )
    headers = store.read("master_orders").select(
        *_ORDER_KEY, "customer_id", "order_date"
    )
    return headers.join(totals, _ORDER_KEY)
