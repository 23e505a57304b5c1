"""Persist and retry order lines that fail a lookup.

Later extracts may not include a line or its order, product or shipper. Each line is therefore
stored with those three lookup rows, which serve as fallbacks for rows missing from later extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from starwright.operators.conform import select_declared_columns
from starwright.operators.lookup import lookup
from starwright.plans.staging import (
    LINE_KEY,
    MEASURES,
    raw_lines,
    resolve_lines,
    unresolved_lines,
)
from starwright.schema import TableSpec
from starwright.sources.extracts import Extracts
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.store import StagedWrite, Store
from starwright.sources.warehouse import Warehouse
from starwright.tables import ORDER_DETAILS, ORDERS, PRODUCTS, SHIPPERS

HELD_LINES = "held_lines"
RECOVERED_LINES = "recovered_lines"

# Maps each source table that a line references to the column holding its join key.
_LOOKUP_KEY_COLUMNS = {
    ORDERS: "order_id",
    PRODUCTS: "product_id",
    SHIPPERS: "orders.ship_via",
}


def hold_dropped_lines(extracts: Extracts, dimensions: Warehouse, store: Store) -> None:
    """Add lines that fail a lookup to the ``held_lines`` table for a later retry."""
    with Scratch(store.spark) as scratch:
        unresolved = scratch.keep(
            unresolved_lines(raw_lines(extracts), extracts, dimensions)
        )
        store.publish(
            [
                _append_lines(
                    store, HELD_LINES, _attach_lookup_rows(unresolved, extracts)
                )
            ]
        )


def retry_held_lines(
    extracts: Extracts, dimensions: Warehouse, store: Store
) -> DataFrame:
    """Retry the lookups for held lines and return each outcome with a ``recovered`` flag.

    Recovered lines move to ``recovered_lines`` until a refresh. The rest remain in ``held_lines``.
    """
    held = store.read(HELD_LINES)
    extracts = _restore_lookup_rows(held, extracts)
    lines = held.select(*LINE_KEY, *MEASURES, col("reason").alias("first_reason"))
    retried = resolve_lines(lines, extracts, dimensions).select(
        *lines.columns, "reason"
    )
    retried = checkpointed(_attach_lookup_rows(retried, extracts))
    results = retried.drop("first_reason")
    is_resolved = isnull("reason")
    held_write = store.write(
        TableSpec.like(HELD_LINES, results), results.filter(~is_resolved)
    )
    store.publish(
        [held_write, _append_lines(store, RECOVERED_LINES, results.filter(is_resolved))]
    )
    outcome_columns = col("reason").alias("reason_after"), is_resolved.alias(
        "recovered"
    )
    return retried.select(*LINE_KEY, "first_reason", *outcome_columns)


def merge_recovered_lines(
    extracts: Extracts, store: Store
) -> tuple[Extracts, list[StagedWrite]]:
    """Return the extracts plus recovered lines, and the cleanup writes to publish after loading."""
    if (
        RECOVERED_LINES not in store.tables
        or (recovered := store.read(RECOVERED_LINES)).isEmpty()
    ):
        return extracts, []
    truncate_write = store.write(
        TableSpec.like(RECOVERED_LINES, recovered), recovered.limit(0)
    )
    return _add_missing_rows(
        _restore_lookup_rows(recovered, extracts), ORDER_DETAILS, recovered
    ), [truncate_write]


def _append_lines(store: Store, table_name: str, lines: DataFrame) -> StagedWrite:
    if table_name in store.tables:
        lines = lines.unionByName(
            store.read(table_name).join(lines, list(LINE_KEY), "anti")
        )
    return store.write(TableSpec.like(table_name, lines), lines)


def _attach_lookup_rows(lines: DataFrame, extracts: Extracts) -> DataFrame:
    for spec, join_key in _LOOKUP_KEY_COLUMNS.items():
        lookup_rows = extracts.distinct(spec).select(
            *spec.primary_key, struct(*spec.columns)
        )
        lookup_rows = lookup_rows.toDF("source_db", "id", spec.name)
        lines = lookup(
            lines.withColumn("id", col(join_key)), lookup_rows, ["source_db", "id"]
        )
    return lines.drop("id")


def _restore_lookup_rows(lines: DataFrame, extracts: Extracts) -> Extracts:
    for spec in _LOOKUP_KEY_COLUMNS:
        lookup_rows = lines.filter(isnotnull(spec.name)).select(f"{spec.name}.*")
        extracts = _add_missing_rows(extracts, spec, lookup_rows)
    return extracts


def _add_missing_rows(extracts: Extracts, spec: TableSpec, df: DataFrame) -> Extracts:
    """Add the rows of ``df`` whose primary key is missing from the extract table."""
    key = list(spec.primary_key)
    table = extracts.table(spec)
    missing = df.dropDuplicates(key).join(table.select(*key).distinct(), key, "anti")
    return extracts.replacing(
        spec, table.unionByName(select_declared_columns(missing, spec))
    )
