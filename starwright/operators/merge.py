"""Upsert multiple loads at once, with the same result as merging them sequentially.

A merge inserts rows with new keys and updates a subset of columns for existing keys. Applied load
by load, this leaves each key with the columns of its first valid insert and the update columns of
its last valid update. Both are found in a single shuffle, regardless of the number of loads.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starwright.functions import ColumnOrName
from starwright.operators.constraints import any_null, no_violation
from starwright.operators.lookup import lookup
from starwright.operators.shuffles import in_ranges, estimate_task_count
from starwright.operators.skew import hot_keys, inputs_fit_broadcast, split_by_hot_keys
from starwright.sources.scratch import Scratch


@dataclass(frozen=True)
class MergeRule:
    """Merge settings: match on ``keys``, overwrite ``update`` columns, order loads by ``sequence``.

    If a load has several rows for a key, the one with the lowest ``tiebreak`` is kept. Without a
    tiebreak, such rows must be exact duplicates. Loads whose first ``sequence`` value is listed in
    ``first`` are applied before all others, in the listed order.

    ``in_ranges`` selects range partitioning instead of hash partitioning. When nearby keys have
    similar data, that shuffle and all downstream shuffles and writes compress far better.
    """

    keys: tuple[str, ...]
    update: tuple[str, ...]
    sequence: tuple[str, ...] = ("source_db",)
    tiebreak: str | None = None
    first: tuple[str, ...] = ()
    in_ranges: bool = False

    @property
    def keys_in_load(self) -> list[str]:
        return [*self.keys, *self.sequence]

    def load_order(self) -> Column:
        if self.first:
            priority = array_position(
                lit(list(self.first[::-1])), col(self.sequence[0])
            )
            return struct((-priority).alias("place"), *self.sequence)
        return struct(*self.sequence) if len(self.sequence) > 1 else col(*self.sequence)


class Merge:
    """A validated merge of ``source`` rows into an optional ``target``.

    Source keys must not be null. ``insert_fault`` and ``update_fault`` name the constraint that a
    row violates as an insert or as an update, and are null for a valid row. A valid insert must
    also be a valid update. If an insert is rejected, a later load can still insert that key.

    ``source`` is scanned for hot keys first, so it should be cheap to read. With ``scratch``, merge
    decisions are computed once for the inserted, updated and rejected rows, and only the data
    those need is materialized; ``outcomes`` recomputes the decisions.
    """

    def __init__(
        self,
        source: DataFrame,
        rule: MergeRule,
        target: DataFrame | None = None,
        *,
        insert_fault: Column | None = None,
        update_fault: Column | None = None,
        scratch: Scratch | None = None,
    ):
        self._columns, self._rule = source.columns, rule
        self._target, self._scratch = target, scratch
        violations = {
            "_insert_fault": no_violation() if insert_fault is None else insert_fault,
            "_update_fault": no_violation() if update_fault is None else update_fault,
        }
        # Pre-aggregate hot keys so that the window partitions below are not skewed.
        candidates, discarded = _preaggregate_hot_keys(source, rule)
        if rule.in_ranges:
            candidates = self._in_ranges(candidates, source)
        self._carried = [name for name in candidates.columns if name == "_standing"]
        decisions = self._decide(
            self._mark_stored(self._rank(candidates)).withColumns(violations)
        )
        if discarded is not None:
            outranked = discarded.withColumn("outcome", lit("outranked"))
            decisions = decisions.unionByName(outranked, allowMissingColumns=True)
        self._decisions = self._all_decisions = decisions
        if scratch:
            affects_target = (
                self._is_standing() if self._carried else col("_updates_target")
            )
            is_needed = affects_target | (col("outcome") != "matched")
            self._decisions = scratch.keep(decisions.filter(is_needed))

    def outcomes(self) -> DataFrame:
        """Return distinct rows with their ``outcome``: inserted, matched, refused or outranked."""
        return self._all_decisions.filter(isnotnull("outcome")).select(
            *self._columns, "outcome"
        )

    def inserted(self) -> DataFrame:
        """Return the inserted rows, with updates from later loads already applied."""
        inserts = self._decisions.filter(col("outcome") == "inserted")
        inserts = inserts.withColumn(
            "_latest", coalesce("_latest", struct(*self._rule.update))
        )
        return _apply_latest_values(inserts, self._rule).select(*self._columns)

    def updated_target(self) -> DataFrame:
        """Return all target rows after updates, including duplicates, with a ``changed`` flag."""
        current = struct(*self._rule.update)
        matched = (
            self._target_with_latest()
            .withColumn("_latest", coalesce("_latest", current))
            .withColumn("changed", ~current.eqNullSafe(col("_latest")))
        )
        return _apply_latest_values(matched, self._rule).select(
            *self._target.columns, "changed"
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct rows rejected by validation or the tiebreak, with a ``reason``."""
        rejected = self._decisions.filter(col("outcome").isin("refused", "outranked"))
        return rejected.select(*self._columns, "reason").fillna(
            {"reason": "merge key: repeated"}
        )

    def _in_ranges(self, df: DataFrame, source: DataFrame) -> DataFrame:
        """Range-partition large input, unioned with the target rows packed into ``_standing``.

        Window functions can then match source to target without a join. A target with a hot key
        still uses a join.
        """
        keys, target = self._rule.keys, self._target
        if target is None:
            return in_ranges(df, keys, estimate_task_count(source))
        if (
            not (tasks := estimate_task_count(source, target))
            or hot_keys(target, keys) is not None
        ):
            return df
        existing = target.select(
            *keys, struct(*target.drop(*keys).columns).alias("_standing")
        )
        return in_ranges(
            df.unionByName(existing, allowMissingColumns=True), keys, tasks
        )

    def _is_standing(self) -> Column:
        return isnotnull("_standing") if self._carried else lit(False)

    def _target_with_latest(self) -> DataFrame:
        keys = self._rule.keys
        if self._carried:
            existing = self._decisions.filter(self._is_standing())
            return existing.select(*keys, "_standing.*", "_latest")
        updates = self._decisions.filter("_updates_target").select(*keys, "_latest")
        if self._scratch and not inputs_fit_broadcast(updates):
            # Spark cannot estimate the filter's selectivity, so materialize to get the actual size.
            updates = self._scratch.keep(updates)
        return lookup(self._target, updates, keys)

    def _rank(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows and flag the first row per key and load as ``_continues``."""
        rule = self._rule
        order_by = [*rule.sequence, rule.tiebreak] if rule.tiebreak else rule.sequence
        window = Window.partitionBy(*rule.keys).orderBy(*order_by)

        def starts_group(columns: Sequence[str]) -> Column:
            equals_previous = (
                lag(name).over(window).eqNullSafe(col(name)) for name in columns
            )
            return ~reduce(operator.and_, equals_previous)

        ranked = df.withColumns(
            {"_continues": starts_group(rule.sequence), "_new": starts_group(order_by)}
        )
        return ranked.filter(col("_new") | self._is_standing())

    def _mark_stored(self, df: DataFrame) -> DataFrame:
        if self._target is None:
            return df.withColumn("_stored", lit(False))
        keys = list(self._rule.keys)
        if self._carried:
            target_count = count("_standing").over(Window.partitionBy(*keys))
            return df.withColumn("_stored", target_count > 0)
        target_keys = (
            self._target.select(*keys).distinct().withColumn("_stored", lit(True))
        )
        return df.join(target_keys, keys, "left").fillna({"_stored": False})

    def _decide(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._rule.keys)
        load_order = self._rule.load_order()
        is_candidate = col("_continues")
        in_target = col("_stored")
        insert_order = when(is_candidate & isnull("_insert_fault"), load_order)
        update_order = when(is_candidate & isnull("_update_fault"), load_order)
        inserted_earlier = coalesce(
            F.min(insert_order).over(window) < load_order, lit(False)
        )
        is_last_update = F.max(update_order).over(window) == update_order
        latest = max_by(struct(*self._rule.update), update_order).over(window)
        annotated = df.withColumns(
            {
                "_known": in_target | inserted_earlier,
                # Left null for a new row with no later update, to avoid storing its values twice.
                "_latest": when(in_target | ~is_last_update, latest),
                "_updates_target": in_target & is_last_update,
            }
        )
        violation = when(col("_known"), col("_update_fault")).otherwise(
            col("_insert_fault")
        )
        outcome = (
            when(self._is_standing(), None)
            .when(~is_candidate, "outranked")
            .when(violation.isNotNull(), "refused")
            .when(col("_known"), "matched")
            .otherwise("inserted")
        )
        outcome_cols = outcome.alias("outcome"), when(is_candidate, violation).alias(
            "reason"
        )
        match_cols = self._carried or ["_updates_target"]
        return annotated.select(*self._columns, *outcome_cols, "_latest", *match_cols)


def merge(target: DataFrame, loads: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert loads without validation. Null keys never match, and all target rows are retained."""
    has_null_key = any_null(rule.keys)
    merged = Merge(loads.filter(~has_null_key), rule, target)
    inserts = (
        merged.inserted()
        .unionByName(loads.filter(has_null_key))
        .select(*target.columns)
    )
    return merged.updated_target().drop("changed").unionByName(inserts)


def collapse_loads(loads: DataFrame, rule: MergeRule, *aggregates: Column) -> DataFrame:
    """Merge loads in one aggregation, like ``merge`` with an empty target and no null keys.

    Keys must be unique within each load. Extra ``aggregates`` are computed per key over all loads.
    """
    latest = max_by(struct(*rule.update), rule.load_order()).alias("_latest")
    merged = keep_first_per_key(
        loads, rule.keys, rule.load_order(), latest, *aggregates
    )
    return _apply_latest_values(merged, rule).drop("_latest")


def split_matches(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split source rows into ``(matched, unmatched)`` by whether their key is in the target."""
    target_keys = target.select(*keys).distinct()
    return lookup(source, target_keys, keys, "semi"), lookup(
        source, target_keys, keys, "anti"
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any extra ``aggregates``.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    return _select_row_per_key(df, keys, min_by, order_by, aggregates)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any extra ``aggregates``."""
    return _select_row_per_key(df, keys, max_by, order_by, aggregates)


def _preaggregate_hot_keys(
    df: DataFrame, rule: MergeRule
) -> tuple[DataFrame, DataFrame | None]:
    """Reduce each hot key to one row per load.

    Returns the remaining rows and those discarded by the tiebreak (``None`` if it was not applied).
    """
    hot_keys_df = hot_keys(df, rule.keys)
    if hot_keys_df is None:
        return df, None
    regular_rows, hot_rows = split_by_hot_keys(df, hot_keys_df)
    if not rule.tiebreak:
        return regular_rows.unionByName(hot_rows.distinct()), None
    first_rows = keep_first_per_key(hot_rows, rule.keys_in_load, rule.tiebreak)
    # Safe to broadcast: one row per load for each of a bounded number of hot keys.
    retained_keys = broadcast(first_rows.select(*rule.keys_in_load, rule.tiebreak))
    discarded = hot_rows.join(retained_keys, retained_keys.columns, "anti").distinct()
    return regular_rows.unionByName(first_rows), discarded


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, ColumnOrName], Column],
    order_by: ColumnOrName,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    per_key = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), order_by).alias("_row"), *aggregates
    )
    return per_key.select(*keys, "_row.*", *per_key.columns[len(keys) + 1 :])


def _apply_latest_values(df: DataFrame, rule: MergeRule) -> DataFrame:
    return df.withColumns({name: col(f"_latest.{name}") for name in rule.update})
