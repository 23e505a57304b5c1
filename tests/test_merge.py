"""Compare the set-based merge of all loads with a row-by-row reference implementation."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, when

from starwright.operators.merge import (
    Merge,
    MergeRule,
    _preaggregate_hot_keys,
    collapse_loads,
    merge,
    split_matches,
)
from tests.support import assert_same_rows, to_multiset, get_max_partition_rows

COLUMNS = ("id", "source_db", "line", "name", "price")
RULE = MergeRule(("id",), ("name",), tiebreak="line")

values = st.sampled_from([None, 1, 2, 3])
incoming_batches = st.dictionaries(
    st.tuples(st.integers(1, 8), st.integers(1, 4), st.integers(1, 3)),
    st.tuples(values, values, st.integers(1, 2)),
    min_size=25,
)
target_tables = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3, 9]), values, values), max_size=6
)


def table(spark, columns, rows):
    schema = pa.schema([(name, pa.int64()) for name in columns])
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def merge_row_by_row(target, incoming):
    """Return the expected updated target, inserted rows and rejected rows as multisets.

    An insert requires a name and a price; an update requires only a name.
    """
    rows = [list(row) for row in target]
    rejected = []
    seen = set()
    for row in sorted(set(incoming), key=lambda row: row[1:3]):
        key, source, _, name, price = row
        matches = [target_row for target_row in rows if target_row[0] == key]
        if (key, source) in seen:
            rejected.append((*row, "merge key: repeated"))
        elif name is None:
            rejected.append((*row, "no name"))
        elif matches:
            for match in matches:
                match[1] = name
        elif price is None:
            rejected.append((*row, "no price"))
        else:
            rows.append([key, name, price])
        seen.add((key, source))
    updated = [(*after, after[1] != before[1]) for before, after in zip(target, rows)]
    return Counter(updated), Counter(map(tuple, rows[len(target) :])), Counter(rejected)


@pytest.mark.parametrize("bystanders", [0, 150, 900], ids=["hot", "mixed", "ordinary"])
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(stored=target_tables, delivered=incoming_batches)
def test_merge_matches_row_by_row_reference(spark, bystanders, stored, delivered):
    incoming = [
        (*key, *row[:2]) for key, row in delivered.items() for _ in range(row[2])
    ]
    incoming += [(100 + i, 1, 1, 1, 1) for i in range(bystanders)]
    missing_name_error = when(isnull("name"), "no name")
    merged = Merge(
        table(spark, COLUMNS, incoming),
        RULE,
        table(spark, ("id", "name", "price"), stored),
        insert_fault=missing_name_error.when(isnull("price"), "no price"),
        update_fault=missing_name_error,
    )
    updated, inserted, rejected = merge_row_by_row(stored, incoming)
    assert to_multiset(merged.updated_target()) == updated
    assert to_multiset(merged.inserted().select("id", "name", "price")) == inserted
    assert to_multiset(merged.set_aside()) == rejected


@pytest.mark.parametrize(
    "line, outranked", [("id", 31_999), ("0", 0)], ids=["rivals", "copies"]
)
def test_hot_key_does_not_skew_partitions(wide_cluster, line, outranked):
    num_rows = 96_000
    incoming = wide_cluster.range(num_rows, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "1 AS source_db", f"{line} AS line", "1 AS name"
    )
    candidates, _ = _preaggregate_hot_keys(incoming, RULE)
    assert candidates.filter("id = 0").count() == 1
    outcomes = Merge(incoming, RULE).outcomes()
    assert get_max_partition_rows(outcomes) < num_rows / 32
    hot_key_outcomes = to_multiset(outcomes.filter("id = 0").select("outcome"))
    assert hot_key_outcomes == Counter({("inserted",): 1, ("outranked",): outranked})


LOADS = [(1, 1, 0, 10, None), (1, 2, 0, None, 20), (2, 2, 0, 30, 40), (2, 3, 0, 50, 60)]


def test_null_values_are_not_coalesced(spark):
    loads = table(spark, COLUMNS, LOADS)
    rule = MergeRule(("id",), ("name",))
    collapsed = collapse_loads(loads, rule)
    assert to_multiset(collapsed) == Counter([(1, 1, 0, None, None), (2, 2, 0, 50, 40)])
    assert_same_rows(merge(loads.limit(0), loads, rule), collapsed)
    assert_same_rows(merge(collapsed, loads, rule), collapsed)


def test_null_keys_never_match(spark):
    null_key_df = table(spark, COLUMNS, [(None, 1, 0, 10, 20), (None, 2, 0, 30, 40)])
    assert_same_rows(
        merge(null_key_df, null_key_df, RULE), null_key_df.union(null_key_df)
    )


def test_split_matches_returns_each_incoming_row_once(spark):
    incoming = table(spark, ["id"], [(1,), (1,), (2,), (None,)])
    matched, unmatched = split_matches(
        incoming, table(spark, ["id"], [(1,), (1,), (None,)]), ["id"]
    )
    assert (to_multiset(matched), to_multiset(unmatched)) == (
        {(1,): 2},
        {(2,): 1, (None,): 1},
    )
