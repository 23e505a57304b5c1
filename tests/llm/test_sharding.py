from __future__ import annotations

from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, when

from starwright.llm import queries
from starwright.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_colliding_columns,
    write_corpus,
)
from tests.support import to_multiset, get_max_partition_rows

NUM_KEYS = 40_000


def count_shard_transitions(spark, old_tree, new_tree) -> Counter:
    return to_multiset(
        spark.range(NUM_KEYS).select(
            *(shard_for_key(col("id"), tree) for tree in (old_tree, new_tree))
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 4) for shard in build_uniform_tree(14)]
    counts = count_shard_transitions(spark, tree, tree[::-1])
    total_weight = sum(shard.weight for shard in tree)
    for shard in tree:
        expected = NUM_KEYS * shard.weight / total_weight
        assert counts[shard.number, shard.number] == pytest.approx(expected, rel=0.08)


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    tree = build_uniform_tree(16)
    transitions = [
        pair
        for pair in count_shard_transitions(
            spark, tree, [replace(tree[0], weight=3), *tree[1:]]
        )
    ]
    for old_shard, new_shard in (pair for pair in transitions if pair[0] != pair[1]):
        # The reweighted shard's region contains shards 0-7, and its rack contains shards 0-3.
        assert new_shard < (8 if old_shard >= 8 else 4 if old_shard >= 4 else 1)


def test_report_has_contiguous_slots_and_rebalances_only_to_new_shard(spark, tmp_path):
    docs = [*((n, "é" * (n % 7)) for n in range(600)), *EDGE_CASE_DOCUMENTS]
    rows = queries.document_shards(spark, write_corpus(tmp_path, docs)).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in encoded_docs
    )
    assert Counter(row[:4] for row in rows) == expected
    for shard in range(16):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_assignment_is_independent_of_partitioning_and_preserves_colliding_columns(
    spark,
):
    single_partition_df, multi_partition_df = (
        assign_shards(
            with_colliding_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS, n)),
            build_uniform_tree(3),
        )
        for n in (1, 5)
    )
    assert single_partition_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "shard",
        "slot",
    ]
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)
    assert (
        assign_shards(single_partition_df, build_uniform_tree(3)).columns
        == single_partition_df.columns
    )
    assert assign_shards(
        create_documents_df(spark, []), build_uniform_tree(3)
    ).isEmpty()


def test_slot_assignment_spreads_hot_key_across_tasks(wide_cluster):
    skewed_df = wide_cluster.range(NUM_KEYS).withColumn(
        "doc_id", when(col("id") % 3 > 0, col("id"))
    )
    sharded_df = assign_shards(skewed_df, build_uniform_tree(4))
    assert get_max_partition_rows(sharded_df.filter("slot >= 0")) < NUM_KEYS / 6


def test_shards_are_written_as_partitions(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n, str(n)) for n in range(100)])
    tree = build_uniform_tree(4)
    write_shards(docs_df, tree, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert to_multiset(written_df) == to_multiset(assign_shards(docs_df, tree))


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, -1)], [Shard("a", "a", 0)] * 2]
)
def test_invalid_trees_are_rejected(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)
