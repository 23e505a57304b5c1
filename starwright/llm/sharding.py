"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's name and scaling by
its subtree weight. The highest score wins, as in CRUSH straw buckets (Weil et al., 2006). A child's
score is independent of its siblings, so changing a weight only moves rows into or out of subtrees
that contain the change, never between two unaffected subtrees.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from starwright.operators.skew import shuffle_partitions

# Approximate cap on the lanes (salt buckets) used to number slots. Bounds the offsets broadcast.
_MAX_LANES = 1 << 17


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree that receives keys in proportion to its ``weight``."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves rows to the other shards there, because the region's total weight increases.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("two shards have the same number")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError("weights must be finite and not negative, and not all zero")

    parents, selected_idx = [()], lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in tree:
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
        nodes = sorted(+weights)
        children = {parent: [] for parent in parents}
        for i, node in enumerate(nodes):
            children[node[:-1]].append(i)
        node_names = lit(["/".join(map(str, node)) for node in nodes])
        node_weights = lit([float(weights[node]) for node in nodes])
        selected_idx = _select_child_by_straw(
            key, lit(list(children.values()))[selected_idx], node_names, node_weights
        )
        parents = nodes
    return lit([number for _, _, number in parents])[selected_idx]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and zero-based ``slot`` in it, in deterministic pseudo-random order.

    Rows with equal or null keys share a shard and are ordered by their other columns; exact
    duplicates get adjacent slots. Text content and length do not affect the shard. Existing
    ``shard`` or ``slot`` columns are replaced, others are kept, and empty input returns no rows.
    """
    aliases = [f"carried_{i}" for i in range(len(df.columns))]
    key_col = col(aliases[df.columns.index(key)])
    n_lanes = (
        min(4 * shuffle_partitions(df.sparkSession), _MAX_LANES) // max(len(tree), 1)
        + 1
    )
    # Salt each shard into lanes to number it in parallel. Hash the whole row to split hot keys.
    row_hash = xxhash64(*(col(name).cast("string") for name in aliases))
    sharded = df.toDF(*aliases).withColumns(
        {
            "shard": shard_for_key(key_col, tree),
            "digest": row_hash,
            "lane": pmod(row_hash, lit(n_lanes)),
        }
    )
    cumulative_window = Window.partitionBy("shard").orderBy("lane")
    offsets = (
        sharded.groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            (F.sum("count").over(cumulative_window) - col("count")).alias("offset"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("digest", key_col)
    )
    passthrough_cols = [
        pair
        for pair in zip(aliases, df.columns)
        if pair[1].lower() not in ("shard", "slot")
    ]
    return sharded.join(broadcast(offsets), ["shard", "lane"], "left").select(
        *(col(name).alias(original) for name, original in passthrough_cols),
        "shard",
        (col("offset") + rank - 1).alias("slot"),
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(df, tree, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _select_child_by_straw(
    key: Column, children: Column, names: Column, weights: Column
) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(names[child], key), 11) + 1) / float(
            1 << 53
        )
        return struct(
            (log(uniform) / weights[child]).alias("length"), child.alias("child")
        )

    return array_max(transform(children, score_child))["child"]
