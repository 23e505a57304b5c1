"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Identical shingle sets are deduplicated first. Each prefix shingle then selects the most typical set
containing it as a pivot, and every set is assigned to the bucket (``circle``) of each pivot its
prefix selects. Similar sets share a prefix shingle and therefore a bucket, so a large group of near
duplicates produces a few buckets instead of millions of pairs. Buckets are split into tiles, which
``prefixes`` filters under several orderings and verifies. Shingles are compared by 64-bit hash.

To find groups, sets are first compared only with their bucket's pivot. This connects most of them,
so the second pass only compares pairs that are still in different components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starwright.llm.arrays import segment_ids, concat_ranges
from starwright.llm.blocks import DocumentBlocks, store_blocks
from starwright.llm.frames import (
    repartition_and_group,
    stored,
    select_texts,
    prepare_documents,
)
from starwright.llm.prefixes import Tile, indexing_prefix_length, find_similar_pairs
from starwright.llm.shingles import make_row_ids, build_shingle_sets
from starwright.llm.texts import MAX_BATCH_ROWS
from starwright.operators.components import connected_components
from starwright.operators.lookup import lookup
from starwright.sources.scratch import Scratch

_BLOCK_BYTES = 2 << 20
# Approximate tile capacity in shingles and in sets; whichever limit is reached first applies.
_TILE_SHINGLES, _TILE_SETS = 1 << 19, 1 << 10
_LINKS = "set long, other long, overlap long, n_union long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: the shingle size in ``words`` and the Jaccard threshold ``percent``."""

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and orders must be positive, and percent from 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a
    single shingle; a null or blank text has none and never matches. Repeated rows count as
    duplicates, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input returns no rows.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as temp_scratch:
        join = _SimilarityJoin(
            store_blocks(select_texts(docs), _BLOCK_BYTES, temp_scratch),
            config,
            temp_scratch,
        )
        groups = join.groups().select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )
        return stored(groups, scratch)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Keep one lowest-id row per group from ``find_near_duplicate_groups``, with all columns."""
    scratch = scratch or Scratch(docs.sparkSession)
    rows = prepare_documents(docs)
    blocks = store_blocks(rows, _BLOCK_BYTES, scratch)
    with Scratch(docs.sparkSession) as temp_scratch:
        duplicates = (
            _SimilarityJoin(blocks, config, temp_scratch)
            .groups()
            .filter(col("row") != col("first.row"))
        )
        duplicates = stored(
            duplicates.selectExpr(f"row div {MAX_BATCH_ROWS} AS block", "row"), scratch
        )

    def drop_block_duplicates(
        block_id: int, docs: pa.Table, duplicates: pa.Table
    ) -> pa.Table:
        return docs.filter(
            ~np.isin(make_row_ids(block_id, docs), duplicates["row"].to_numpy())
        )

    return blocks.meet(duplicates, drop_block_duplicates, rows.schema).toDF(
        *docs.columns
    )


def similarity_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    scratch: Scratch | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the document-to-set mapping.

    Edges have ``set``, ``other`` and ``jaccard``, with ``set < other``. The mapping has ``doc_id``
    and ``set``. Null, blank and repeated rows are handled as in ``find_near_duplicate_groups``.
    Unlike groups, edges can grow quadratically with the number of near duplicates.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    join = _SimilarityJoin(
        store_blocks(select_texts(docs), _BLOCK_BYTES, scratch), config, scratch
    )
    assignments = join.seats.withColumn("group", col("set"))
    edges = join.compare(assignments, lit(True), spanning=False).filter(
        col("set") < col("other")
    )
    jaccard = (col("overlap") / col("n_union")).alias("jaccard")
    return edges.select("set", "other", jaccard).distinct(), join.members.select(
        "doc_id", "set"
    )


class _SimilarityJoin:
    """Maps documents (``members``) to distinct ``sets`` and assigns sets to buckets (``seats``)."""

    def __init__(
        self, blocks: DocumentBlocks, config: SimilarityConfig, scratch: Scratch
    ):
        self._similarity, self._scratch = config, scratch
        shingle_sets = build_shingle_sets(blocks, config.words, config.percent, scratch)
        candidates = shingle_sets.filter(col("digest").isNotNull())
        set_aggs = (first(name).alias(name) for name in ("size", "rarity", "shared"))
        distinct_sets = candidates.groupBy("digest").agg(
            F.min("row").alias("set"), *set_aggs
        )
        self.sets = stored(distinct_sets, scratch)

        member_cols = ["row", "doc_id", "size"]
        singletons = shingle_sets.filter(col("digest").isNull()).select(
            *member_cols, col("row").alias("set")
        )
        set_ids = self.sets.select("digest", "set")
        candidate_members = lookup(
            candidates.select(*member_cols, "digest"), set_ids, "digest"
        )
        self.members = singletons.unionByName(candidate_members.drop("digest"))
        self.seats = self._seats()

    def groups(self) -> DataFrame:
        """Return the members, each with its group's canonical document in ``first``."""
        initial_df = self.seats.withColumn("group", col("set"))
        pivot_components = self._connect(
            self.compare(initial_df, col("set") == col("circle"))
        )
        assignments = _remap_to_components(
            initial_df, pivot_components, "group"
        ).withColumn("centre", col("circle"))
        assignments = stored(
            _remap_to_components(assignments, pivot_components, "centre"), self._scratch
        )
        merged_components = self._connect(
            self.compare(assignments, col("group") != col("centre"))
        )

        members = _remap_to_components(
            _remap_to_components(self.members, pivot_components, "set"),
            merged_components,
            "set",
        )
        doc_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row")
        members = stored(members, self._scratch)
        canonical_docs = members.groupBy("set").agg(
            F.min(doc_key).alias("first"), count("*").alias("copies")
        )
        canonical_docs = stored(
            canonical_docs.filter(col("copies") > 1).drop("copies"), self._scratch
        )
        return lookup(members, canonical_docs, "set").withColumn(
            "first", coalesce("first", doc_key)
        )

    def compare(
        self, assignments: DataFrame, is_probe: Column, spanning: bool = True
    ) -> DataFrame:
        """Compare ``is_probe`` rows with the rest of their bucket and return edges between groups.

        With ``spanning``, each tile pair emits only the edges needed to connect those groups.
        """
        weight, config = col("weight"), self._similarity
        tile_counts = assignments.groupBy("circle").agg(
            ceil(F.sum(when(is_probe, weight))).alias("rows"),
            ceil(F.sum(weight)).alias("columns"),
            (F.min("group") < F.max("group")).alias("divided"),
        )
        tile_counts = stored(
            tile_counts.filter("divided").drop("divided"), self._scratch
        )
        candidates = lookup(assignments, tile_counts, "circle", "inner")
        candidates = candidates.join(self.sets.select("set", "size", "shared"), "set")

        def group_by_tile(rows: DataFrame, hash_axis: str, replicate_axis: str):
            coordinates = {
                hash_axis: pmod(xxhash64("set"), hash_axis),
                replicate_axis: explode(sequence(lit(0), col(replicate_axis) - 1)),
            }
            tile_cols = (coordinates[name].alias(name) for name in ("rows", "columns"))
            tiled_df = rows.select("circle", *tile_cols, "group", "size", "shared")
            # Both sides derive from one DataFrame, so re-alias to avoid ambiguous column references.
            return repartition_and_group(
                tiled_df.toDF(*tiled_df.columns), "circle", "rows", "columns"
            )

        def find_edges(left: pa.Table, right: pa.Table) -> pa.Table:
            return _find_similarity_edges(left, right, config, spanning)

        probe_tiles = group_by_tile(candidates.filter(is_probe), "rows", "columns")
        tile_pairs = probe_tiles.cogroup(group_by_tile(candidates, "columns", "rows"))
        return tile_pairs.applyInArrow(find_edges, _LINKS)

    def _seats(self) -> DataFrame:
        percent = self._similarity.percent
        postings = self.sets.mapInArrow(
            lambda batches: (
                _build_prefix_postings(batch, percent) for batch in batches
            ),
            "shingle long, set long, rarity long, weight double, indexed boolean",
        )
        postings = stored(postings, self._scratch)
        pivot = F.min(when(col("indexed"), struct("rarity", "set")))["set"]
        shingle_pivots = postings.groupBy("shingle").agg(
            when(count("*") > 1, pivot).alias("circle")
        )
        shingle_pivots = stored(
            shingle_pivots.filter(col("circle").isNotNull()), self._scratch
        )
        assignments = lookup(postings, shingle_pivots, "shingle", "inner").select(
            "circle", "set", "weight"
        )
        return stored(assignments.distinct(), self._scratch)

    def _connect(self, edges: DataFrame) -> DataFrame:
        endpoints = greatest("set", "other").alias("node"), least("set", "other").alias(
            "parent"
        )
        return connected_components(edges.select(*endpoints).distinct(), self._scratch)


def _remap_to_components(
    rows: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    parents = components.withColumnRenamed("node", column)
    joined_df = lookup(rows, parents, column)
    return joined_df.withColumn(column, coalesce("parent", column)).drop("parent")


def _build_prefix_postings(sets: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Return one posting per prefix shingle of each set, in ascending frequency order."""
    tile = Tile.of(sets)
    prefixes = tile.prefixes(percent)
    rows = segment_ids(prefixes.counts)
    n_indexed = indexing_prefix_length(tile.sizes, tile.counts, percent)
    return pa.record_batch(
        {
            "shingle": prefixes.shingles.view(np.int64),
            "set": sets["set"].take(rows),
            "rarity": sets["rarity"].take(rows),
            "weight": np.clip(tile.counts / _TILE_SHINGLES, 1 / _TILE_SETS, 1)[rows],
            "indexed": concat_ranges(0, prefixes.counts) < n_indexed[rows],
        }
    )


def _find_similarity_edges(
    left: pa.Table, right: pa.Table, config: SimilarityConfig, spanning: bool
) -> pa.Table:
    src = left["group"].to_numpy()
    dst = right["group"].to_numpy()
    left = Tile.of(left)
    right = Tile.of(right)
    is_cross_group = src[:, None] != dst
    rows, columns, overlaps = find_similar_pairs(
        left, right, is_cross_group, config.percent, config.orders
    )
    unions = left.sizes[rows] + right.sizes[columns] - overlaps
    if spanning:
        src, dst = _to_star_edges(src[rows], dst[columns])
        overlaps = unions = pa.nulls(len(src), pa.int64())
    else:
        src, dst = src[rows], dst[columns]
    return pa.table({"set": src, "other": dst, "overlap": overlaps, "n_union": unions})


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the lowest node in its connected component."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[parents[has_parent]]
