"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

To avoid building a corpus-wide suffix array, ``anchors`` partitions the text so that identical
windows land in the same shard of about 1 MB. Each shard's longest common prefix (LCP) array is
computed breadth-first from its Burrows-Wheeler transform, capped at the minimum match length.
Suffixes that share a prefix of that length are duplicates, and only the first occurrence is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from starwright.llm.anchors import find_candidate_segments
from starwright.llm.arrays import interval_mask, lengths_to_offsets, find_runs
from starwright.llm.blocks import store_blocks
from starwright.llm.frames import repartition_and_group, stored, select_texts
from starwright.llm.suffixes import burrows_wheeler_transform, build_lcp_array
from starwright.llm.texts import binary_column, flatten_bytes
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import Scratch

_BLOCK_BYTES = 2 << 20
_SHARD_BYTES = 1 << 20
_CORPUS_ORDER = ("doc_id", "tiebreak", "block", "origin")
_WINDOWS = "block long, origin long, n_windows long"
_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, scratch: Scratch | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, either in
    the same document or in one with a lower id. Matches never cross document boundaries. A span may
    split a multibyte character, so ``kept`` is binary. Null ids sort first and ties on id are
    broken by a hash of the text, so one copy of a duplicated row is preserved. Null text is treated
    as empty, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    scratch = scratch or Scratch(docs.sparkSession)
    texts = select_texts(docs).withColumn("tiebreak", xxhash64("text"))
    blocks = store_blocks(texts, _BLOCK_BYTES, scratch)

    def deduplicate_block(block_id: int, docs: pa.Table, windows: pa.Table) -> pa.Table:
        return _remove_duplicate_windows(docs, windows, min_bytes)

    with Scratch(docs.sparkSession) as temp_scratch:
        segments = find_candidate_segments(blocks, min_bytes, temp_scratch)
        candidates = segments.select(
            "block", "origin", "n_windows", lit(False).alias("earliest")
        )
        first_occurrences = _find_first_occurrences(segments, min_bytes).withColumn(
            "earliest", lit(True)
        )
        windows = stored(candidates.unionByName(first_occurrences), scratch)
    return blocks.meet(windows, deduplicate_block, _RESULT)


def _find_first_occurrences(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows that are the first occurrence of their substring."""
    n_bytes = segments.agg(F.sum(col("n_windows") + min_bytes)).first()[0] or 0
    n_shards = max(
        shuffle_partitions(segments.sparkSession), n_bytes // _SHARD_BYTES + 1
    )
    # Deduplicate segments before repartitioning: only the earliest can contain a first occurrence.
    deduplicated = segments.groupBy("home", "text").agg(
        F.min(struct(*_CORPUS_ORDER)).alias("first")
    )
    sharded = deduplicated.select(
        "first.*", "text", pmod("home", lit(n_shards)).alias("shard")
    )
    return repartition_and_group(sharded, "shard").applyInArrow(
        lambda shard: _find_first_occurrences_in_shard(shard, min_bytes), _WINDOWS
    )


def _find_first_occurrences_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    sort_keys = [(name, "ascending") for name in _CORPUS_ORDER]
    shard = shard.append_column("has_id", pc.is_valid(shard["doc_id"]))
    shard = shard.sort_by([("has_id", "ascending"), *sort_keys])
    data, offsets = flatten_bytes(shard["text"])
    bwt, suffixes = burrows_wheeler_transform(data, min_bytes)
    group_starts = np.flatnonzero(build_lcp_array(bwt, min_bytes) < min_bytes)

    is_window = interval_mask(len(suffixes), offsets[:-1], offsets[1:] - min_bytes + 1)
    is_first = np.zeros(len(suffixes), bool)
    window_starts = np.where(is_window[suffixes], suffixes, len(data))
    is_first[np.minimum.reduceat(window_starts, group_starts)] = True
    starts, ends = find_runs(is_first & is_window, breaks=offsets)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    origins = shard["origin"].to_numpy()[rows] + starts - offsets[rows]
    return pa.table(
        {
            "block": shard["block"].take(rows),
            "origin": origins,
            "n_windows": ends - starts,
        }
    )


def _remove_duplicate_windows(
    docs: pa.Table, windows: pa.Table, min_bytes: int
) -> pa.Table:
    data, offsets = flatten_bytes(docs["text"])
    run_starts = windows["origin"].to_numpy()
    is_first = windows["earliest"].to_numpy()
    run_ends = run_starts + windows["n_windows"].to_numpy()
    is_candidate = interval_mask(len(data), run_starts, run_ends)
    starts, ends = find_runs(
        is_candidate
        & ~interval_mask(len(data), run_starts[is_first], run_ends[is_first])
    )
    is_removed = interval_mask(len(data), starts, ends + min_bytes - 1)

    starts, ends = find_runs(is_removed, breaks=offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": binary_column(
                data[~is_removed],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
