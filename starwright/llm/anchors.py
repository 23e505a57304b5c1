"""Partition a corpus to co-locate identical byte windows, pruning those that cannot be duplicates.

A window's anchor (minimizer) is the minimum hash of its substrings of a third of its length.
Identical windows have the same anchor, so a window whose anchor occurs once in the corpus is
unique. Every other window gets its anchor's partition key, ``home``, derived from one of the
anchor's locations. Adjacent windows of a duplicated passage therefore share a partition key and are
shuffled as a single text segment.

A hot anchor would skew its partition. Its windows are repartitioned using the whole window as the
anchor, and those that are still hot are split into chunks whose copies can be deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwright.llm.arrays import (
    mark_group_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sort_with_order,
)
from starwright.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    unpack_responses,
    unpack_requests,
    build_requests,
    build_responses,
)
from starwright.llm.frames import stored
from starwright.llm.texts import (
    LOW_BYTE_MASKS,
    binary_column,
    uint64_windows,
    flatten_bytes,
)
from starwright.operators.skew import shuffle_partitions
from starwright.sources.scratch import Scratch

_SEGMENT_SCHEMA = "doc_id long, tiebreak long, block long, origin long, n_windows long, home long, text binary"
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("place", "<u4"), ("count", "u1")])
_ANCHOR_COUNT_DTYPE = np.dtype([("home", "<u4"), ("count", "u1")])
_HOT_ANCHOR_THRESHOLD = 32
_BYTES_PER_LOCATION = 1 << 13
_ANCHORS_PER_BUCKET = 1 << 20
_MEAN_PIECE, _LONGEST_PIECE = 128, 512
_CACHED_WINDOWS = 1 << 14
_UNIQUE, _UNDECIDED = -1, -2


def find_candidate_segments(
    blocks: DocumentBlocks, length: int, scratch: Scratch
) -> DataFrame:
    """Return ``text`` segments that cover each duplicated window of ``length`` bytes exactly once.

    Identical windows share the partition key ``home``. ``origin`` is a segment's offset in the text
    of its block.
    """
    anchor_length = length // 3 + 1
    n_buckets = blocks.buckets(_ANCHORS_PER_BUCKET * (length - anchor_length + 2) // 2)

    def request_counts(block: int, docs: pa.Table) -> pa.Table:
        return _AnchorRuns.of(
            block, _docs_to_segments(docs), length, anchor_length
        ).sightings(n_buckets)

    def split_block(block: int, docs: pa.Table, counts: pa.Table) -> pa.Table:
        return _AnchorRuns.of(
            block, _docs_to_segments(docs), length, anchor_length
        ).divided(counts, final=False)

    counts_df = stored(
        _count_anchors(blocks.map(request_counts, MESSAGE_SCHEMA)), scratch
    )
    segments_df = stored(blocks.meet(counts_df, split_block, _SEGMENT_SCHEMA), scratch)
    split_df = _split_skewed_segments(
        segments_df.filter(col("home") == _UNDECIDED), length, scratch
    )
    return segments_df.filter(col("home") != _UNDECIDED).unionByName(split_df)


def _split_skewed_segments(
    skewed_df: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    n_windows = skewed_df.agg(F.sum("n_windows")).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(skewed_df.sparkSession), n_windows // _ANCHORS_PER_BUCKET + 1
    )

    def build_runs(segments: pa.Table) -> _AnchorRuns:
        return _AnchorRuns.of(segments["block"][0].as_py(), segments, length, length)

    by_block = skewed_df.groupBy("block")
    requests_df = by_block.applyInArrow(
        lambda group: build_runs(group).sightings(n_buckets), MESSAGE_SCHEMA
    )
    cogrouped = by_block.cogroup(
        stored(_count_anchors(requests_df), scratch).groupBy("block")
    )
    split_df = cogrouped.applyInArrow(
        lambda group, counts: build_runs(group).divided(counts, final=True),
        _SEGMENT_SCHEMA,
    )
    return stored(split_df, scratch)


def _docs_to_segments(docs: pa.Table) -> pa.Table:
    return docs.append_column("origin", [flatten_bytes(docs["text"])[1][:-1]])


def _count_anchors(requests_df: DataFrame) -> DataFrame:
    """Return each requested anchor's count, capped at the hot threshold, and minimum location."""

    def count_bucket(messages: pa.Table) -> pa.Table:
        entries = unpack_requests(messages, _OCCURRENCE_DTYPE)
        anchors, order = sort_with_order(entries["anchor"])
        starts = np.flatnonzero(mark_group_starts(anchors))
        counts = np.add.reduceat(entries["count"][order], starts, dtype=np.int64)
        partition_keys = np.minimum.reduceat(entries["place"][order], starts) * (
            counts > 1
        )
        sizes = np.diff(starts, append=len(order))
        results = np.zeros(len(order), _ANCHOR_COUNT_DTYPE)
        results["home"][order] = np.repeat(partition_keys, sizes)
        results["count"][order] = np.repeat(
            np.minimum(counts, _HOT_ANCHOR_THRESHOLD), sizes
        )
        return build_responses(messages, _OCCURRENCE_DTYPE, results)

    return requests_df.groupBy("bucket").applyInArrow(count_bucket, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of windows sharing an anchor in a block's segments, from ``starts`` to ``ends``."""

    block: int
    stretches: pa.Table
    length: int
    reach: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, block: int, segments: pa.Table, length: int, anchor_length: int
    ) -> _AnchorRuns:
        data, offsets = flatten_bytes(segments["text"])
        minimizers = _compute_minimizers(data, length, anchor_length)
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.append(mark_group_starts(minimizers), True)
        is_boundary[offsets] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < start_limits[rows]
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid]
        max_span = length - anchor_length + 1
        return cls(
            block,
            segments,
            length,
            max_span,
            rows[is_valid],
            starts,
            ends,
            mix64(minimizers[starts]),
        )

    def sightings(self, n_buckets: int) -> pa.Table:
        order = np.argsort(self.anchors)
        group_starts = np.flatnonzero(mark_group_starts(self.anchors[order]))
        anchors = self.anchors[order[group_starts]]
        locations = self._origins(self.rows, self.starts) // _BYTES_PER_LOCATION
        location_hashes = mix64(locations + (self.block << 16)).astype("<u4")
        entries = np.zeros(len(group_starts), _OCCURRENCE_DTYPE)
        entries["anchor"] = anchors
        entries["place"] = np.minimum.reduceat(location_hashes[order], group_starts)
        entries["count"] = np.minimum(
            np.add.reduceat(self._weights()[order], group_starts), _HOT_ANCHOR_THRESHOLD
        )
        return build_requests(self.block, anchors, entries, n_buckets)

    def divided(self, anchor_counts: pa.Table, final: bool) -> pa.Table:
        """Merge adjacent runs with the same partition key into segments and drop unique runs."""
        responses = unpack_responses(anchor_counts, _ANCHOR_COUNT_DTYPE)
        inverse = np.unique(self.anchors, return_inverse=True)[1]
        counts = responses["count"][inverse]
        partition_keys = np.where(
            counts > 1, responses["home"][inverse].astype(np.int64), _UNIQUE
        )
        is_hot = counts >= _HOT_ANCHOR_THRESHOLD
        if final:
            is_start = mark_group_starts(partition_keys, is_hot, self.rows)
            is_start |= is_hot & (self.anchors % _MEAN_PIECE == 0)
            pos_in_chunk = concat_ranges(
                0, np.diff(np.flatnonzero(is_start), append=len(is_start))
            )
            is_start |= is_hot & (pos_in_chunk % _LONGEST_PIECE == 0)
        else:
            partition_keys[is_hot] = _UNDECIDED
            is_start = mark_group_starts(partition_keys, self.rows)
        first_runs = np.flatnonzero(is_start & (partition_keys != _UNIQUE))
        last_runs = np.flatnonzero(np.roll(is_start, -1) & (partition_keys != _UNIQUE))
        rows = self.rows[first_runs]
        starts = self.starts[first_runs]
        n_windows = self.ends[last_runs] - starts
        sizes = n_windows + self.length - 1
        data = flatten_bytes(self.stretches["text"])[0].tobytes()
        text = b"".join(
            data[pos : pos + size] for pos, size in zip(starts.tolist(), sizes.tolist())
        )
        return pa.table(
            {
                "doc_id": self.stretches["doc_id"].take(rows),
                "tiebreak": self.stretches["tiebreak"].take(rows),
                "block": np.full(len(rows), self.block),
                "origin": self._origins(rows, starts),
                "n_windows": n_windows,
                "home": partition_keys[first_runs],
                "text": binary_column(
                    np.frombuffer(text, np.uint8), lengths_to_offsets(sizes)
                ),
            }
        )

    def _origins(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        offsets = flatten_bytes(self.stretches["text"])[1]
        return (self.stretches["origin"].to_numpy() - offsets[:-1])[rows] + starts

    def _weights(self) -> np.ndarray:
        """Count a run twice if it may contain duplicates, like ``abababab`` under one anchor."""
        data = flatten_bytes(self.stretches["text"])[0]
        return 1 + _flag_possible_self_repeats(
            data, self.starts, self.ends, self.length, self.reach
        )


def _compute_minimizers(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Return the minimum ``anchor_length``-byte substring hash of the window at each offset."""
    chunks = uint64_windows(np.concatenate((data, np.zeros(length, np.uint8))))
    minimizers = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHED_WINDOWS):
        count = min(_CACHED_WINDOWS, len(data) - start)
        width = min(anchor_length, 8)
        hashes = mix64(
            chunks[start : start + count + length - width] & LOW_BYTE_MASKS[width]
        )
        while width < anchor_length:
            step = min(width, anchor_length - width)
            hashes = mix64(hashes[:-step]) + hashes[step:]
            width += step
        while width < length:
            step = min(width - anchor_length + 1, length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        minimizers[start : start + count] = hashes
    return minimizers


def _flag_possible_self_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, max_span: int
) -> np.ndarray:
    """Flag every run that contains two identical windows, allowing a few false positives.

    One anchor occurrence covers at most ``max_span`` windows. If two windows within that span are
    identical, the text between them is periodic, so the prefix of the run's last window also starts
    an earlier window.
    """
    prefixes = uint64_windows(data) & LOW_BYTE_MASKS[min(length - max_span + 1, 8)]
    end_deltas = np.diff(ends, prepend=0)
    matches = np.flatnonzero(
        prefixes[: end_deltas.sum()] == np.repeat(prefixes[ends - 1], end_deltas)
    )
    n_matches = np.searchsorted(matches, ends) - np.searchsorted(matches, starts)
    return (ends - starts > max_span) | (n_matches > 1)
