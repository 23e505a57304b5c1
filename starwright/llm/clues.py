"""Candidate generation: find every passage whose context could contain a leaked benchmark item.

These filters test necessary conditions, so they only prune pairs that ``matching`` would reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starwright.llm.arrays import (
    KeyIndex,
    mark_group_starts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sliding_windows,
    sort_with_order,
)
from starwright.llm.latent import PASSAGE_WORDS, Passages, words_to_terms
from starwright.llm.matching import LeakThresholds

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_HITS_AT_ONCE = 1 << 18
# Answers are looked up by suffix, since each distinct n-gram length costs a pass over the words.
_ENDING_WORDS = 3


def get_context_bounds(
    passages: Passages, passage_ids: np.ndarray, radius: np.ndarray
) -> tuple:
    """Return start and end offsets of passages padded by ``radius`` words, clipped to each text."""
    rows = passages.rows[passage_ids]
    starts = passages.starts[passage_ids]
    context_starts = np.maximum(starts - radius, passages.offsets[rows])
    return context_starts, np.minimum(
        starts + PASSAGE_WORDS + radius, passages.offsets[rows + 1]
    )


class CandidateIndex:
    """Inverted index from hashed ``keys`` to ``items``, with a minimum hit count per item."""

    def __init__(self, items: np.ndarray, keys: np.ndarray, min_hits: np.ndarray):
        unique_keys, key_ids = np.unique(keys, return_inverse=True)
        self._index = KeyIndex(unique_keys)
        self._needed = min_hits
        self._items, self._ids = np.divmod(
            np.unique(items * len(keys) + key_ids), max(len(keys), 1)
        )

    def near(
        self, passages: Passages, keys: np.ndarray, radius: np.ndarray
    ) -> PairBatches:
        """Yield batches of (passage, item) pairs with enough hits within ``radius``.

        ``keys`` holds one key per word position.
        """
        key_ids = self._index.find(keys)
        positions = np.flatnonzero(key_ids < self._index.size)
        key_ids, order = sort_with_order(key_ids[positions])
        positions = positions[order]
        offsets = lengths_to_offsets(np.bincount(key_ids, minlength=self._index.size))
        counts = np.diff(offsets)[self._ids]
        # Process items in batches to bound memory, however many of them share a key.
        item_starts = np.flatnonzero(mark_group_starts(self._items))
        bounds = [
            *item_starts[
                mark_group_starts(
                    lengths_to_offsets(counts)[item_starts] // _HITS_AT_ONCE
                )
            ],
            len(counts),
        ]
        for batch in map(slice, bounds, bounds[1:]):
            hits = np.repeat(self._items[batch] << 32, counts[batch])
            hits |= positions[concat_ranges(offsets[self._ids[batch]], counts[batch])]
            hits.sort()
            yield self._crowded(passages, hits >> 32, hits & 0xFFFFFFFF, radius)

    def _crowded(
        self,
        passages: Passages,
        items: np.ndarray,
        positions: np.ndarray,
        radius: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (passage, item) pairs whose context has the item's minimum hit count."""
        last_hit = np.arange(len(items)) + self._needed[items] - 1
        ends = positions.take(last_hit, mode="clip")
        in_window = (last_hit < len(items)) & (
            items.take(last_hit, mode="clip") == items
        )
        in_window &= ends - positions < PASSAGE_WORDS + 2 * radius[items]
        items = items[in_window]
        positions = positions[in_window]
        ends = ends[in_window]

        rows = np.searchsorted(passages.offsets, [positions, ends], "right")
        lower = np.maximum(
            ends + 1 - PASSAGE_WORDS - radius[items], passages.offsets[rows[1] - 1]
        )
        upper = np.minimum(positions + 1 + radius[items], passages.offsets[rows[0]])
        start, stop = np.searchsorted(passages.starts, [lower, upper])
        start = np.where(
            mark_group_starts(items), start, np.maximum(start, np.roll(stop, 1))
        )
        counts = np.maximum(stop - start, 0)
        return concat_ranges(start, counts), np.repeat(items, counts)


class ParaphraseMatcher:
    """Finds candidates by word overlap, with a separate threshold when the answer is nearby."""

    def __init__(
        self,
        items: Passages,
        answers: list[list],
        idf: np.ndarray,
        thresholds: LeakThresholds,
    ):
        self._alone = _build_rare_word_index(
            items, idf, thresholds.overlap, thresholds.min_words
        )
        self._answered = _build_rare_word_index(
            items, idf, thresholds.overlap_with_answer, thresholds.min_words
        )
        suffixes = [answer[-_ENDING_WORDS:] for answer in answers]
        keys = np.array([sum(suffix) % 2**64 for suffix in suffixes], np.uint64)
        unique_keys, self._ending_of = np.unique(keys, return_inverse=True)
        self._endings = KeyIndex(unique_keys)
        self._lengths = set(map(len, suffixes)) - {0}

    def near(self, passages: Passages, radius: np.ndarray) -> PairBatches:
        yield from self._alone.near(passages, passages.words, radius)
        suffix_hits = self._endings_in(passages.words)
        for passage_ids, items in self._answered.near(passages, passages.words, radius):
            bounds = np.array(get_context_bounds(passages, passage_ids, radius[items]))
            start, stop = np.searchsorted(
                suffix_hits, self._ending_of[items] << 32 | bounds
            )
            yield passage_ids[start < stop], items[start < stop]

    def _endings_in(self, words: np.ndarray) -> np.ndarray:
        """Return sorted answer suffix hits, each a (suffix id, position) packed into an int64."""
        hits = [np.zeros(0, np.int64)]
        for length in self._lengths:
            suffix_ids = self._endings.find(_hash_ngrams(words, length))
            positions = np.flatnonzero(suffix_ids < self._endings.size)
            hits.append(suffix_ids[positions].astype(np.int64) << 32 | positions)
        return np.sort(np.concatenate(hits))


class NgramMatcher:
    """Finds an item's word n-grams at any offset. Items under ``n`` words are matched whole."""

    def __init__(self, items: Passages, n: int):
        item_indices, starts, lengths = sliding_windows(items.offsets, max(n, 1), 1)
        min_hits = np.ones(len(items.offsets) - 1, np.int64)
        self._by_length: dict[int, CandidateIndex] = {}
        for size in np.unique(lengths).tolist():
            keys = _hash_ngrams(items.words, size)[starts[lengths == size]]
            self._by_length[size] = CandidateIndex(
                item_indices[lengths == size], keys, min_hits
            )

    def near(self, passages: Passages, radius: np.ndarray) -> PairBatches:
        for length, index in self._by_length.items():
            yield from index.near(
                passages, _hash_ngrams(passages.words, length), radius
            )


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Return an order-insensitive hash of each word n-gram. ``matching`` verifies word order."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    return prefix_sums[n:] - prefix_sums[:-n]


def _build_rare_word_index(
    items: Passages, idf: np.ndarray, min_overlap: float, min_words: int
) -> CandidateIndex:
    """Index each item by its rarer words, lowering its minimum hit count accordingly.

    A text with ``n`` of an item's words has at least ``n - c`` outside the ``c`` most common ones.
    This holds for any ``c``; skipping up to two thirds of ``n`` only saves lookups.
    """
    sizes = np.diff(items.offsets)
    min_hits = np.maximum(
        np.ceil(min_overlap * sizes - 1e-6), max(min_words, 1)
    ).astype(np.int64)
    item_indices = segment_ids(sizes)
    words = items.words[
        np.lexsort((items.words, idf[words_to_terms(items.words)], item_indices))
    ]
    starts = np.flatnonzero(mark_group_starts(item_indices, words))
    counts = np.diff(starts, append=len(words))
    item_indices = item_indices[starts]
    words = words[starts]
    is_common = (
        starts + counts - items.offsets[item_indices] <= 2 * min_hits[item_indices] // 3
    )
    is_indexed = ~is_common & (min_hits <= sizes)[item_indices]
    np.subtract.at(min_hits, item_indices[is_common], counts[is_common])
    return CandidateIndex(item_indices[is_indexed], words[is_indexed], min_hits)
