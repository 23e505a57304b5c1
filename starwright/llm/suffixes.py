"""Suffix arrays and longest common prefix (LCP) arrays for one task's bounded chunk of text."""

from __future__ import annotations

import numpy as np

from starwright.llm.arrays import mark_group_starts, concat_ranges, sort_with_order


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling.

    Symbols must be small non-negative integers. Returns the suffix start positions, with ties
    broken by position, and a mask marking the first row of each distinct prefix.
    """
    size = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        next_prefix_len = min(
            depth, prefix_len * max(2, (63 - size.bit_length()) // rank_bits)
        )
        keys = ranks.copy()
        for shift in range(prefix_len, next_prefix_len, prefix_len):
            shifted_ranks = ranks[min(shift, next_prefix_len - prefix_len) :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys, order = sort_with_order(keys)
        is_group_start = mark_group_starts(keys)
        if next_prefix_len == depth or is_group_start.all():
            return order, is_group_start
        ranks[order] = np.cumsum(is_group_start)
        prefix_len = next_prefix_len


def burrows_wheeler_transform(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of the bytes with an end sentinel appended.

    Rows are sorted by only ``depth`` symbols, which suffices for a backward search of that length.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffixes, _ = build_suffix_array(symbols, depth)
    return symbols[suffixes - 1], suffixes


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each row's suffix and the previous row's, capped at ``max_lcp``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Step ``n``
    left-extends the row intervals of substrings of length ``n`` by every preceding symbol. If an
    extended interval is the first to end at a row, that row's LCP is ``n``; only those intervals
    advance to the next step. Rows that remain unvisited have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_new_symbol = mark_group_starts(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last occurrences in an interval give the bounds of its extension.
        # Extended intervals are disjoint, so starts and ends stay aligned when sorted separately.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
