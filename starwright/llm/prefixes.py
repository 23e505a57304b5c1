"""Set similarity join of two tiles of shingle sets, using prefix filtering and exact verification.

Under any global ordering, two sufficiently similar sets share a shingle in their prefixes. Each
additional ordering therefore prunes candidates without false negatives (Rong et al., 2013). Every
ordering here starts with the shingles that occur in only one set. The first sorts the remaining
shingles by ascending frequency, and the others by differently seeded hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starwright.llm.arrays import mix64, segment_ids, concat_ranges
from starwright.llm.texts import flatten_bytes

_MATRIX_COLUMNS = 2048


def probing_prefix_length(size, n_shared, percent: int):
    """Return the number of shared shingles in the prefix needed to match a set of any size."""
    return n_shared - (percent * size + 99) // 100 + 1


def indexing_prefix_length(size, n_shared, percent: int):
    """Return the shorter prefix length that suffices for the smaller set of a pair."""
    return n_shared - (2 * percent * size + 99 + percent) // (100 + percent) + 1


@dataclass(frozen=True)
class Tile:
    """A batch of sets: full ``sizes``, concatenated shared ``shingles`` and their ``counts``."""

    sizes: np.ndarray
    counts: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sets: pa.Table) -> Tile:
        data, offsets = flatten_bytes(sets["shared"])
        return cls(sets["size"].to_numpy(), np.diff(offsets) // 8, data.view(np.uint64))

    def reordered(self, seed: int) -> Tile:
        hash_order = np.argsort(mix64(self.shingles + np.uint64(seed)))
        set_ids = segment_ids(self.counts).astype(np.min_scalar_type(len(self.counts)))
        order = hash_order[np.argsort(set_ids[hash_order], kind="stable")]
        return Tile(self.sizes, self.counts, self.shingles[order])

    def heads(self, lengths: np.ndarray) -> Tile:
        lengths = np.maximum(lengths, 0)
        starts = np.cumsum(self.counts) - self.counts
        return Tile(self.sizes, lengths, self.shingles[concat_ranges(starts, lengths)])

    def prefixes(self, percent: int) -> Tile:
        return self.heads(probing_prefix_length(self.sizes, self.counts, percent))


def find_similar_pairs(
    left: Tile, right: Tile, pair_mask: np.ndarray, percent: int, n_orders: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and overlap of each similar pair in ``pair_mask``."""
    total_sizes = np.add.outer(left.sizes, right.sizes)

    def meets_jaccard_threshold(overlaps: np.ndarray) -> np.ndarray:
        return (100 + percent) * overlaps >= percent * total_sizes

    candidates = pair_mask & meets_jaccard_threshold(
        np.minimum.outer(left.counts, right.counts)
    )
    for seed in range(n_orders):
        left, right = _prune_to_candidates(left, right, candidates)
        if seed:
            left = left.reordered(seed)
            right = right.reordered(seed)
        candidates &= _overlaps(left.prefixes(percent), right.prefixes(percent)) > 0
    overlaps = _overlaps(*_prune_to_candidates(left, right, candidates))
    pairs = np.nonzero(candidates & meets_jaccard_threshold(overlaps))
    return *pairs, overlaps[pairs]


def _prune_to_candidates(
    left: Tile, right: Tile, candidates: np.ndarray
) -> tuple[Tile, Tile]:
    """Drop the shingles of sets that are not in any candidate pair."""
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    return left.heads(left.counts * left_mask), right.heads(right.counts * right_mask)


def _overlaps(left: Tile, right: Tile) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying incidence matrices."""
    common = np.intersect1d(left.shingles, right.shingles)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if not len(common):
        return overlaps

    def iter_incidence_matrices(tile: Tile):
        columns = np.searchsorted(common[:-1], tile.shingles)
        found = common[columns] == tile.shingles
        rows = segment_ids(tile.counts)[found]
        chunk_ids, columns = np.divmod(columns[found], _MATRIX_COLUMNS)
        for chunk_id in range((len(common) - 1) // _MATRIX_COLUMNS + 1):
            matrix = np.zeros(
                (len(tile.sizes), min(len(common), _MATRIX_COLUMNS)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix

    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps
