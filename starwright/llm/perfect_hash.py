"""One shard of a table that maps 128-bit keys to counts without storing the keys.

The minimal perfect hash uses the cascaded bit arrays of Limasset et al. (2017): each level places
the keys that do not collide and passes the rest to the next level. A key's slot is the rank of its
bit (the number of set bits before it), so ``n`` keys map to exactly the slots 0 to ``n - 1``, using
about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starwright.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u4",
    "counts": "<u4",
}
SHARD_COLUMNS = ", ".join(f"{name} binary" for name in _ARRAY_TYPES)
MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class CountShard:
    """A minimal perfect hash function, with a key fingerprint and a count for each slot."""

    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> CountShard:
        """Build a shard from distinct keys, given as their high and low 64 bits."""
        levels, pending = [], np.arange(len(high))
        while len(pending) or not levels:
            size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _hash_positions(high[pending], low[pending], len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        shard = cls(
            np.array(list(map(len, levels))), bits, *np.zeros((2, len(high)), "<u4")
        )
        slots = shard.slots(high, low)
        shard.fingerprints[slots] = low.astype("<u4")
        shard.counts[slots] = np.minimum(counts, MAX_COUNT)
        return shard

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> CountShard:
        return cls(
            *(np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items())
        )

    def to_row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in _ARRAY_TYPES}

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key that was not indexed maps to another key's slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word, bit = np.divmod(
                start + _hash_positions(high[pending], low[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self.bits[word] & mask) > 0
            rank = word_ranks[word] + np.bitwise_count(
                self.bits[word] & (mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots

    def probe(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if it has no slot or its fingerprint does not match."""
        slots = self.slots(high, low)
        matched = np.flatnonzero(slots >= 0)
        matched = matched[
            self.fingerprints[slots[matched]] == low[matched].astype("<u4")
        ]
        counts = np.zeros(len(high), "<u4")
        counts[matched] = self.counts[slots[matched]]
        return counts


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(high ^ mix64(low + np.uint64(level))) % np.uint64(size)).astype(
        np.int64
    )
