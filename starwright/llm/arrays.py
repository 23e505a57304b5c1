"""NumPy idioms for hashes and ragged data, used inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 bits, one to one."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of segments starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of a row of segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each that differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(
    marked: np.ndarray, breaks: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values that cross none of the ``breaks``."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[breaks] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any of the half-open intervals."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and the stable permutation that sorts them."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their index packed in is several times faster than an indirect sort.
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def sliding_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segment, start and length of windows that cover every segment that is not empty.

    A segment's last window ends where it does, and only a segment under ``size`` has a shorter one.
    """
    lengths = np.diff(offsets)
    slack = np.maximum(lengths - size, 0)
    counts = np.where(lengths > 0, -(-slack // stride) + 1, 0)
    segments = segment_ids(counts)
    starts = offsets[segments] + np.minimum(
        concat_ranges(0, counts) * stride, slack[segments]
    )
    return segments, starts, np.minimum(lengths, size)[segments]


class KeyIndex:
    """Finds well-mixed 64-bit keys in a list of distinct ones, faster than a binary search."""

    def __init__(self, sorted_keys: np.ndarray):
        self.size = len(sorted_keys)
        self._shift = 62 - self.size.bit_length()
        self._keys = np.append(sorted_keys, np.uint64(2**64 - 1))
        slots = (sorted_keys >> self._shift).astype(np.int64)
        self._first = lengths_to_offsets(
            np.bincount(slots, minlength=1 << 64 - self._shift)
        ).astype("i4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the list; ``size`` for a key that is not in it."""
        at = self._first[(keys >> self._shift).view(np.int64)]
        behind = np.flatnonzero(self._keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < keys[behind]]
        return np.where(self._keys[at] == keys, at, np.int32(self.size))
