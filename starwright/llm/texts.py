"""Read Arrow text columns as bytes and words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

MAX_BATCH_ROWS = 1 << 16
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    max_size: int,
    column: str = "text",
    size_fn=pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so each slice's ``column`` totals at most ``max_size``, plus one row."""
    for batch in batches:
        lengths = size_fn(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        targets = np.linspace(
            0, offsets[-1], offsets[-1] // max_size + 1, endpoint=False
        )
        row_limit_splits = np.append(
            np.arange(0, len(lengths), MAX_BATCH_ROWS), len(lengths)
        )
        split_points = np.union1d(np.searchsorted(offsets, targets), row_limit_splits)
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the raw bytes of consecutive slices of ``values``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
    return column.cast(pa.binary())


def dense_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's id and a representative index per id."""
    encoded = pc.dictionary_encode(pa.array(values))
    ids = encoded.indices.to_numpy()
    representative_idx = np.empty(len(encoded.dictionary), np.int64)
    representative_idx[ids] = np.arange(len(ids))
    return ids, representative_idx


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = uint64_windows(self.data)
        hashes = chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(self.lengths > 8)
        if len(long_word_idx):
            n_tail_chunks = (self.lengths[long_word_idx] - 1) // 8
            tail_offsets = 8 * concat_ranges(1, n_tail_chunks)
            tails = chunks[
                np.repeat(self.starts[long_word_idx], n_tail_chunks) + tail_offsets
            ]
            tails &= LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(self.lengths[long_word_idx], n_tail_chunks)
                    - tail_offsets,
                    8,
                )
            ]
            tails += tail_offsets.view(np.uint64) * GOLDEN_RATIO_64
            hashes[long_word_idx] += np.add.reduceat(
                mix64(tails), lengths_to_offsets(n_tail_chunks)[:-1]
            )
        return mix64(hashes)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    return _words(data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r"))


def plain_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and on ASCII and typographic punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # U+2000 to U+203F (dashes, curly quotes and special spaces) all start with E2 80 in UTF-8.
    lead_byte_idx = np.flatnonzero(data[:-2] == 0xE2)
    is_word_byte[
        lead_byte_idx[data[lead_byte_idx + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _words(data, offsets, is_word_byte)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> Words:
    starts, ends = find_runs(is_word_byte, breaks=offsets)
    return Words(data, starts, ends - starts, np.searchsorted(starts, offsets))
