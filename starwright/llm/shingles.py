"""Build shingle sets, pruned to the shingles that occur in more than one document.

Document frequencies are counted across the corpus using the packed requests from ``blocks``. A
shingle unique to one document cannot be in any intersection, so each set is stored as its size and
its ``shared`` shingles, rarest first. Most documents share too few to be near-duplicate candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from starwright.llm.arrays import (
    mark_group_starts,
    mix64,
    lengths_to_offsets,
    sliding_windows,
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
from starwright.llm.texts import MAX_BATCH_ROWS, binary_column, split_on_whitespace
from starwright.sources.scratch import Scratch

_SHINGLE_SET_SCHEMA = (
    "row long, doc_id long, size long, digest binary, rarity long, shared binary"
)
_OCCURRENCE_DTYPE = np.dtype([("print", "<u4"), ("count", "u1")])
_FREQUENCY_DTYPE = np.dtype("u1")
_TEXT_BYTES_PER_BUCKET = 12 << 20


def build_shingle_sets(
    blocks: DocumentBlocks, shingle_size: int, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Return each document's ``row`` id, ``doc_id`` and shingle set ``size``.

    If at least ``threshold_pct`` percent of the set also occurs in other documents, include its
    ``digest``, its ``shared`` hashes in ascending frequency order, and a ``rarity`` score that is
    lowest for the most representative of similar sets. Shingles whose truncated fingerprints
    collide are counted together, which only affects that ordering.
    """
    n_buckets = blocks.buckets(_TEXT_BYTES_PER_BUCKET)

    def request_frequencies(block_id: int, docs: pa.Table) -> pa.Table:
        hashes, _ = _distinct_shingles(docs["text"], shingle_size)
        starts = np.flatnonzero(mark_group_starts(hashes))
        entries = np.zeros(len(starts), _OCCURRENCE_DTYPE)
        entries["print"] = hashes[starts]
        entries["count"] = np.minimum(np.diff(starts, append=len(hashes)), 255)
        return build_requests(block_id, hashes[starts], entries, n_buckets)

    def build_block_sets(
        block_id: int, docs: pa.Table, responses: pa.Table
    ) -> pa.Table:
        return _build_set_table(
            block_id,
            docs,
            unpack_responses(responses, _FREQUENCY_DTYPE),
            shingle_size,
            threshold_pct,
        )

    frequencies = (
        blocks.map(request_frequencies, MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_document_frequencies, MESSAGE_SCHEMA)
    )
    return stored(
        blocks.meet(
            stored(frequencies, scratch), build_block_sets, _SHINGLE_SET_SCHEMA
        ),
        scratch,
    )


def make_row_ids(block_id: int, docs: pa.Table) -> np.ndarray:
    """Generate row ids that are unique even for documents identical in every column."""
    return block_id * MAX_BATCH_ROWS + np.arange(len(docs))


def _distinct_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the row index of each hash."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    rows, starts, lengths = sliding_windows(words.offsets, shingle_size, 1)
    word_hashes = np.append(words.hashes(), np.zeros(shingle_size, np.uint64))
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        hashes = mix64(hashes + word_hashes[starts + i] * (lengths > i))
    order = np.argsort(hashes)
    order = order[
        sort_with_order(
            np.cumsum(mark_group_starts(hashes[order])) << 16 | rows[order]
        )[1]
    ]
    order = order[mark_group_starts(hashes[order], rows[order])]
    return hashes[order], rows[order]


def _count_document_frequencies(messages: pa.Table) -> pa.Table:
    """Return each requested shingle's log-scaled document frequency (0 if in only one document)."""
    entries = unpack_requests(messages, _OCCURRENCE_DTYPE)
    fingerprints, order = sort_with_order(entries["print"])
    starts = np.flatnonzero(mark_group_starts(fingerprints))
    counts = np.add.reduceat(entries["count"][order], starts, dtype=np.int64)
    frequencies = (4 * np.log2(counts)).astype(_FREQUENCY_DTYPE)
    responses = np.empty(len(order), _FREQUENCY_DTYPE)
    responses[order] = np.repeat(frequencies, np.diff(starts, append=len(order)))
    return build_responses(messages, _OCCURRENCE_DTYPE, responses)


def _build_set_table(
    block_id: int,
    docs: pa.Table,
    responses: np.ndarray,
    shingle_size: int,
    threshold_pct: int,
) -> pa.Table:
    hashes, rows = _distinct_shingles(docs["text"], shingle_size)
    frequencies = responses[np.cumsum(mark_group_starts(hashes)) - 1]
    sizes = np.bincount(rows, minlength=len(docs))
    n_shared = np.bincount(rows[frequencies > 0], minlength=len(docs))
    mean_frequency = np.bincount(rows, frequencies, len(docs)) / np.maximum(sizes, 1)
    is_candidate = (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)

    candidate_idx = np.flatnonzero(is_candidate[rows])
    candidate_idx = candidate_idx[
        sort_with_order(rows[candidate_idx] << 8 | frequencies[candidate_idx])[1]
    ]
    full_sets = np.split(
        hashes[candidate_idx], lengths_to_offsets(sizes * is_candidate)[1:-1]
    )
    shared_hashes = hashes[candidate_idx[frequencies[candidate_idx] > 0]]
    return pa.table(
        {
            "row": make_row_ids(block_id, docs),
            "doc_id": docs["doc_id"],
            "size": sizes,
            "digest": pa.array(
                list(map(xxh3_128_digest, full_sets)), pa.binary(), mask=~is_candidate
            ),
            "rarity": (-1000 * mean_frequency).astype(np.int64),
            "shared": binary_column(
                shared_hashes, lengths_to_offsets(n_shared * is_candidate)
            ),
        }
    )
