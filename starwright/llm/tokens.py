"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search for
each vocabulary piece finds all its occurrences, which form the edges of a lattice. The edges are
sorted by position and relaxed for all words in one vectorised Viterbi pass. Token ids match those
of the SentencePiece library, which is only used to read the model file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starwright.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
    sort_with_order,
)
from starwright.llm.frames import isolate_columns
from starwright.llm.pieces import SPACE_MARK, Vocabulary
from starwright.llm.suffixes import build_suffix_array
from starwright.llm.texts import binary_column, bounded_batches, flatten_bytes

_BATCH_BYTES = 3 << 20
_INDEXED_BYTES = 1 << 18
_TEXT_FIELD = StructField("text", StringType())
_TOKEN_IDS_FIELD = StructField("token_ids", ArrayType(IntegerType()))
_ROUND_TRIP_FIELD = StructField("round_trip", BooleanType())


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, without BOS or EOS tokens.

    Null text encodes to null and empty text to an empty array. Rows are encoded independently and
    never truncated. With ``verify``, a ``round_trip`` column is appended that indicates whether the
    ids decode to the original text. Other columns are kept unless they share an output's name.
    """

    def encode_batches(batches, vocabulary: Vocabulary):
        for batch in bounded_batches(batches, _BATCH_BYTES):
            columns = [encode_texts(batch["text"], vocabulary)]
            if verify:
                decoded = decode_ids(columns[0], vocabulary)
                columns.append(pc.equal(decoded, batch["text"]).fill_null(True))
            yield batch, columns

    output_fields = (
        [_TOKEN_IDS_FIELD, _ROUND_TRIP_FIELD] if verify else [_TOKEN_IDS_FIELD]
    )
    return _convert_column(docs, _TEXT_FIELD, output_fields, encode_batches, vocabulary)


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``token_ids`` column with the decoded ``text``, reversing ``encode``.

    As in SentencePiece, U+2581 in the original text decodes to a space. A null array decodes to
    null. Control symbols and null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Other columns are kept, except for an existing ``text`` column.
    """

    def decode_batches(batches, vocabulary: Vocabulary):
        for batch in bounded_batches(
            batches, _BATCH_BYTES // 4, "token_ids", pc.list_value_length
        ):
            yield batch, [decode_ids(batch["token_ids"], vocabulary)]

    return _convert_column(
        docs, _TOKEN_IDS_FIELD, [_TEXT_FIELD], decode_batches, vocabulary
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    spaced = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    spaced = pc.if_else(
        pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " ")
    )
    data, offsets = flatten_bytes(spaced)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pc.dictionary_encode(binary_column(data, word_offsets))

    word_batches = bounded_batches(
        [pa.record_batch({"text": words.dictionary})], _INDEXED_BYTES
    )
    encoded = [
        _find_best_paths(*flatten_bytes(batch["text"]), vocabulary)
        for batch in word_batches
    ]
    ids = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    token_offsets = ids.offsets.take(np.searchsorted(word_offsets, offsets))
    return pa.ListArray.from_arrays(token_offsets, ids.values, mask=texts.is_null())


def decode_ids(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    empty_id = len(vocabulary.surfaces)
    ids = token_ids.flatten().fill_null(empty_id).to_numpy()
    surfaces = pa.array([*vocabulary.surfaces, b""]).take(
        np.minimum(ids.view(np.uint32), empty_id)
    )
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    surfaces_per_text = pa.ListArray.from_arrays(
        offsets, surfaces, mask=token_ids.is_null()
    )
    joined = pc.binary_join(surfaces_per_text, b"").to_pylist()
    texts = [
        data and data.removeprefix(b" ").decode(errors="replace") for data in joined
    ]
    return pa.array(texts, pa.string())


def _convert_column(
    docs: DataFrame,
    input_field: StructField,
    output_fields: list[StructField],
    convert: Callable,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Replace ``input_field`` with the first output column of ``convert`` and append the rest."""
    output_names = [field.name for field in output_fields]
    docs = docs.drop(*output_names)
    input_df = isolate_columns(
        docs, **{input_field.name: input_field.dataType.simpleString()}
    )
    input_idx = input_df.columns.index(input_field.name)
    internal_names = input_df.columns
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(asdict(vocabulary))

    def splice(old: list, new: list) -> list:
        return [*old[:input_idx], new[0], *old[input_idx + 1 :], *new[1:]]

    def convert_partition(batches):
        for batch, columns in convert(
            batches, Vocabulary(**broadcast_vocabulary.value)
        ):
            yield pa.record_batch(
                splice(batch.columns, columns), splice(internal_names, output_names)
            )

    schema = StructType(splice(input_df.schema.fields, output_fields))
    return input_df.mapInArrow(convert_partition, schema).toDF(
        *splice(docs.columns, output_names)
    )


def _build_lattice_edges(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
    """Return the start, end and id of every piece occurrence that lies within a single word."""
    width = int(vocabulary.lengths.max()) + 1
    suffixes, _ = build_suffix_array(data, width)
    prefixes = np.ndarray(
        len(data), f"S{width}", np.append(data, np.zeros(width, np.uint8)), 0, (1,)
    )
    # 0xFF never occurs in UTF-8, so piece + 0xFF is an upper bound for all matches of the piece.
    pieces = [vocabulary.surfaces[piece_id] for piece_id in vocabulary.matchable]
    lower, upper = (
        np.searchsorted(prefixes, np.array(bounds, prefixes.dtype), sorter=suffixes)
        for bounds in (pieces, [piece + b"\xff" for piece in pieces])
    )
    ids = np.repeat(vocabulary.matchable, upper - lower)
    starts = suffixes[concat_ranges(lower, upper - lower)]
    ends = starts + vocabulary.lengths[ids]
    within_word = ends <= np.repeat(offsets[1:], np.diff(offsets))[starts]
    starts = starts[within_word]
    ends = ends[within_word]
    ids = ids[within_word]

    # Use byte fallback for characters that have no single-character piece.
    char_idx = np.cumsum(data & 0xC0 != 0x80)
    has_piece = np.zeros(len(data) + 1, bool)
    has_piece[char_idx[starts[char_idx[starts] == char_idx[ends - 1]]]] = True
    fallback_idx = np.flatnonzero(~has_piece[char_idx])
    fallback_edges = (
        fallback_idx,
        fallback_idx + 1,
        vocabulary.byte_ids[data[fallback_idx]],
    )
    return map(np.concatenate, zip((starts, ends, ids), fallback_edges))


def _find_best_paths(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    starts, ends, ids = _build_lattice_edges(data, offsets, vocabulary)
    # A position that no edge spans is a cut point: the paths before and after it are independent.
    positions = np.arange(len(data) + 1)
    max_ends = np.zeros(len(data) + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut = np.maximum.accumulate(max_ends) <= positions
    last_cut = np.maximum.accumulate(positions * is_cut)
    depths, order = sort_with_order(ends - last_cut[starts])
    origins = (starts * ~is_cut[starts])[order]
    ends = ends[order]
    ids = ids[order]

    best_scores = np.where(positions > 0, -np.inf, 0.0)
    last_ids = vocabulary.byte_ids[np.append(0, data)]
    step_offsets = np.append(
        np.flatnonzero(mark_group_starts(depths)), len(depths)
    ).tolist()
    for step in map(slice, step_offsets, step_offsets[1:]):
        scores = best_scores[origins[step]] + vocabulary.gains(
            last_ids[origins[step]], ids[step]
        )
        np.maximum.at(best_scores, ends[step], scores)
        is_best = scores == best_scores[ends[step]]
        last_ids[ends[step][is_best]] = ids[step][is_best]

    on_path = is_cut.copy()
    cursors = np.flatnonzero(is_cut)[1:]
    while len(cursors):
        on_path[cursors] = True
        cursors = cursors - vocabulary.lengths[last_ids[cursors]]
        cursors = cursors[~is_cut[cursors]]
    token_boundaries = np.flatnonzero(on_path)
    path = last_ids[token_boundaries[1:]].astype(np.int32)
    return pa.ListArray.from_arrays(np.searchsorted(token_boundaries, offsets), path)
