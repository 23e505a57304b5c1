from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries, repeats
from starwright.llm.repeats import remove_repeats
from starwright.llm.suffixes import (
    burrows_wheeler_transform,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_documents_df,
    read_input_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_multiset, get_test_data_path

SHORT_TEXTS = st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=80).map(
    bytes
)


def brute_force(docs, length):
    """Yield each document's ID, size, removed spans and retained bytes by scanning all windows."""
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = b"\1" * length
            seen.add(data[offset : offset + length])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 40))
def test_suffix_array_is_sorted_to_given_depth(data, depth):
    suffix_array, _ = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset : offset + depth]
    )


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 12))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(data, limit):
    bwt, suffix_offsets = burrows_wheeler_transform(
        np.frombuffer(data, np.uint8), limit
    )
    prefixes = [data[offset : offset + limit] for offset in suffix_offsets]
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(bwt, limit).tolist() == expected


def test_duplicates_shared_passages_periodic_text_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 20_000)
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    docs = [
        (n, f"{generate_text(n, 30)} {passage[n % 40 :]} {generate_text(n + 500, 9)}")
        for n in range(10, 150)
    ]
    docs += [(n, original) for n in range(200, 280)]
    docs += [(n, replace_words(original, 3, n)) for n in range(150, 200)]
    docs += [
        (300 + n, (generate_text(n + 300, 20)[:n] * 200)[: 100 + n])
        for n in range(1, 90)
    ]
    docs += [(400, passage[:60]), (401, passage[60:120]), *EDGE_CASE_DOCUMENTS]
    deduplicated_df = remove_repeats(
        with_colliding_columns(create_documents_df(spark, docs))
    )
    assert results(deduplicated_df) == Counter(brute_force(docs, 100))


@pytest.mark.parametrize("length", [1, 12])
def test_dense_repeats_with_custom_length_match_brute_force(spark, length):
    rng = random.Random(length)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(60)]
    assert results(remove_repeats(create_documents_df(spark, docs), length)) == Counter(
        brute_force(docs, length)
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, docs):
    assert results(remove_repeats(create_documents_df(spark, docs))) == Counter(
        brute_force(docs, 100)
    )


def test_repeated_substrings_report_matches_brute_force(spark):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            read_input_rows("sf0.01", "documents", "doc_id", "text"), 100
        )
    )
    assert (
        to_multiset(queries.repeated_substrings(spark, get_test_data_path("sf0.01")))
        == expected
    )
