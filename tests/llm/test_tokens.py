from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starwright.llm import queries
from starwright.llm.pieces import DEFAULT_MODEL, Vocabulary, load_vocabulary
from starwright.llm.tokens import decode, decode_ids, encode, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_input_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, get_test_data_path

TEXTS = st.lists(
    st.text() | st.text(" \n\0ate-=▁é漢😀") | st.none(), min_size=1, max_size=8
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@settings(deadline=None, max_examples=40)
@given(TEXTS)
def test_encoding_matches_sentencepiece_and_round_trips(library, vocabulary, texts):
    token_ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert token_ids.to_pylist() == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert decode_ids(token_ids, vocabulary).to_pylist() == [
        t and t.replace("▁", " ") for t in texts
    ]


def test_document_tokens_report_matches_sentencepiece(spark, library):
    texts = dict(read_input_rows("sf0.01", "documents", "doc_id", "text"))
    rows = (
        queries.document_tokens(spark, get_test_data_path("sf0.01"))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts) and all(row["round_trip"] for row in rows)
    assert all(row["token_ids"] == library.encode(texts[row["doc_id"]]) for row in rows)


def test_round_trip_preserves_edge_case_rows_and_colliding_columns(spark, vocabulary):
    docs_df = with_colliding_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    decoded_df = decode(
        encode(docs_df.selectExpr("*", "0 AS token_ids"), vocabulary), vocabulary
    )
    assert decoded_df.dtypes == docs_df.dtypes and to_multiset(
        decoded_df
    ) == to_multiset(docs_df)
    assert (
        to_multiset(
            decode(encode(create_documents_df(spark, []), vocabulary), vocabulary)
        )
        == Counter()
    )


def test_decode_skips_control_and_invalid_token_ids(library, vocabulary):
    token_ids = pa.array(
        [[1, *library.encode("tea"), None, -1, 10**6, 2], [258]], pa.list_(pa.int32())
    )
    assert decode_ids(token_ids, vocabulary).to_pylist() == ["tea", "�"]


def test_unigram_encoding_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    pieces = {
        "▁",
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    }
    scores = {piece: -rng.uniform(1, 6) for piece in sorted(pieces)}
    scores_by_id = [0.0] * 256 + list(scores.values())
    unigram = Vocabulary.of(
        [None] * 256 + list(scores), scores_by_id, list(range(256)), bpe=False
    )

    @cache
    def get_best_score(text):
        prefixes = (piece for piece in scores if text.startswith(piece))
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aaabbb ", k=40)) for _ in range(50)]
    for text, token_ids in zip(
        texts, encode_texts(pa.array(texts), unigram).to_pylist()
    ):
        assert sum(scores_by_id[n] for n in token_ids) == pytest.approx(
            get_best_score(f" {text}".replace(" ", "▁"))
        )
