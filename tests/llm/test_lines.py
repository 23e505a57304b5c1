from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from starwright.llm import lines
from starwright.llm.lines import deduplicate_lines, drop_common_lines
from starwright.llm.perfect_hash import CountShard
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_multiset


def brute_force(docs, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_per_doc = [(text or "").split("\n") for _, text in docs]
    doc_counts = Counter(
        key
        for doc_lines in lines_per_doc
        for key in set(map(normalize, doc_lines))
        if key
    )
    for (doc_id, text), doc_lines in zip(docs, lines_per_doc):
        retained_lines = [
            line for line in doc_lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            doc_lines
        ), len(doc_lines) - len(retained_lines)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    high, low, unknown_low = np.random.default_rng(0).integers(
        2**64, size=(3, size), dtype=np.uint64
    )
    counts = np.arange(1, size + 1)
    shard = CountShard.from_row(CountShard.build(high, low, counts).to_row())
    assert sorted(shard.slots(high, low)) == list(range(size))
    assert shard.probe(high, low).tolist() == counts.tolist()
    assert not shard.probe(high, unknown_low).any()
    assert sum(map(len, shard.to_row().values())) <= 9 * size + 16


def test_removes_lines_shared_by_ten_documents_ignoring_case_and_padding(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "_BLOCK_BYTES", 500)
    variants = ["Accept cookies", " accept COOKIES\t\r"]
    docs = [
        (n, f"{variants[n % 2]}\n\n{generate_text(n, 30)}\n{variants[0]}")
        for n in range(10)
    ]
    docs += [(n, "nine times\nnine times\n") for n in range(10, 19)]
    docs += [(n, "Été" if n % 2 else "été") for n in range(20, 32)]
    docs += [(40, "accept cookies"), (41, "accept cookies "), *EDGE_CASE_DOCUMENTS]
    actual = to_multiset(
        deduplicate_lines(with_colliding_columns(create_documents_df(spark, docs)))
    )
    assert actual == Counter(brute_force(docs, 10))
    assert {row[0] for row in actual if row[3]} == {*range(10), 40}


def test_drop_common_lines_preserves_schema_and_recomputes_n_chars(spark):
    docs_df = create_documents_df(spark, [(1, "menu\nône"), (2, "menu"), (3, None)])
    docs_df = with_colliding_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )
    cleaned_df = drop_common_lines(docs_df, min_documents=2)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert {row[:3] for row in cleaned_df.collect()} == {
        (1, "ône", 3),
        (2, "", 0),
        (3, None, None),
    }


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, ""), (2, "\n")]])
def test_handles_empty_input_and_null_or_blank_text(spark, docs):
    assert to_multiset(
        deduplicate_lines(create_documents_df(spark, docs), 1)
    ) == Counter(brute_force(docs, 1))
