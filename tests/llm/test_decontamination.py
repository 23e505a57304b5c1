from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import clues, decontamination, latent, queries
from starwright.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    drop_leaks,
    find_leaks,
)
from starwright.llm.matching import LeakThresholds, BenchmarkItem
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_documents_df,
    read_input_rows,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def wrap_in_filler_text(passage: str, seed: int) -> str:
    return f"{generate_text(seed + 1000, 40 + seed)} {passage} {generate_text(seed + 2000, 50)}"


@settings(deadline=None)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_subsequences_and_quotations_match_brute_force(item, text):
    @cache
    def lcs_length(i, j):
        if i == len(item) or j == len(text):
            return 0
        if item[i] == text[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    assert BenchmarkItem(item, "").common_subsequence(text) == lcs_length(0, 0)
    is_quoted = any(item[i : i + 4] in text for i in range(len(item) - 3))
    assert BenchmarkItem(item, "").is_quoted(text, 4) == is_quoted


def test_randomised_svd_approximates_exact_subspace(spark):
    rng = random.Random(0)
    topics = [generate_text(n, 12).split() for n in range(6)]
    texts = [" ".join(rng.choices(topics[n % 6], k=16)) for n in range(300)]
    docs_df = create_documents_df(spark, enumerate(texts)).selectExpr(
        "text", "1d AS weight"
    )
    idf, n_bytes = latent.compute_idf(docs_df)
    assert n_bytes == len("".join(texts).encode())

    terms = latent.Passages.of(pa.array(texts), 16).terms.T
    term_ids = np.unique(terms)
    matrix = latent.normalize_rows(
        (terms[:, :, None] == term_ids).sum(axis=1) * idf[term_ids]
    )
    exact_basis = np.linalg.svd(matrix, full_matrices=False).Vh[:6]
    approx_basis = latent.normalize_rows(
        latent.term_vectors(docs_df, idf, 6)[term_ids].T / idf[term_ids]
    )
    assert np.linalg.svdvals(exact_basis @ approx_basis.T).min() > 0.98


def test_copies_paraphrases_quotations_and_answers_are_leaks(spark):
    question = generate_text(1, 40, 40)
    long_item = generate_text(2, 200)
    short_item = generate_text(3, 9)
    heavily_edited = replace_words(question, 17, 0)
    leaks = {
        1: wrap_in_filler_text(question.upper().replace(" ", ",\n"), 1),
        2: wrap_in_filler_text(replace_words(question, 8, 0), 2),
        3: wrap_in_filler_text(f"{heavily_edited} It is forty-two.", 3),
        4: wrap_in_filler_text(" ".join(long_item.split()[70:100]), 4),
        5: f"{generate_text(5, 20_000)} {short_item}",
        None: question,
    }
    shuffled = " ".join(random.Random(0).sample(question.split(), 40))
    clean_docs = [
        (6, wrap_in_filler_text(heavily_edited, 3)),
        (7, wrap_in_filler_text(shuffled, 7)),
        (1, "forty two"),
        *EDGE_CASE_DOCUMENTS,
    ]
    items = [(10, question, "forty two"), (20, long_item, None), (None, short_item, "")]
    items = spark.createDataFrame(
        [*items, items[0], (30, None, None), (31, "", "x")], BENCHMARK_SCHEMA
    )
    docs_df = with_colliding_columns(
        create_documents_df(spark, [*leaks.items(), *leaks.items(), *clean_docs])
    )

    leaks_df = find_leaks(
        docs_df, with_colliding_columns(items), SearchConfig(block_bytes=1000)
    )
    expected = [(1, 10), (2, 10), (3, 10), (4, 20), (5, None), (None, 10)]
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == dict.fromkeys(
        expected, 1
    )
    assert to_multiset(drop_leaks(docs_df, items)) == to_multiset(
        with_colliding_columns(create_documents_df(spark, clean_docs))
    )


def test_recall_on_sample_data_against_brute_force(spark, tmp_path):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    docs = read_input_rows("sf0.01", "documents", "doc_id", "text")
    items = read_input_rows("sf0.01", "benchmark", "item_id", "text")
    normalized_docs, normalized_items = (
        [(key, normalize(text)) for key, text in rows] for rows in (docs, items)
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in normalized_docs
        for item_id, item in normalized_items
        if item in text
    }
    paraphrased = [
        (-1 - n, wrap_in_filler_text(replace_words(text, text.count(" ") // 4, n), n))
        for n, text in items
    ]
    injected = {(-1 - n, n) for n, _ in items}

    leaks_df = queries.benchmark_leaks(
        spark, write_corpus(tmp_path, docs + paraphrased, items)
    )
    detected = set(to_multiset(leaks_df.select("doc_id", "item_id")))
    assert verbatim and verbatim <= detected <= verbatim | injected
    assert len(detected & injected) >= 0.95 * len(injected)


def large_benchmark() -> list[tuple]:
    return [
        (n, generate_text(10_000 + n, 16 + n % 40, 60), f"answer {n}")
        for n in range(3000)
    ]


def test_detects_all_paraphrased_items_of_large_benchmark(spark):
    # Synthetic leaks: replace as many words as the thresholds allow with in-vocabulary words.
    rng = random.Random(0)
    items = large_benchmark()
    docs = []
    for n, text, answer in items[:300]:
        words, has_answer = text.split(), n % 3 == 0
        for i in rng.sample(
            range(len(words)), len(words) * (5 if has_answer else 3) // 10
        ):
            words[i] = rng.choice(rng.choice(items)[1].split())
        docs.append(
            (n, wrap_in_filler_text(" ".join(words + [answer] * has_answer), n))
        )
    leaks_df = find_leaks(
        create_documents_df(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert set(to_multiset(leaks_df.select("doc_id", "item_id"))) == {
        (n, n) for n, _ in docs
    }


def test_detects_quotations_of_large_benchmark_at_every_offset(spark):
    items = large_benchmark() + [
        (-size, generate_text(size, size, 60), None) for size in range(3, 16)
    ]
    words = {n: text.split() for n, text, _ in items}
    full_quotes = [(n, words[n]) for n in range(-15, 5) if n in words]
    partial_quotes = [
        (n, words[n][i : i + 13]) for i, n in enumerate(range(39, 43 * 40, 40))
    ]
    too_short = [(n, quote[1:]) for n, quote in partial_quotes]
    docs, expected = [], set()
    for i, (n, quote) in enumerate(full_quotes + partial_quotes + too_short):
        for offset in range(12):
            doc_id = len(docs)
            docs.append(
                (
                    doc_id,
                    f"{generate_text(doc_id + 100, 24 + offset)} {' '.join(quote)} {generate_text(1, 30)}",
                )
            )
            if i < len(full_quotes + partial_quotes):
                expected.add((doc_id, n))
    leaks_df = find_leaks(
        create_documents_df(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert set(to_multiset(leaks_df.select("doc_id", "item_id"))) == expected


@pytest.mark.parametrize("seed", range(40))
def test_index_search_matches_brute_force(monkeypatch, seed):
    def sample_words(max_words):
        return [f"w{rng.randrange(4 + seed)}" for _ in range(rng.randint(0, max_words))]

    monkeypatch.setattr(clues, "_HITS_AT_ONCE", 200)
    rng = random.Random(seed)
    thresholds = rng.choice(
        [LeakThresholds(), LeakThresholds(0.5, 0.3, 99, 3), LeakThresholds(quotation=3)]
    )
    items = [(sample_words(30), sample_words(2)) for _ in range(20)]
    docs = [sample_words(150) for _ in range(15)]
    expected = []
    for item_id, (words, answer) in enumerate(items):
        item = BenchmarkItem(words, answer or words[-3:])
        margin = item.size + item.size // 4 + len(item.answer)
        for row, doc in enumerate(docs):
            for start in {
                min(offset, max(len(doc) - 16, 0)) for offset in range(0, len(doc), 12)
            }:
                context = doc[max(start - margin, 0) : start + 16 + margin]
                if words and (leak := item.leak_in(context, thresholds)):
                    expected.append((row, item_id, *leak))

    texts, answers = ([" ".join(words) for words in column] for column in zip(*items))
    table = pa.table({"item_id": range(len(items)), "text": texts, "answer": answers})
    vectors = np.random.default_rng(seed).standard_normal(
        (latent.N_TERMS + 1, 16), "f4"
    )
    index = ItemIndex(table, 1 + abs(vectors[:, 0]), vectors, thresholds)
    actual = index.leaks(pa.array(map(" ".join, docs)), SearchConfig().cosine)
    assert sorted((row, item_id, *leak) for row, item_id, _, *leak in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a question", None)]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert find_leaks(
        create_documents_df(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("operator", [find_leaks, drop_leaks])
def test_term_vectors_are_fitted_on_every_document_of_large_corpus(
    spark, monkeypatch, operator
):
    # Synthetic corpus: 20 MB of padding and one unique word per document.
    words = [f"word{n}" for n in range(40)]
    fitted_vectors = []
    docs_df = spark.range(len(words), numPartitions=2).selectExpr(
        "id AS doc_id", "concat('word', id, repeat(' ', 500000)) AS text"
    )

    def term_vectors_spy(*args):
        fitted_vectors.append(latent.term_vectors(*args))
        return fitted_vectors[-1]

    monkeypatch.setattr(decontamination, "term_vectors", term_vectors_spy)
    operator(
        docs_df,
        spark.createDataFrame([(1, generate_text(1, 200), None)], BENCHMARK_SCHEMA),
    )
    terms = latent.Passages.of(pa.array(words), 16).terms[0]
    assert fitted_vectors[0][terms].any(axis=1).all()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=16, max_size=16), min_size=1, max_size=40
    )
)
def test_sums_by_term_and_norms_match_dense_matrix(passages):
    terms = np.sort(passages).astype(np.uint16)
    idf = np.arange(1, 11, dtype="f4")
    matrix = (terms[:, :, None] == np.arange(10)).sum(axis=1)
    basis = np.arange(30.0).reshape(10, 3)
    total = np.zeros((10, 3))
    latent._add_by_term(total, terms, latent._gather_and_sum(basis, terms))
    assert np.array_equal(total, matrix.T @ matrix @ basis)
    assert np.array_equal(
        latent._squared_norms(terms, idf), ((matrix * idf) ** 2).sum(axis=1)
    )
