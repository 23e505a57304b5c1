from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from starwright.llm import jaccard, prefixes
from starwright.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from starwright.llm.prefixes import Tile, find_similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    replace_words,
    create_documents_df,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset


def shingles(text, width):
    words = tuple(split_words(ascii_lower(text or "")))
    return {
        words[i : i + width] for i in range(max(len(words) - width, 0) + 1) if words
    }


def find_similar_pairs_brute_force(docs, config):
    shingle_sets = [shingles(text, config.words) for _, text in docs]
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= config.percent * len(left | right)
    ]


def brute_force(docs, config=SimilarityConfig()):
    groups = [{index} for index in range(len(docs))]
    for i, j in find_similar_pairs_brute_force(docs, config):
        merged = groups[i] | groups[j]
        for index in merged:
            groups[index] = merged
    min_doc_ids = [
        min({docs[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    sizes = [len(shingles(text, config.words)) for _, text in docs]
    return Counter(zip((doc_id for doc_id, _ in docs), sizes, min_doc_ids))


def make_near_duplicate_documents():
    """Build a chain of small edits, near-threshold variants, exact duplicates and short texts."""
    chain = [generate_text(1, 150)]
    for step in range(30):
        chain.append(replace_words(chain[-1], 2, step))
    near_threshold = [
        replace_words(generate_text(2, 120), n % 4 + 1, n) for n in range(120)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        *[generate_text(3, 60)] * 40,
    ]
    texts = [
        *chain,
        *near_threshold,
        *short_texts,
        *(f"{generate_text(4, 60)} {generate_text(n, 25)}" for n in range(10, 40)),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_when_candidates_are_split_into_tiles(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard, "_TILE_SETS", 32)
    docs = [*make_near_duplicate_documents(), *EDGE_CASE_DOCUMENTS]
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(create_documents_df(spark_at_scale, docs))
    )
    assert to_multiset(groups_df) == brute_force(docs)


def test_similarity_join_finds_all_pairs_at_or_above_threshold(spark):
    rng = random.Random(1)
    config = SimilarityConfig(words=1, percent=60)
    texts = {
        " ".join(sorted(rng.sample("abcdefghijkl", rng.randint(1, 10))))
        for _ in range(150)
    }
    docs = list(enumerate(sorted(texts)))
    pairs, members = (
        df.collect() for df in similarity_join(create_documents_df(spark, docs), config)
    )
    doc_id_by_set = {row.set: row.doc_id for row in members}
    actual = sorted(
        tuple(sorted((doc_id_by_set[pair.set], doc_id_by_set[pair.other])))
        for pair in pairs
    )
    assert actual == find_similar_pairs_brute_force(docs, config)
    assert min(pair.jaccard for pair in pairs) == 0.6


def test_additional_prefix_orderings_prune_candidate_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    verified_shingle_counts = []
    sets = [
        np.append(np.uint64(1), rng.integers(2**63, size=49, dtype="u8"))
        for _ in range(40)
    ]
    left, right = (
        Tile(*np.full((2, 20), 50), np.concatenate(s)) for s in (sets[:20], sets[20:])
    )

    def overlaps_spy(left_tile, right_tile, original=prefixes._overlaps):
        verified_shingle_counts.append(len(left_tile.shingles))
        return original(left_tile, right_tile)

    monkeypatch.setattr(prefixes, "_overlaps", overlaps_spy)
    for n_orderings, expected in ((1, 1000), (3, 0)):
        assert not len(
            find_similar_pairs(left, right, np.ones((20, 20), bool), 80, n_orderings)[0]
        )
        assert verified_shingle_counts[-1] == expected


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(5, 200)
    docs = [
        (3, text),
        (2, replace_words(text, 1, 0)),
        (None, text),
        (2, generate_text(6, 50)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = with_colliding_columns(create_documents_df(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        row[0]
        for row in (to_multiset(docs_df) - to_multiset(deduplicated_df)).elements()
    ) == {3: 1, None: 1, 9007: 1}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
