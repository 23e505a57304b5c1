from __future__ import annotations

import pytest

import corpus_pipeline
from starwright.llm.pieces import load_vocabulary
from starwright.llm.tokens import decode
from starwright.sources.scratch import checkpointed
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_documents_df,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import to_multiset


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    benchmark_item = generate_text(99, 30)
    clean_texts = {n: generate_text(n, 150) for n in range(12)}
    docs = [(n, f"{text}\nSubscribe to our letter") for n, text in clean_texts.items()]
    # Document 20 is deliberately corrupted to simulate low-quality text.
    docs += [
        (20, generate_text(20, 100).replace(" ", "$$$ ")),
        (21, replace_words(clean_texts[3], 1, 0)),
    ]
    docs += [(22, clean_texts[4]), (23, f"{generate_text(23, 80)} {benchmark_item}")]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, [(1, benchmark_item)])
    )
    assert (
        dict(
            decode(encoded_df, load_vocabulary(spark))
            .select("doc_id", "text")
            .collect()
        )
        == clean_texts
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, docs):
    location = write_corpus(tmp_path, [], [(1, generate_text(9006, 40))])
    docs_df = checkpointed(with_colliding_columns(create_documents_df(spark, docs)))
    results = [stage(spark, docs_df, location) for _, stage in corpus_pipeline.STAGES]
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    expected_counts = [4, 13, 12, 12, 13] if docs else [0] * 5
    assert [
        to_multiset(result_df.select("doc_id")).total() for result_df in results
    ] == expected_counts
