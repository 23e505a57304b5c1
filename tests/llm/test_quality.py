from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starwright.llm import queries
from starwright.llm.quality import (
    ABSTAIN,
    CLEAN,
    JUNK,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_input_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import to_multiset, get_test_data_path


def test_label_model_recovers_accuracies_from_votes():
    rng = random.Random(0)
    accuracies = (0.97, 0.9, 0.8, 0.7, 0.55)

    def sample_votes():
        true_label = CLEAN if rng.random() < 0.7 else JUNK
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert model.clean_share == pytest.approx(0.7, abs=0.02)
    assert model.on_clean == pytest.approx(accuracies, abs=0.03)
    assert model.on_junk == pytest.approx(accuracies, abs=0.03)
    assert model.probability((CLEAN, ABSTAIN, ABSTAIN, JUNK, JUNK)) > 0.5


def test_predictions_match_unseen_labels(spark):
    labels = dict(read_input_rows("sf0.01", "labels", "doc_id", "quality"))
    report_df = queries.document_quality(spark, get_test_data_path("sf0.01"))
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().toString()
    )
    rows = report_df.collect()
    labelled_rows = (
        row for row in rows if row.doc_id in labels and not row.base_failed
    )
    is_correct = [row.kept == labels[row.doc_id] for row in labelled_rows]
    assert sum(is_correct) > 0.98 * len(is_correct) > 300
    assert not any(row.kept for row in rows if row.base_failed)


def test_rejection_requires_multiple_failed_rules(spark):
    # The low-quality documents are deliberately corrupted test data.
    docs = [(n, generate_text(n, 120)) for n in range(40)]
    docs += [
        (50, generate_text(50, 120).upper()),
        (51, generate_text(51, 120).replace(" ", "### ")),
    ]
    docs += [
        (
            52,
            "\n".join(
                [
                    generate_text(52, 12),
                    generate_text(53, 40, 40),
                    generate_text(52, 12),
                ]
            ),
        )
    ]
    rows_by_id = {
        row.doc_id: row
        for row in score_quality(create_documents_df(spark, docs)).collect()
    }
    assert JUNK in rows_by_id[50].votes
    assert [doc_id for doc_id, row in rows_by_id.items() if not row.kept] == [51]


def test_drop_low_quality_preserves_duplicates_null_ids_and_schema(spark):
    docs_df = with_colliding_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df
    ) <= to_multiset(docs_df)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        None: 1,
        9007: 2,
        9008: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).isEmpty()
