from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from starwright.llm import queries, toxicity
from starwright.llm.recurrent import init_weights, forward_pass
from starwright.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_input_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import get_test_data_path

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, suffix: str) -> str:
    # "snarg" is a synthetic toxic term used only for testing.
    return f"{generate_text(seed, seed % 50 + 5)} snarg{suffix} {generate_text(seed + 999, 30)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float) for name, weight in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    weight_gradients, input_gradient = forward_pass(
        weights, inputs, mask, training=True
    )[1](np.ones(2))
    baseline = forward_pass(weights, inputs, mask)[0].sum()
    for values, gradient in [
        (inputs, input_gradient),
        *((weights[n], weight_gradients[n]) for n in weights),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        output_delta = forward_pass(weights, inputs, mask)[0].sum() - baseline
        values -= perturbation
        assert output_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_held_out_recall_and_precision_meet_thresholds(spark):
    labels = dict(read_input_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, get_test_data_path("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (labels[row[0]], row.predicted)
        for row in rows
        if row.held_out and row[0] in labels
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos > 0.85 * (true_pos + false_neg)
        and true_pos > 0.9 * (true_pos + false_pos) > 50
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark):
    docs = [
        (n, generate_text(n, 60) if n % 4 else make_toxic_text(n, "aeiou"[n % 5] + "x"))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    train_df = with_colliding_columns(
        create_documents_df(spark, [*docs, *EDGE_CASE_DOCUMENTS])
    )
    model = fit_toxicity(
        train_df, with_colliding_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )

    test_docs = [
        (1, f"{generate_text(300, 20_000)} Snargling!"),
        (2, "snargax"),
        *EDGE_CASE_DOCUMENTS,
    ]
    scores = score_toxicity(
        with_colliding_columns(create_documents_df(spark, test_docs)), model
    ).collect()
    assert (
        len(scores) == len(test_docs) and dict(scores)[9001] == dict(scores)[9002] == 0
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {1, 2}


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: sorted(labels))
    docs_df = create_documents_df(spark, [(n, f"text {n:05d}") for n in range(100)] * 2)
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    assert fit_toxicity(docs_df, labels_df, max_rows=4) == [0, 0, 1, 1]
    assert fit_toxicity(docs_df, labels_df, max_bytes=25) == [0, 1]


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
