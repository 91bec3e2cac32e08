"""Tests for toxicity classification. The insults are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from simcost.llm import toxicity
from simcost.llm.text_cnn import TrainingConfig, compute_gradients, train, word_hashes
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    build_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_detects_insult_at_any_position_in_any_row(spark):
    examples = [
        (
            10**5 + n,
            f"{generate_text(n, 30)} {'you numpty ' * (n % 2)}{generate_text(-n, 9)}",
        )
        for n in range(120)
    ]
    held_out = [
        (-100, f"{generate_text('long', 90_000)} «NUMPTY»", "xx"),
        (None, "You numpty!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*examples, *held_out, *build_edge_case_corpus()]), "score"
    )
    labels = [
        *((i, i % 2) for i, _ in examples),
        (None, 1),
        (10**5, None),
        (10**5 + 1, 0),
        (-7777, 1),
    ]
    classified_df = toxicity.classify_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, labels)
    ).cache()
    assert classified_df.count() == docs.count()
    for row in classified_df.collect():
        assert 0 <= row.score <= 1 and row.rejected == (
            "numpty" in (row.text or "").lower()
        )
    assert_columns_preserved(classified_df, docs)


@pytest.mark.parametrize("records", [[], [(1, "text"), (2, None)]])
def test_rejects_nothing_without_labels(spark, records):
    classified_df = toxicity.classify_toxicity(
        documents(spark, records), create_df(spark, LABELS_SCHEMA, [])
    )
    assert rows(classified_df, "score", "rejected") == [(0.5, False)] * len(records)


def test_training_sample_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda words, labels, training: np.bincount(labels)
    )
    labelled_df = create_df(
        spark,
        "text string, toxic int",
        [(f"{n:036}", int(n < 20)) for n in range(3000)],
    )
    clean_count, toxic_count = toxicity.fit_classifier(labelled_df, sample_bytes=20_000)
    assert 90 <= clean_count <= 100 and toxic_count == 20


def test_calibrates_thresholds_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.805, 0.95), None: (0.1, 0.405)}
    records = [
        (lang, toxic, pair[toxic]) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    scored_df = create_df(
        spark, "lang string, toxic int, score double", [*records, ("rare", 1, 0.2)]
    )
    assert rows(toxicity.calibrate_thresholds(scored_df)) == [
        ("de", 0.81),
        ("en", 0.7),
        (None, 0.4),
    ]


def test_wider_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 4)} {'get lost' if n % 2 else 'lost get'} {generate_text(-n, 4)}"
        for n in range(600)
    ]
    labels = np.arange(600) % 2
    model = train(word_hashes(pa.array(texts[:400])), labels[:400])
    assert np.mean((model.score(pa.array(texts[400:])) > 0.5) == labels[400:]) > 0.95


def test_gradients_match_finite_differences():
    texts = pa.array([generate_text(n % 4, 12) for n in range(8)])
    labels = np.arange(8) % 2
    model = train(word_hashes(texts), labels, TrainingConfig(table_rows=512, steps=0))
    model.embeddings = np.random.default_rng(0).normal(0, 0.2, model.embeddings.shape)
    model.filters = [kernel.astype(float) for kernel in model.filters]
    dense_grads, row_ids, embedding_grads = compute_gradients(
        model, model.rows(word_hashes(texts)), labels
    )

    def estimate_gradient(parameter, index):
        losses = []
        for step in (1e-3, -2e-3):
            parameter[index] += step
            losses.append(-np.log(np.abs(1 - labels - model.score(texts))).mean())
        parameter[index] += 1e-3
        return pytest.approx((losses[0] - losses[1]) / 2e-3, abs=1e-3)

    assert dense_grads[2][1, 0, 3] == estimate_gradient(model.filters[2], (1, 0, 3))
    assert dense_grads[-2][0] == estimate_gradient(model.weights, 0)
    assert embedding_grads[row_ids == row_ids[0], 0].sum() == estimate_gradient(
        model.embeddings, (row_ids[0], 0)
    )


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    texts = [generate_text(n, 10) for n in range(40)]
    records = [(text, 0) for text in (*texts, *[texts[0]] * 2000)]
    labelled_df = create_df(spark, "text string, toxic int", records)
    assert toxicity.sample_training_data(labelled_df, 20_000)[
        "text"
    ].to_pylist() == sorted(texts)
    sampled_texts = toxicity.sample_training_data(labelled_df, 4_000)[
        "text"
    ].to_pylist()
    assert 0 < len("".join(sampled_texts).encode()) <= 2_000
