"""Tests for the toxicity model and its training. The abusive words here are made up for the tests."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pennyloom.llm import queries, recurrent, toxicity
from pennyloom.llm.toxicity import Settings, ToxicityModel, drop_toxic
from pennyloom.llm.word_inputs import WordInputs
from tests.comparing import collect_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_fold_zero,
    random_text,
)
from tests.samples import make_df

SMALL_SETTINGS = Settings(window=12, stride=8, passes=3, steps_per_pass=60)


def as_bytes(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def surround_with_random_text(rng, phrase):
    return f"{random_text(rng, rng.randint(2, 30), 300)} {phrase} {random_text(rng, rng.randint(2, 30), 300)}"


@pytest.fixture(scope="module")
def model():
    rng = Random(0)
    texts = [
        surround_with_random_text(rng, f"grublik{i}" if i % 4 == 0 else "")
        for i in range(400)
    ]
    return ToxicityModel.fit_texts(
        as_bytes(texts), (np.arange(400) % 4 == 0).astype(int), SMALL_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in recurrent.initial_weights(4, 3, rng).items()
    }
    weights = {
        name: rng.normal(size=shape)
        for name, shape in (shapes | {"words": (3, 2), "grams": (4, 2)}).items()
    }
    inputs = WordInputs(
        np.array([0, 1, 2, 0]), np.array([0, 1, 1, 2, 3]), np.array([0, 2, 2, 5, 5])
    )
    word_ids = rng.integers(4, size=(5, 3))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(params):
        probs = 0.1 + 0.9 * recurrent.sigmoid(
            recurrent.ForwardPass(params, inputs.vectors(params)[word_ids].mT).logits
        )
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    gradients = toxicity.loss_gradients(weights, inputs, word_ids, labels, noise=0.1)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        loss_diff = compute_loss(weights | {name: values + delta}) - compute_loss(
            weights | {name: values - delta}
        )
        assert 2 * (gradients[name] * delta).sum() == pytest.approx(
            loss_diff, rel=1e-4
        ), name


def test_detects_unseen_inflection_anywhere_in_long_text(model):
    words = random_text(Random(1), 5000, 300).split()
    positions = [*range(20), 2500, *range(4985, 5001)]
    texts = [
        " ".join([*words[:position], "Grublikest!", *words[position:]])
        for position in positions
    ]
    assert (
        model.score_texts(as_bytes(texts)).min()
        > 0.5
        > model.score_texts(as_bytes([" ".join(words)]))[0]
    )


def test_model_learns_word_order():
    rng, labels = Random(2), np.arange(800) % 2
    phrases = np.array(["snarf you", "you snarf"])[labels]
    texts = as_bytes(
        f"{random_text(rng, 4, 20)} {phrase} {random_text(rng, 4, 20)}"
        for phrase in phrases
    )
    model = ToxicityModel.fit_texts(
        texts[:600], labels[:600], Settings(window=10, stride=8)
    )
    assert np.mean((model.score_texts(texts[600:]) >= 0.5) == labels[600:]) > 0.95


def test_classifies_held_out_documents_accurately(spark, snapshots):
    scores = collect_by_key(
        queries.toxicity_scores(spark, f"{snapshots}/sf0.01"),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    labels = collect_by_key(
        queries.read_table(spark, f"{snapshots}/sf0.01", "labels"), "doc_id", "toxic"
    )
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (
            held_out == in_fold_zero(doc_id, 5)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    assert (
        np.mean(
            [
                scores[doc_id][2] == toxic
                for doc_id, toxic in labels.items()
                if scores[doc_id][0]
            ]
        )
        > 0.95
    )
    train_labels = collect_by_key(
        queries.training_labels(spark, f"{snapshots}/sf0.01"), "doc_id", "toxic"
    )
    assert not any(in_fold_zero(doc_id, 5) for doc_id in train_labels)


def test_drop_toxic_removes_only_toxic_rows_and_preserves_columns(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "w1 w2"),
        (50, "w1 w2"),
        (None, "w3"),
    ]
    documents_df = make_documents_df(spark, [*clean_rows, (60, "w1 w2 grublik7 w3 w4")])
    filtered_df = drop_toxic(documents_df, model)
    assert (
        filtered_df.columns == documents_df.columns
        and [(row["doc_id"], row["text"]) for row in collect_rows(filtered_df)]
        == clean_rows
    )
    assert drop_toxic(documents_df.limit(0), model).isEmpty()
    assert list(model.score_texts(as_bytes(["", " ... "]))) == [0, 0]


def test_training_sample_respects_limits_and_deduplicates_documents(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel,
        "fit_texts",
        lambda texts, labels, _: (texts.to_pylist(), labels.tolist()),
    )
    document_rows = [
        *((doc_id, "0123456789") for doc_id in range(20)),
        (20, "rude"),
        (20, "rude"),
        (21, None),
        (None, "x"),
    ]
    label_rows = [
        *((doc_id, 0) for doc_id in range(21)),
        (20, 1),
        (21, None),
        (None, 1),
        (99, 1),
    ]
    documents_df = make_documents_df(spark, document_rows)
    labels_df = make_df(spark, "doc_id long, toxic int", label_rows)
    for settings in (Settings(sample_documents=6), Settings(sample_bytes=70)):
        assert ToxicityModel.fit(documents_df, labels_df, settings) == (
            [b"0123456789"] * 3 + [b"rude"],
            [0, 0, 0, 1],
        )


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), make_df(spark, "doc_id long, toxic int", [])
    )
    assert model.score_texts(as_bytes(["grublik grublik"]))[0] < 0.5
