"""Tests for toxicity scoring on held-out labels and sentence-level attribution. The toxic terms are synthetic."""

import math
import random

import numpy as np
import pytest

from barwright.llm import queries, toxicity
from barwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_texts,
    read_sample_column,
    words,
)
from tests.support import assert_rows_equal, make_df, get_sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate 300 texts in which every fourth text contains one toxic sentence."""
    rng = random.Random(5)
    vocabulary = words(rng, 200)

    def generate_text(doc_id: int) -> str:
        sentences = [rng.choices(vocabulary, k=8) for _ in range(10)]
        if doc_id % 4 == 0:
            rng.choice(sentences)[3] = rng.choice(["zorkface", "Gribbler"])
        return " ".join(" ".join(sentence) + "." for sentence in sentences)

    return list(map(generate_text, range(300)))


def test_classifies_held_out_sample_documents(spark):
    results = collect_by_id(queries.toxicity(spark, get_sample_dir("sf0.1")))
    labels = read_sample_column("labels", "toxic", "sf0.1")
    held_out = [
        (toxic, results[doc_id]["predicted"])
        for doc_id, toxic in labels.items()
        if results[doc_id]["held_out"]
    ]
    y_true, y_pred = np.array(held_out, bool).T
    assert y_pred[y_true].mean() > 0.85 and y_pred[~y_true].mean() < 0.01
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == bool(row["offending"])
        for row in results.values()
    )


def compute_reference_score(text: str, model: ToxicityModel) -> float:
    """Compute the noisy-OR of the leak term and all sentence scores. Assumes the text has only words and periods."""
    non_toxic_prob = math.exp(-model.leak)
    for sentence in text.lower().split("."):
        weight_sum = sum(
            weight
            for word in sentence.split()
            for feature, weight in model.weights.items()
            if f"{word}$".startswith(feature)
        )
        non_toxic_prob *= (1 + math.exp(-2)) / (1 + math.exp(weight_sum - 2))
    return 1 - non_toxic_prob


def test_scores_match_reference_noisy_or_and_training_converges(spark, texts):
    docs = documents(spark, texts)
    labels = [int(doc_id % 4 == 0) for doc_id in range(len(texts))]
    model = train_toxicity(docs, make_df(spark, enumerate(labels), LABELS_SCHEMA))
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_id(score_toxicity(docs, model)).items()
    }
    assert scores == pytest.approx(
        {
            doc_id: compute_reference_score(text, model)
            for doc_id, text in enumerate(texts)
        }
    )

    def compute_loss(feature: str, delta: float) -> float:
        perturbed = ToxicityModel(
            {**model.weights, feature: model.weights[feature] + delta}, model.leak
        )
        penalty = sum(
            toxicity._L1_PENALTY * weight + toxicity._L2_PENALTY * weight**2 / 2
            for weight in perturbed.weights.values()
        )
        return penalty - sum(
            math.log(abs(1 - label - compute_reference_score(text, perturbed)))
            for text, label in zip(texts, labels)
        )

    for feature in ("zorkface$", "grib"):
        assert (
            abs(compute_loss(feature, 1e-4) - compute_loss(feature, -1e-4)) / 2e-4
            < 0.05
        )
        assert compute_loss(feature, 0) < min(
            compute_loss(feature, 0.1), compute_loss(feature, -0.1)
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, texts):
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    for name, df in (("true", labels_df), ("flipped", flipped_df)):
        df.write.parquet(f"{write_texts(spark, tmp_path / name, texts)}/labels.parquet")
    assert_rows_equal(
        queries.toxicity(spark, tmp_path / "true"),
        queries.toxicity(spark, tmp_path / "flipped"),
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, texts):
    rows = [
        (doc_id, int(doc_id % 4 == 0 and doc_id < 300)) for doc_id in range(304)
    ] + [(0, 0), (1, None), (None, 1)]
    model = train_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS, repeated=[0]),
        make_df(spark, rows, LABELS_SCHEMA),
    )
    eval_texts = [
        "😀 All is well. You ZORKFACES, you!\nGoodbye.",
        "Fine. " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    toxic_row, *clean_rows = sorted(
        score_toxicity(documents(spark, eval_texts, repeated=[2]), model).collect()
    )
    assert toxic_row.toxic and [
        eval_texts[0][start:end] for start, end, _ in toxic_row.offending
    ] == ["You ZORKFACES, you!"]
    assert len(clean_rows) == len(eval_texts) and all(
        row.score < 0.05 and not row.offending for row in clean_rows
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    docs = documents(spark, ["bad bad.", "bad bad. bad bad. fine."])
    once, twice = sorted(
        score_toxicity(docs, ToxicityModel({"bad$": 1.0}, leak=0.0)).collect()
    )
    assert twice.score == pytest.approx(1 - (1 - once.score) ** 2) and (
        once.toxic,
        twice.toxic,
    ) == (False, True)
    assert twice.offending == [(0, 8, pytest.approx(once.score))]


def test_stratified_sample_respects_row_and_character_limits(spark, texts):
    docs = documents(spark, texts)
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    assert toxicity._stratified_sample(docs, labels_df, 20, 10**9)[0].num_rows == 20
    assert (
        3_000
        < sum(
            toxicity._stratified_sample(docs, labels_df, 200, 5_000)[0][
                "chars"
            ].to_pylist()
        )
        <= 5_000
    )


@pytest.mark.parametrize(
    ("given", "labels"),
    [
        ([], []),
        (["a b"], [(0, 0)]),
        ([None, ""], [(0, 1), (1, 0)]),
        (["a", "a"], [(0, 1), (1, 1)]),
    ],
)
def test_insufficient_training_data_yields_low_scores(spark, given, labels):
    docs = documents(spark, given)
    scored_rows = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(given) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
