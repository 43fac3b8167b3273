"""Tests for PII detection and the label model. All names, addresses and numbers here are fictitious."""

import re

import numpy as np
import pytest

from barwright.llm import queries
from barwright.llm.pii import LABELERS, labelled_candidates, detect_pii_spans
from barwright.llm.weak_supervision import ABSTAIN, AGAINST, FOR, fit_label_model
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_includes,
    collect_by_id,
    documents,
    generate_random_texts,
    write_texts,
    get_query_plan,
    read_sample_column,
)
from tests.support import get_sample_dir

TEXT_FRAGMENTS = [
    *"a b.c @ @x.y . - + +1 ( ) _ 0 00 25 255. 256. 1.2. 4111 11111111 18 😀 é ٣".split(),
    " ",
    " ",
    "\n",
]
LONG_REPETITIVE_TEXTS = [
    "1 " * 50_000,
    "a@" + "b." * 50_000 + "c",
    "+1" + " " * 100_000,
    "a" * 300_000 + "@",
    "1.2.3.4 " * 10_000,
]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        None,
        "",
        "7" * 500,
        *generate_random_texts(TEXT_FRAGMENTS, 10_000),
        *read_sample_column("documents", "text").values(),
    ]
    actual = collect_by_id(
        queries.personal_data(spark, write_texts(spark, tmp_path, texts))
    )
    assert_includes(
        actual,
        {
            doc_id: brute_force.detect_pii(text or "")
            for doc_id, text in enumerate(texts)
        },
    )
    assert all(
        sum(row[f"n_{kind}"] for row in actual.values()) > 40
        for kind in ("email", "ip", "card", "phone")
    )


def test_sample_yields_only_base_spans(spark):
    for row in queries.personal_data(spark, get_sample_dir("sf0.01")).collect():
        assert row.spans.count(":") == 2 * (
            row.n_email + row.n_ip + row.n_card + row.n_phone
        )


def test_handles_long_repetitive_texts_duplicate_rows_and_empty_input(spark, capsys):
    docs = documents(spark, LONG_REPETITIVE_TEXTS + EDGE_CASE_TEXTS, repeated=[1, 4])
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(labelled_candidates(docs), capsys)
    )
    counts = detect_pii_spans(docs).groupBy("doc_id", "kind").count()
    assert sorted(counts.collect()) == [(1, "email", 1), (4, "ip", 10_000)]
    assert detect_pii_spans(documents(spark, [])).collect() == []


def test_weak_supervision_detects_pii_missed_by_base_patterns(spark):
    pii_by_template = {
        "Dear {}, thank you": "Maria Quillfeather",
        "Dear {}": "John McDonald",
        "Dear {}: welcome": "Sarah O'Brien",
        "ask Dr. {} about it": "Okonkwo",
        "Herr {} sagte": "Klaus-Dieter von der Quell",
        "a letter from {} came": "Peter Zandrow",
        "she was born on {}.": "1987-03-14",
        "he lives at {} now": "12 Harrowgate Road",
        "please call {} today": "(212) 555-0142",
        "her ssn is {}": "123-45-6789",
    }
    non_pii_texts = [
        "the Northern Lights shone",
        "out on 2021-05-06.",
        "see 3 Blind Mice",
        "order 1234567890123",
        "in Paul Street",
    ]
    texts = [
        template.format(value) for template, value in pii_by_template.items()
    ] * 5 + non_pii_texts * 200
    spans = detect_pii_spans(documents(spark, texts)).collect()
    assert sorted(
        texts[span.doc_id][span.start : span.end] for span in spans
    ) == sorted([*pii_by_template.values()] * 5)
    assert not any(span.base for span in spans)


def test_context_features_detect_name_when_all_labelers_abstain(spark):
    first_names = "Anna Carlos Claire Daniel Emma Hans Julia Luis".split()
    texts = [f"it was signed by {name} Zandrow yesterday" for name in first_names * 10]
    texts += [
        f"we saw {word} Lights shine" for word in ("Northern", "Harbour", "City")
    ] * 200
    texts += ["it was signed by Quill Zandrow yesterday", "we saw Quill Zandrow shine"]
    docs = documents(spark, texts)
    votes = (
        labelled_candidates(docs)
        .where(f"doc_id = {len(texts) - 2}")
        .select(*LABELERS)
        .collect()
    )
    assert votes == [(ABSTAIN,) * len(LABELERS)]
    assert sorted(span.doc_id for span in detect_pii_spans(docs).collect()) == [
        *range(80),
        len(texts) - 2,
    ]


def test_label_model_learns_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.7, 0.65, 0.6])
    true_labels = rng.random(40_000) < 0.4
    votes = np.where(
        (rng.random((len(true_labels), 4)) < accuracies) == true_labels[:, None],
        FOR,
        AGAINST,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    feature = (rng.random(len(true_labels)) < 0.8) == true_labels
    rows, counts = np.unique(
        np.column_stack([votes, feature]), axis=0, return_counts=True
    )
    model = fit_label_model(rows[:, :4], np.eye(2)[rows[:, 4]], counts)

    positive_class_probs = model.reliabilities[:, 1]
    assert positive_class_probs[:, FOR] / (
        1 - positive_class_probs[:, ABSTAIN]
    ) == pytest.approx(accuracies, abs=0.05)
    predicted = (
        model.weights[feature.astype(int)]
        + model.evidence[np.arange(4), votes].sum(axis=1)
        > 0
    )
    majority_vote = (votes == FOR).sum(axis=1) > (votes == AGAINST).sum(axis=1)
    assert (
        np.mean(predicted == true_labels) > np.mean(majority_vote == true_labels) + 0.08
    )


@pytest.mark.parametrize(
    ("votes", "counts", "expected"),
    [
        ([(ABSTAIN, AGAINST), (ABSTAIN, ABSTAIN)], [25, 450], [False, False]),
        ([(ABSTAIN, FOR), (ABSTAIN, ABSTAIN)], [3, 10_000], [True, False]),
        (
            [(AGAINST, FOR), (FOR, FOR), (AGAINST, ABSTAIN)],
            [50, 180, 110],
            [False, True, False],
        ),
    ],
    ids=["rare objection", "rare support", "two labelers disagree"],
)
def test_label_model_does_not_invert_sparse_votes(votes, counts, expected):
    model = fit_label_model(np.array(votes), np.eye(len(votes)), np.array(counts))
    assert (
        list(model.weights + model.evidence[np.arange(2), votes].sum(axis=1) > 0)
        == expected
    )
