"""Tests for license detection, covering agreement with brute-force search and fuzzy matching of edited notices."""

import random
import re

import pytest

from barwright.llm import licenses, queries
from barwright.llm.license_templates import NOTICES, TEMPLATES, Template
from barwright.llm.licenses import license_spans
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

TEXT_FRAGMENTS = [
    "MIT ",
    "mit",
    "License",
    " license ",
    "Apache-",
    "general\n",
    "PUBLIC_",
    "general public ",
    *"éİ2.",
]


def test_finds_every_base_phrase_occurrence(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license " * 20_000,
        *generate_random_texts(TEXT_FRAGMENTS, 2_000),
        *read_sample_column("documents", "text").values(),
    ]
    actual = collect_by_id(
        queries.license_scan(spark, write_texts(spark, tmp_path, texts))
    )
    assert_includes(
        actual,
        {
            doc_id: brute_force.detect_licenses(text or "")
            for doc_id, text in enumerate(texts)
        },
    )
    for row in actual.values():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])
    assert "cc-by-nc" in {row["labels"] for row in actual.values()}


def test_merges_adjacent_diagonals_into_one_span_verified_by_edit_distance(spark):
    tokens = [f"w{i}" for i in range(20)]
    variants = [
        ["before", *tokens, "after"],
        tokens[:6] + ["added", "words"] + tokens[6:13] + tokens[14:],
        tokens[2:],
        tokens[:10] + ["filler"] * 5 + tokens[10:],
        tokens[:5] + tokens[9:13] + tokens[5:9] + tokens[13:],
        tokens * 2,
    ]
    docs = documents(spark, map(" ".join, variants), repeated=[1])
    spans = license_spans(docs, [Template("own", " ".join(tokens), edit_percent=20)])
    assert sorted(
        spans.select("doc_id", "start_word", "end_word", "similarity").collect()
    ) == [
        (0, 1, 21, 1),
        (1, 0, 21, 0.85),
        (2, 0, 18, 0.9),
        (5, 0, 20, 1),
        (5, 20, 40, 1),
    ]


def test_labels_notice_that_omits_license_name(spark, capsys):
    notice = """ * Redistribution and use in source and object forms, with or without
                 * modification, are hereby permitted provided that the following conditions are met:"""
    spans = license_spans(documents(spark, [notice]))
    plan = get_query_plan(spans, capsys)
    assert [row.label for row in spans.collect()] == ["bsd"]
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and len(re.findall("(?<!Broadcast)Exchange", plan)) == 1
    )


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        replacement = rng.choice([[], ["other"], [rng.choice(tokens)]])
        tokens = tokens[:pos] + replacement + tokens[pos + rng.randrange(2) :]
    return tokens


def test_edited_notice_similarity_matches_brute_force_edit_distance(spark):
    rng = random.Random(2)
    template_tokens = {
        TEMPLATES.index(notice): re.findall("[a-z0-9]+", notice.text.lower())
        for notice in NOTICES
    }
    variants = [
        (
            template_id,
            rng.choice([[], ["some", "words"]])
            + apply_random_edits(rng, tokens, rng.randint(0, len(tokens) // 3)),
        )
        for template_id, tokens in list(template_tokens.items()) * 150
    ]
    expected = {
        doc_id: pytest.approx(1 - edits / len(template_tokens[template_id]))
        for doc_id, (template_id, variant) in enumerate(variants)
        if (
            edits := brute_force.substring_edit_distance(
                template_tokens[template_id], variant
            )
        )
        <= len(template_tokens[template_id]) // 5
    }
    spans = license_spans(
        documents(spark, [" ".join(variant) for _, variant in variants])
    )
    best_matches = spans.groupBy("doc_id", "template").max("similarity").collect()
    assert 700 < len(expected) < 1_100
    assert {
        doc_id: similarity
        for doc_id, template_id, similarity in best_matches
        if template_id == variants[doc_id][0]
    } == expected


def test_long_template_yields_one_span_and_excerpt_scores_proportionally(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "PASSAGES_PER_PASS", 20)
    tokens = [f"w{i}" for i in range(1_500)]
    variants = [
        ["before", *tokens],
        tokens[:700] + ["added"] + tokens[700:-1],
        tokens[300:600],
    ]
    spans = license_spans(
        documents(spark, map(" ".join, variants)),
        [Template("long", " ".join(tokens), 20)],
    )
    assert sorted(
        spans.select("doc_id", "start_word", "end_word", "similarity").collect()
    ) == [
        (0, 1, 1_501, 1),
        (1, 0, 1_500, 1_499 / 1_500),
        (2, 0, 300, 0.2),
    ]


def test_labels_spdx_identifiers_and_deduplicates_rows(spark, tmp_path):
    tags = [
        f"// SPDX-License-Identifier: {name}"
        for name in ("MIT", "Apache-2.0", "GPL-3.0-or-later", "LGPL-2.1")
    ]
    documents(spark, tags, repeated=[0]).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.license_scan(spark, tmp_path))
    assert [actual[doc_id]["labels"] for doc_id in range(4)] == [
        "mit",
        "apache",
        "gpl",
        "lgpl",
    ]


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert license_spans(documents(spark, [])).collect() == []
    for invalid_template in (
        Template("no word", "..."),
        Template("anything", "word", edit_percent=100),
    ):
        with pytest.raises(ValueError, match="templates"):
            license_spans(documents(spark, []), [invalid_template])
