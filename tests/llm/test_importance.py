"""Tests for importance resampling, checked against an in-memory reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from barwright.llm import queries
from barwright.llm.importance import (
    NgramFeatureConfig,
    filter_sampled_documents,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_includes,
    collect_by_id,
    documents,
    generate_random_texts,
    read_sample_column,
    words,
)
from tests.support import make_df, get_sample_dir


def compute_reference_sample(
    texts: dict,
    target_texts: list,
    min_words: int = 20,
    longest: int = 2,
    size: int = 10_000,
) -> dict:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, longest + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % size for ngram in ngrams]

    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    raw_total = raw_counts.total() + size
    target_total = target_counts.total() + size
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = {}
    for doc_id, buckets in features.items():
        weight = (
            sum(log_ratios[bucket] for bucket in buckets) // len(buckets)
            if buckets
            else 0
        )
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows[doc_id] = {
            "n_features": len(buckets),
            "weight": weight,
            "score": score,
            "rank": None,
        }
    ranked = sorted(
        (-rows[doc_id]["score"], doc_id)
        for doc_id, text in texts.items()
        if len(tokenize(text)) >= min_words
    )
    for rank, (_, doc_id) in enumerate(ranked[: 25 * len(ranked) // 100], 1):
        rows[doc_id]["rank"] = rank
    return rows


def test_sample_matches_reference_implementation(spark):
    expected = compute_reference_sample(
        read_sample_column("documents", "text"),
        list(read_sample_column("benchmark", "text").values()),
    )
    result_df = queries.importance_resampling(spark, get_sample_dir("sf0.01"))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_includes(collect_by_id(result_df), expected)


@pytest.mark.parametrize("target", [[], [None, "", "ab É ab", "ab É ab", "7 é"]])
def test_handles_edge_cases_and_tied_scores_across_partitions(spark, configure, target):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_texts(
            ["ab", "AB", "É", "é", "7", " ", "_", "\n", "`", "😀"], 300
        )
        + ["ab ab é"] * 3000
    )
    docs = documents(spark, texts, repeated=[3, 20])
    target_df = make_df(spark, [(text,) for text in target], "text string")
    expected = compute_reference_sample(
        dict(enumerate(texts)), target, min_words=3, longest=3, size=101
    )
    scores = [row["score"] for row in expected.values() if row["rank"]]
    assert len(set(scores)) < len(scores)
    assert_includes(
        collect_by_id(
            resample(docs, target_df, min_words=3, features=NgramFeatureConfig(3, 101))
        ),
        expected,
    )


def test_resampling_favours_target_distribution(spark):
    rng = random.Random(4)
    topics = [words(rng, 30), words(rng, 30)]
    texts = [" ".join(rng.choices(topics[i % 2], k=40)) for i in range(400)]
    target_df = make_df(
        spark, [(" ".join(rng.choices(topics[0], k=20_000)),)], "text string"
    )
    docs = documents(spark, texts)
    result_df = resample(docs, target_df)
    sampled_ids = [
        doc_id for doc_id, row in collect_by_id(result_df).items() if row["rank"]
    ]
    assert len(sampled_ids) == 100 and sum(doc_id % 2 for doc_id in sampled_ids) < 10
    assert collect_by_id(filter_sampled_documents(docs, result_df)) == collect_by_id(
        docs.filter(docs.doc_id.isin(sampled_ids))
    )


def test_empty_input_returns_empty_result(spark):
    result_df = resample(documents(spark, []), documents(spark, ["a"]))
    assert (result_df.columns[:5], result_df.count()) == (
        ["doc_id", "n_features", "weight", "score", "rank"],
        0,
    )
