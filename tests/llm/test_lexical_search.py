"""Tests that ranked search matches exhaustive scoring and that term-pair bounds prune more than single-term bounds."""

import math
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from barwright.llm import maxscore, queries, queries_sql
from barwright.llm.lexical_index import (
    LexicalIndex,
    build_index,
    build_incremental_postings,
)
from barwright.llm.lexical_search import build_pair_postings, build_query_blocks, search
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, make_df, run_sql, get_sample_dir

ITEMS_SCHEMA = "item_id long, text string, term string, weight string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_top_k(texts: list, items: dict[int, str | None], k: int) -> list[tuple]:
    term_freqs_by_doc = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in enumerate(texts)
        if tokenize(text)
    }
    num_docs = len(term_freqs_by_doc)
    total_tokens = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def bm25_score(term_freqs: Counter, query_terms: set) -> int:
        length_norm = 20 * (50 + 50 * term_freqs.total() * num_docs // total_tokens)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms
        )

    rows = []
    for item_id, text in items.items():
        query_terms = set(tokenize(text))
        scores = sorted(
            (-bm25_score(term_freqs, query_terms), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        ]
    return sorted(rows)


def generate_zipf_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"{prefix}{i}" for i in range(150) for prefix in ("W", "é")]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        ", ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def test_sample_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = run_sql(
        sample_dir, queries_sql.RANKED_SEARCH, ["documents", "benchmark"]
    )
    assert expected.num_rows > 1000
    assert_rows_equal(queries.ranked_search(spark, sample_dir), expected)


def test_top_k_matches_brute_force_across_segments_blocks_and_pair_postings(
    spark, tmp_path
):
    texts = generate_zipf_texts(1, 400, 60) + ["w140 w141 w0"] * 200 + EDGE_CASE_TEXTS
    items = dict(
        enumerate(
            [
                *generate_zipf_texts(2, 30, 15),
                "w141 W140 w141",
                "unknown",
                "É1",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    item_rows = [*items.items(), (0, items[0]), (None, "w1")]
    build_index(
        documents(spark, texts, repeated=[0, 450]), segment_bytes=4000
    ).lists.write.parquet(f"{tmp_path}/lists")
    index = LexicalIndex.of(spark.read.parquet(f"{tmp_path}/lists"))
    blocks = build_query_blocks(
        index, make_df(spark, item_rows, ITEMS_SCHEMA), block_terms=120
    )
    assert len(blocks) > 1 and index.lists.select("segment").distinct().count() > 10
    for k, query_log in ((7, blocks), (1, blocks[:1]), (2000, blocks[1:])):
        result_df = search(index, build_pair_postings(index, query_log), blocks, k)
        assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
            texts, items, k
        )


def test_incremental_index_matches_brute_force_even_with_stale_pair_postings(
    spark, tmp_path
):
    texts = (
        generate_zipf_texts(4, 500, 60)
        + ["filler " * 40] * 3000
        + generate_zipf_texts(5, 20, 60)
        + [None, ""]
    )
    items = dict(enumerate(generate_zipf_texts(6, 30, 8)))
    path = f"{tmp_path}/lists"
    docs = documents(spark, texts, repeated=[3505]).coalesce(2)
    items_df = make_df(spark, items.items(), ITEMS_SCHEMA)
    initial_index = build_index(docs.filter("doc_id < 500"), segment_bytes=4000)
    stale_pairs = build_pair_postings(
        initial_index, build_query_blocks(initial_index, items_df)
    )
    initial_index.lists.write.parquet(path)
    build_incremental_postings(
        initial_index, docs.filter("doc_id >= 400")
    ).write.parquet(path, mode="append")

    updated_index = LexicalIndex.of(spark.read.parquet(path))
    assert build_incremental_postings(updated_index, docs).isEmpty()
    blocks = build_query_blocks(updated_index, items_df)
    expected = brute_force_top_k(texts, items, 3)
    for pairs in (build_pair_postings(updated_index, blocks), stale_pairs):
        assert (
            sorted(map(tuple, search(updated_index, pairs, blocks, 3).collect()))
            == expected
        )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "a")]), ([None, "..."], [(1, "a")]), (["a", "b"], [])],
)
def test_empty_index_or_query_set_returns_empty_result(spark, texts, items):
    index = build_index(documents(spark, texts))
    blocks = build_query_blocks(index, make_df(spark, items, ITEMS_SCHEMA))
    result_df = search(index, build_pair_postings(index, blocks), blocks, 5)
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_handles_document_count_above_segment_capacity(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id % 69000 = 65535, 'a b', 'b') AS text"
    )
    index = build_index(
        docs.union(
            make_df(spark, [(-(2**62), "A")], "doc_id long, text string")
        ).coalesce(1)
    )
    blocks = build_query_blocks(index, make_df(spark, [(1, "a b")], ITEMS_SCHEMA))
    assert [
        row.doc_id
        for row in search(
            index, build_pair_postings(index, blocks), blocks, 5
        ).collect()
    ] == [-(2**62), 65_535]


def test_pair_bounds_are_valid_and_prune_more_than_single_term_bounds():
    rng, num_docs = np.random.default_rng(3), 3000
    impacts = np.zeros((12, num_docs), np.int64)
    for term_id, doc_freq in enumerate(
        [900, 400, 90, 70, 50, 40, 30, 25, 20, 15, 12, 10]
    ):
        impacts[term_id, rng.choice(num_docs, doc_freq, replace=False)] = rng.integers(
            30, 100, doc_freq
        ) * (term_id + 3)
    postings = [
        maxscore.TermPostings(np.flatnonzero(row), row[row > 0], int(row.max()))
        for row in impacts
    ]
    pairs = [
        {
            first: maxscore.intersect_postings(postings[last], postings[first])
            for first in (last - 1, last - 3)
            if first >= 0
        }
        for last in range(len(postings))
    ]
    max_impacts = [term.top for term in postings]
    pair_bounds = maxscore.prefix_bounds(max_impacts, pairs)
    single_bounds = maxscore.prefix_bounds(max_impacts, [{}] * len(postings))
    assert np.all(impacts.cumsum(axis=0).max(axis=1) <= pair_bounds[1:]) and np.all(
        np.array(pair_bounds) <= single_bounds
    )
    assert pair_bounds == sorted(pair_bounds)

    scores = impacts.sum(axis=0)
    threshold = maxscore.initial_threshold(postings, pairs, 5)
    assert 1 < threshold <= np.sort(scores)[-5]
    assert bisect_left(pair_bounds, np.sort(scores)[-1]) > bisect_left(
        single_bounds, np.sort(scores)[-1]
    )
    doc_indices, actual_scores = maxscore.score_above_threshold(
        postings, pair_bounds, threshold, num_docs
    )
    assert (
        doc_indices.tolist() == np.flatnonzero(scores >= threshold).tolist()
        and actual_scores.tolist() == scores[doc_indices].tolist()
    )
