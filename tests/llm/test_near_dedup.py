"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from barwright.llm import crowds, lookups, near_dedup, queries
from barwright.llm.components import ConnectedComponents
from barwright.llm.minhash import Banding, shingle_set
from barwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_column,
    words,
)
from tests.support import make_df, get_sample_dir


@pytest.fixture
def confirmed(monkeypatch) -> list[int]:
    """Record how many pairs each step verifies on full shingle sets, asserting that no pair is verified twice."""
    counts = []
    seen_pairs = set()
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs, *args):
        counts.append(len(rows := pairs.collect()))
        seen_pairs.update(map(frozenset, rows))
        assert len(seen_pairs) == sum(counts)
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return counts


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for pos, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[pos] = word
    return edited


@pytest.mark.parametrize("size", [9, 900])
def test_signature_agreement_estimates_jaccard_similarity_even_with_empty_bins(size):
    rng = random.Random(size)
    banding = Banding(32, 6)
    agreements = []
    for _ in range(300):
        pool = [f"{rng.random()}" for _ in range(size * 10 // 9)]
        first, second = (
            banding.signature(shingle_set(" ".join(tokens), 1))
            for tokens in (pool[:size], pool[-size:])
        )
        agreements.append(np.mean(first == second))
        assert np.equal(*banding.buckets(np.array([first, second]))).any()
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.015)


def test_sample_matches_brute_force(spark):
    expected = brute_force.near_duplicates(read_sample_column("documents", "text"), 4)
    assert (
        collect_by_id(queries.near_dedup(spark, get_sample_dir("sf0.01"))) == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, lookups.BROADCAST_ROWS])
def test_finds_edges_between_non_hub_documents(
    spark, confirmed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    variants = [words(rng, 100) for _ in range(3)]
    for _ in range(400):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(1, 3))
        )
    rng.shuffle(variants)
    texts = [" ".join(variant) for variant in variants]
    assert collect_by_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force.near_duplicates(dict(enumerate(texts)), 5)
    assert len(confirmed) == 3


def test_large_cluster_and_shared_passage_need_few_comparisons_per_document(
    spark, confirmed
):
    rng = random.Random(4)
    original = words(rng, 100)
    passage = words(rng, 80)
    similar_texts = [
        " ".join(apply_random_edits(rng, original, 2)) for _ in range(2_500)
    ] + [" ".join(original)]
    distinct_texts = [" ".join(passage + words(rng, 12)) for _ in range(2_500)]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, similar_texts + distinct_texts))
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(5_001)] == [
        0
    ] * 2_501 + list(range(2_501, 5_001))
    assert sum(confirmed) < 10 * len(actual)


def generate_templated_texts(count: int, fields: int = 43) -> list[str]:
    """Generate texts from a template where every six fixed words are followed by one of two possible words.

    Two such texts have a similarity of about 0.55.
    """
    rng = random.Random(5)
    template = [(words(rng, 6), words(rng, 2)) for _ in range(fields)]
    return [
        " ".join(
            word
            for fixed, options in template
            for word in [*fixed, rng.choice(options)]
        )
        for _ in range(count)
    ]


def test_comparisons_scale_linearly_on_templated_texts_without_losing_edges(
    spark, confirmed, monkeypatch
):
    monkeypatch.setattr(crowds, "_TILE_SETS", 50)
    comparison_counts = []
    for count in (600, 1_200):
        texts = generate_templated_texts(count, fields=34)
        confirmed_before = sum(confirmed)
        docs = make_df(spark, enumerate(texts, count * 10), "doc_id long, text string")
        actual = collect_by_id(
            find_near_duplicates(docs, SimilarityConfig(shingle_words=4))
        )
        comparison_counts.append(sum(confirmed) - confirmed_before)
    assert actual == brute_force.near_duplicates(dict(enumerate(texts, count * 10)), 4)
    assert sum(not row["kept"] for row in actual.values()) > 20
    assert comparison_counts[1] < 2.5 * comparison_counts[0] and confirmed[-1] < count


@pytest.mark.parametrize("broadcast_rows", [0, lookups.BROADCAST_ROWS])
def test_large_bucket_yields_only_cross_component_pairs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(crowds, "_TILE_SETS", 10)
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    rows = [(node, min(node, 25), [*range(40), 100 + node]) for node in range(300)]
    dense_group_df = make_df(
        spark, rows, "node long, component long, shingles array<long>"
    )
    candidate_pairs = (
        crowds.dense_group_candidates(dense_group_df, 80, miss_rate=0.01)
        .distinct()
        .collect()
    )
    assert {tuple(sorted(pair)) for pair in candidate_pairs} == {
        (a, b) for a, b in combinations(range(300), 2) if a < 25
    }
    single_bucket_df = dense_group_df.selectExpr(
        "*", "0L AS bucket", "41 AS size", "NULL AS bitmap"
    )
    assert (
        crowds._assign_tiles(single_bucket_df).filter("component = 25").count()
        == 275 * 3
    )


def test_bitmap_filter_has_no_false_negatives_with_mixed_widths():
    rng = np.random.default_rng(6)
    pool = rng.integers(0, 2**63, 160).astype(np.uint64)
    sets = [rng.choice(pool, rng.integers(110, 150), replace=False) for _ in range(150)]
    members = [
        (0, node, node, len(shingles), crowds.parity_bitmap(shingles))
        for node, shingles in enumerate(sets)
    ]
    candidate_pairs = sorted(
        tuple(sorted(pair))
        for pair in crowds._filter_pairs_by_bitmap(members, across=False, percent=80)
    )
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 5 * len(np.intersect1d(sets[a], sets[b]))
        >= 4 * len(np.union1d(sets[a], sets[b]))
    }
    assert (
        len(similar_pairs) > 50
        and similar_pairs <= set(candidate_pairs)
        and len(set(candidate_pairs)) == len(candidate_pairs) < 2 * len(similar_pairs)
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "p q r s",
        "P\tq  r s t",
        "p q r u",
        "p q r s",
    ]
    result_df = find_near_duplicates(
        documents(spark, texts, repeated=[1, 3]), SimilarityConfig(shingle_words=1)
    )
    assert collect_by_id(result_df.distinct()) == brute_force.near_duplicates(
        dict(enumerate(texts)), 1
    )
    assert result_df.count() == len(texts) + 2
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_long_chain_merges_into_one_component_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    monkeypatch.setattr("barwright.llm.components.LINKS_PER_TASK", 1)
    components = ConnectedComponents(spark.range(62))
    components.link(
        make_df(spark, [(node, node + 1) for node in range(1, 60)], "a long, b long")
    )
    assert dict(components.smallest_members().collect()) == {
        0: 0,
        61: 61,
    } | dict.fromkeys(range(1, 61), 1)


def test_full_label_table_is_rewritten_once_regardless_of_iteration_count(
    spark, monkeypatch
):
    monkeypatch.setattr("barwright.llm.components.LINKS_PER_TASK", 1)
    components = ConnectedComponents(spark.range(1_000))
    row_counts = []
    original_scratch_table = lookups.scratch_table

    def scratch_table_spy(df):
        row_counts.append((table := original_scratch_table(df)).count())
        return table

    monkeypatch.setattr(lookups, "scratch_table", scratch_table_spy)
    components.link(make_df(spark, [(1, 2), (2, 3), (3, 4)], "a long, b long"))
    assert (
        len(row_counts) > 3
        and row_counts.count(1_000) == 1
        and components.labels.size == 1_000
    )
    assert {
        old: new for old, new in components.labels.table.collect() if old != new
    } == {2: 1, 3: 1, 4: 1}
