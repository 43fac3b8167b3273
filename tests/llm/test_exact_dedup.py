"""Tests for exact deduplication within a batch and against the digest index of earlier batches."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from barwright.llm import lookups, queries, queries_sql
from barwright.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_texts,
    write_texts,
    get_query_plan,
)
from tests.support import assert_rows_equal, make_df, run_sql, get_sample_dir


def collect_dedup_results(docs, index) -> list[tuple]:
    return sorted(
        find_exact_duplicates(docs, index)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_sample_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    assert_rows_equal(
        queries.exact_dedup(spark, sample_dir),
        run_sql(sample_dir, queries_sql.EXACT_DEDUP, ["documents"]),
    )


def test_duplicate_groups_match_direct_text_comparison(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(["a", "A", " ", "é", "e\u0301"], 1_000, longest=4),
        *["copied"] * 500,
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        matching_ids = [
            other_id
            for other_id, candidate in enumerate(texts)
            if (candidate or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected[doc_id] = (
            max(matching_ids),
            len(matching_ids),
            doc_id == max(matching_ids),
            digest,
        )
    actual = collect_by_id(
        queries.exact_dedup(spark, write_texts(spark, tmp_path, texts))
    )
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


def test_indexed_documents_take_precedence_and_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "the owner's index")
    first_batch = make_df(
        spark, [(1, "a"), (2, "a"), (3, "A")], "doc_id long, text string"
    )
    second_batch = make_df(
        spark, [(7, "a"), (8, "a "), (9, "a ")], "doc_id long, text string"
    )
    assert collect_dedup_results(first_batch, DigestIndex(spark, path, buckets=3)) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    reopened_index = DigestIndex(spark, path, buckets=8)
    for _ in range(2):
        assert collect_dedup_results(second_batch, reopened_index) == [
            (7, 2, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
    assert (
        reopened_index.buckets,
        DigestIndex(spark.newSession(), path).entries().count(),
    ) == (3, 3)


def test_anti_join_shuffles_only_the_incoming_batch(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    groups = spark.range(100).select(
        F.unhex(F.sha2(F.hex("id"), 256)).alias("digest"), F.col("id").alias("keep_id")
    )
    index.admit(groups)
    plan = get_query_plan(index.join(groups, "left_anti"), capsys)
    assert (
        re.search("SortMergeJoin .* LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets", [None, 2, 6])
def test_compacted_index_has_one_file_per_bucket_and_skips_sort(
    spark, tmp_path, capsys, buckets
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=3)
    groups = spark.range(300).select(
        F.unhex(F.sha2(F.hex("id"), 256)).alias("digest"), F.col("id").alias("keep_id")
    )
    for batch_id in range(3):
        index.admit(groups.filter(F.col("keep_id") % 3 == batch_id))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    assert_rows_equal(compacted_index.entries(), groups)
    assert (
        len(list(tmp_path.glob("compact/*/*.parquet")))
        == compacted_index.buckets
        == (buckets or 3)
    )
    assert [
        get_query_plan(digest_index.join(groups, "left_anti"), capsys).count("- Sort ")
        for digest_index in (index, compacted_index)
    ] == [2, 1]


def test_handles_edge_cases_and_hot_key(spark, tmp_path, monkeypatch):
    docs = documents(spark, EDGE_CASE_TEXTS + ["copy"] * 5_000, repeated=[0, 3, 3])
    last_id = len(EDGE_CASE_TEXTS) + 4_999
    actual = collect_dedup_results(docs, DigestIndex(spark, str(tmp_path)))
    assert actual[:4] == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
    ]
    assert {row[1:3] for row in actual[len(EDGE_CASE_TEXTS) :]} == {(last_id, 5_000)}

    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    deduplicated_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *range(1, len(EDGE_CASE_TEXTS)),
        last_id,
    ]
    assert (
        drop_exact_duplicates(
            documents(spark, []), DigestIndex(spark, str(tmp_path / "new"))
        ).collect()
        == []
    )
