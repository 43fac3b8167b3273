"""End-to-end tests of the corpus pipeline stages. The toxic terms are synthetic."""

import random
from functools import partial

import pytest

import corpus_pipeline
from barwright.llm.__main__ import QUERIES, main
from barwright.runtime import run_concurrently, scratch_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, write_texts, words
from tests.support import make_df


@pytest.fixture
def item() -> list[str]:
    return words(random.Random(10), 30)


@pytest.fixture
def folder(spark, tmp_path, item) -> str:
    """Write a single-item benchmark and labels that mark the first 20 of 60 documents as toxic."""
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(60)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(spark, [(1, " ".join(item))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder, item):
    rng = random.Random(11)
    vocabulary = words(rng, 300)
    doc_words = [
        rng.choices(vocabulary, k=120) + ["zorkface"] * 3 * (doc_id < 20)
        for doc_id in range(60)
    ]
    doc_words += [doc_words[20], doc_words[21] + ["more"], doc_words[22][:50] + item]
    docs = documents(
        spark, [*map(" ".join, doc_words), *EDGE_CASE_TEXTS], repeated=[0, 30]
    )
    expected_drops = {
        "toxicity": range(20),
        "exact_dedup": [20, 63],
        "near_dedup": [61],
        "decontamination": [62],
        "packing": [],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected_drops)

    columns = docs.columns
    remaining_ids = set(range(len(doc_words) + len(EDGE_CASE_TEXTS)))
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, folder))
        remaining_ids -= set(expected_drops[name])
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == remaining_ids, name
        assert name == "packing" or docs.columns == columns
    assert docs.filter("start = 0").count() == len(remaining_ids)


def test_pipeline_handles_empty_corpus(spark, folder):
    packed_df = corpus_pipeline.run(spark, write_texts(spark, folder, []))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)


def test_pipeline_without_labels_or_benchmark_drops_only_duplicates(spark, tmp_path):
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    first, second = (" ".join(words(random.Random(seed), 100)) for seed in (1, 2))
    packed_df = corpus_pipeline.run(
        spark, write_texts(spark, tmp_path, [first, first, second, f"{second} more"])
    )
    assert sorted(packed_df.filter("start = 0").select("doc_id").collect()) == [
        (1,),
        (2,),
    ]


def test_all_queries_return_no_rows_for_empty_corpus(spark, folder):
    make_df(spark, [], "page_id long, url string").write.parquet(
        f"{folder}/pages.parquet"
    )
    write_texts(spark, folder, [])
    results = run_concurrently(
        spark, *(partial(query, spark, folder) for query in QUERIES.values())
    )
    assert [result.collect() for result in results] == [[]] * len(QUERIES)


def test_query_runs_from_cli(spark, tmp_path):
    main(
        [
            "license_scan",
            "--data",
            write_texts(spark, tmp_path, ["MIT License"]),
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved")).first().labels == "mit"
        and len(QUERIES) == 13
    )
