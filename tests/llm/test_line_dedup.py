"""Tests for removing common lines from documents, in a single batch or incrementally."""

import random
import re
from collections import Counter

import pytest

from barwright.llm import lookups, queries, queries_sql
from barwright.llm.line_dedup import LineCountStore, drop_common_lines, line_hashes
from barwright.sources.filesystem import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_includes,
    collect_by_id,
    documents,
    get_query_plan,
)
from tests.support import assert_rows_equal, run_sql, get_sample_dir


def key_of(line: str) -> bytes:
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


def cleaned(texts: list, min_docs: int, previous_texts: list = ()) -> dict[int, dict]:
    doc_freqs = Counter(
        key
        for text in [*previous_texts, *texts]
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    results = {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if doc_freqs[key_of(line)] < min_docs]
        results[doc_id] = {
            "text": "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
        }
    return results


def pages(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)

    def random_line() -> str:
        word = rng.choice(["menu", "MENU", "é", "É", "\xa0é", ""]) + rng.choice(
            ["", str(rng.randrange(25))]
        )
        return rng.choice(["", " ", "\t\x0b"]) + word + rng.choice(["", "\r"])

    return [
        "\n".join(random_line() for _ in range(rng.randint(1, 8))) for _ in range(count)
    ]


def test_sample_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = run_sql(sample_dir, queries_sql.LINE_DEDUP, ["documents"])
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_rows_equal(queries.line_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("broadcast_rows", [0, lookups.BROADCAST_ROWS])
def test_handles_edge_cases_and_hot_key(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        "twice",
        "twice\n" * 5,
        *pages(1, 90),
        *EDGE_CASE_TEXTS,
        "Footer\nown\n" * 100_000,
    ]
    texts += [f"{i}\nfooter" for i in range(1500)]
    result_df = drop_common_lines(
        documents(spark, texts, repeated=[0, 0]),
        LineCountStore(spark, str(tmp_path), 3),
        "all",
    )
    assert_includes(collect_by_id(result_df), cleaned(texts, 3))


def test_store_compacts_runs_by_level_and_survives_reopening_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch_id: int) -> dict:
        store = LineCountStore(
            spark, str(tmp_path), min_docs=3, fanout=2, buckets=2 + batch_id
        )
        return collect_by_id(
            drop_common_lines(
                documents(spark, pages(batch_id, 20)),
                store,
                f"crawl/{batch_id}",
                batches=1,
            )
        )

    def fail_publish(*_):
        raise ConnectionError("stopped")

    previous_texts, runs_per_level = [], []
    for batch_id in range(5):
        if batch_id == 3:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(Folder, "publish", fail_publish)
                process_batch(batch_id)
            process_batch(batch_id)
        assert_includes(
            process_batch(batch_id), cleaned(pages(batch_id, 20), 3, previous_texts)
        )
        previous_texts += pages(batch_id, 20)
        runs_per_level.append(
            [len(level) for level in LineCountStore(spark, str(tmp_path), 3).levels()]
        )
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    with pytest.raises(ValueError, match="min_docs"):
        LineCountStore(spark, str(tmp_path), 4)


def test_batch_skips_known_common_lines_without_shuffling_stored_runs(
    spark, tmp_path, capsys
):
    store = LineCountStore(spark, str(tmp_path), 2)
    store.add(line_hashes(documents(spark, ["menu\nonce", "menu"])), "first")
    second_batch = line_hashes(documents(spark, ["menu\nonce\nnew"]))
    plan = get_query_plan(store.unsettled(second_batch), capsys)
    assert plan.count("Exchange") == 1 and re.search(
        "SortMergeJoin.*LeftAnti.*partial_count", plan, re.DOTALL
    )
    store.add(second_batch, "second")
    assert [run.count() for run in store.levels()[0]] == [2, 2]
    assert store.common().count() == 2 and "Exchange" not in get_query_plan(
        store.common(), capsys
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    store = LineCountStore(spark, str(tmp_path), 10)
    assert store.common().count() == 0
    result_df = drop_common_lines(documents(spark, []), store, "none")
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "n_lines", "n_dropped", "dropped"],
        0,
    )
