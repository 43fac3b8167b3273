"""Tests for benchmark decontamination, checked against brute-force alignment of every passage with every text."""

import random

import pytest

from barwright.llm import qgrams, queries
from barwright.llm.decontamination import (
    MatchConfig,
    benchmark_matches,
    contamination_report,
    unsearchable_items,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_texts,
    read_sample_column,
    words,
)
from tests.support import make_df, get_sample_dir

ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "c"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("portion", [None, 41])
def test_qgram_search_has_no_false_negatives_or_false_positives(monkeypatch, portion):
    for name in ("_STRETCH", "_HITS", "_BANDS") if portion else ():
        monkeypatch.setattr(qgrams, name, portion)
    rng = random.Random(7)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    passages = [random_text(length) for length in (12, 20, 30, 30)] + ["a" * 30]
    variants = [
        apply_random_edits(rng, rng.choice(passages), rng.randrange(9))
        for _ in range(200)
    ]
    texts = [
        random_text(rng.choice([0, 15])) + variant + random_text(rng.choice([0, 15]))
        for variant in variants
    ]
    index = qgrams.build_index(passages, q=4, error_percent=15)
    min_edits = {}
    for text_id, passage_id, start, end, edits in qgrams.search(
        index, texts, qgrams.build_normalization_table()
    ):
        assert (
            brute_force.substring_edit_distance(
                passages[passage_id], texts[text_id][start:end]
            )
            <= edits
        )
        min_edits[text_id, passage_id] = min(
            edits, min_edits.get((text_id, passage_id), edits)
        )
    assert 80 < len(min_edits) < 190
    assert min_edits == {
        (text_id, passage_id): edits
        for text_id in range(len(texts))
        for passage_id in range(len(passages))
        if (
            edits := brute_force.substring_edit_distance(
                passages[passage_id], texts[text_id]
            )
        )
        <= index.budgets[passage_id]
    }


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [
        item.casefold() for item in read_sample_column("benchmark", "text").values()
    ]
    actual = collect_by_id(queries.decontamination(spark, get_sample_dir("sf0.01")))
    assert {doc_id: row["n_items"] for doc_id, row in actual.items()} == {
        doc_id: sum(item in text.casefold() for item in items)
        for doc_id, text in read_sample_column("documents", "text").items()
    }
    assert 0 < sum(row["contaminated"] for row in actual.values()) < len(actual) / 10


@pytest.mark.parametrize("block_passages", [10, 1_000])
def test_detects_reformatted_partial_and_large_offset_leaks(spark, block_passages):
    item = " ".join(words(random.Random(8), 50))
    leaks = [
        f"😀 ... {item}!",
        item.upper().replace(" ", " | "),
        item[100:190],
        "hay " * 300_000 + item,
    ]
    docs = documents(
        spark, [*leaks, item[:40], "too short", *EDGE_CASE_TEXTS], repeated=[0]
    )
    benchmark = make_df(
        spark,
        [(5, item), (6, item), (7, "too short"), (8, None), (9, "")],
        ITEMS_SCHEMA,
    )
    actual = collect_by_id(
        contamination_report(
            docs, benchmark_matches(docs, benchmark, block_passages=block_passages)
        )
    )
    assert sorted(doc_id for doc_id, row in actual.items() if row["contaminated"]) == [
        0,
        1,
        2,
        3,
        5,
    ]
    for doc_id, offset in ((0, 6), (3, 1_200_000)):
        assert (
            actual[doc_id]["spans"]
            == f"5:{offset}:{offset + len(item)},6:{offset}:{offset + len(item)}"
        )
        assert actual[doc_id]["n_items"] == 2


def test_short_items_match_by_default_and_are_reported_unsearchable_below_min_chars(
    spark,
):
    items = [
        "Who wrote Hamlet, 1603?",
        "小明有五个苹果，吃了两个，还剩几个？",
        "苹果",
        "?!",
    ]
    benchmark = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    docs = documents(
        spark,
        [
            "Quiz: who wrote HAMLET (1603)",
            "who write hamlets 1603",
            f"题目：{items[1]}答案",
            "who 苹",
        ],
    )
    assert sorted(row[:2] for row in benchmark_matches(docs, benchmark).collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (2, 2),
    ]
    assert sorted(
        unsearchable_items(benchmark, MatchConfig(min_chars=3)).collect()
    ) == [(2,), (3,)]


def test_edited_leaks_of_varying_length_match_brute_force_in_single_scan(
    spark, tmp_path
):
    rng = random.Random(9)
    items = [
        "".join(rng.choices("abcdef", k=length))
        for length in (5, 9, 12, 21, 30, 47, 64, 96)
    ]
    texts = [
        f"fed{apply_random_edits(rng, item, rng.randrange(len(item) // 4 + 1))}cab"
        for item in items * 15
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for passage in {
            item[start : start + 64]
            for start in range(0, max(len(item) - 64, 0) + 1, 16)
        }
        if brute_force.substring_edit_distance(passage, text) <= len(passage) // 10
    }
    benchmark = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = (
        queries.decontamination(spark, write_texts(spark, tmp_path, texts))
        .filter("contaminated")
        .collect()
    )
    assert 40 < len(rows) < 110
    assert {
        (row.doc_id, int(span.split(":")[0]))
        for row in rows
        for span in row.spans.split(",")
    } == expected

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = make_df(spark, enumerate(texts), "doc_id long, text string").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    assert {
        row[:2]
        for row in benchmark_matches(docs, benchmark, block_passages=1).collect()
    } == expected
    assert rows_read.value == len(texts)


def test_handles_empty_inputs_and_null_item_id(spark):
    text = "an item that is long enough to count"
    docs = documents(spark, [text])
    benchmark = make_df(spark, [(None, text)], ITEMS_SCHEMA)
    assert benchmark_matches(docs, benchmark).collect() == [
        (0, None, 0, len(text), 1.0)
    ]
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []
    assert benchmark_matches(docs.limit(0), benchmark).collect() == []
