"""Tests for price store bucket sizing.

Each bucket is processed by one task, so jobs that create a store allocate more buckets when a few stocks have many bars.
"""

import json
from itertools import product
from pathlib import Path

import pytest
from barwright.sources.store import PriceStore
from tests.odd_market import NOW, make_daily_body
from tests.support import day, append_to_table, write_market_tables, make_stored_bars


@pytest.fixture
def market(tmp_path, monkeypatch) -> Path:
    """Write 16 stocks with enough bars to fill five buckets, plus one new bar in each feed."""
    monkeypatch.setattr("barwright.sources.store.BARS_PER_BUCKET", 16)
    write_market_tables(
        tmp_path,
        **{"".join(letters): [10] * 5 for letters in product("ABCD", repeat=2)},
    )
    append_to_table(tmp_path, "raw_bars", [(1, "AA", day(5), 9, 9, 9, 9, 1, NOW)])
    append_to_table(
        tmp_path,
        "daily_payloads",
        [(1, "AA", "compact", NOW, make_daily_body({day(5): [9] * 5}))],
    )
    csv_content = f",open,high,low,close,volume\n{day(5)},9,9,9,9,1"
    append_to_table(
        tmp_path, "processed_files", [(1, "AA_transformed.csv", NOW, csv_content)]
    )
    return tmp_path


def read_store_bucket_count(output_dir: Path) -> int:
    (commit_marker,) = output_dir.glob("*store/committed/00000001")
    return json.loads(commit_marker.read_text())["notes"]["stock_buckets"]


def test_store_resizes_when_bar_count_reaches_twice_capacity(
    spark, tmp_path, monkeypatch
):
    store = PriceStore(spark, str(tmp_path), buckets=2)
    store.upsert(make_stored_bars(spark, A=[1] * 10, B=[2] * 10), NOW)
    for bars_per_bucket, expected_buckets in ((6, 2), (5, 4)):
        monkeypatch.setattr("barwright.sources.store.BARS_PER_BUCKET", bars_per_bucket)
        store.resize()
        assert (store.tables.notes()["stock_buckets"], store.bars().count()) == (
            expected_buckets,
            20,
        )
