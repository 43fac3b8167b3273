"""Tests that the store's bucketing and last-bars table reduce shuffles, row rewrites, file reads and Spark jobs."""

import re
from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barwright.catalog import jobs
from barwright.operators import maintenance
from barwright.operators.ranking import with_row_numbers
from barwright.schemas import TABLES
from barwright.sources.store import STOCKS_PER_BUCKET, PriceStore, suggest_bucket_count
from tests.odd_market import NOW
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    write_market_tables,
    make_stored_bars,
)
from tests.test_plans import count_shuffles


def test_correction_rewrites_one_bucket_without_extra_aggregation_jobs(
    spark, tmp_path, monkeypatch
):
    write_market_tables(
        tmp_path,
        **{"".join(letters): [10] * 100 for letters in product("ABCDEFGH", repeat=2)},
    )
    store = PriceStore(spark, str(tmp_path / "store"))
    source_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("stocks", "daily_prices")
    ]
    with monkeypatch.context() as patch:
        for action in ("count", "first"):
            patch.setattr(
                type(source_dfs[0]),
                action,
                lambda _: pytest.fail("A total took a job of its own"),
            )
        store.create(*source_dfs)
        version = store.upsert(
            make_stored_bars(spark, AA=[None] * 95 + [11] + [None] * 4 + [12]), NOW
        )

    written_files = sorted(
        tmp_path.glob(f"store/*/version={version}/*/bucket=*/*.parquet")
    )
    price_count, last_bar_count, stock_count = (
        pq.read_metadata(file).num_rows for file in written_files
    )
    assert price_count < 10 * 64 // 2 and (last_bar_count, stock_count) == (
        maintenance.RECENT_BAR_COUNT,
        1,
    )
    id_stats = (
        store.prices().select(F.count_distinct("price_id"), F.max("price_id")).first()
    )
    assert id_stats == (
        6_401,
        store.tables.notes()["largest_price_id"],
    ) and store.latest_date() == day(100)
    assert_rows_equal(store.last_bars(), maintenance.last_bars(store.prices()))


def test_store_can_be_created_empty(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    store.create(
        *(make_df(spark, [], TABLES[name]) for name in ("stocks", "daily_prices"))
    )
    assert (store.latest_date(), store.bars().count(), store.last_bars().count()) == (
        None,
        0,
        0,
    )
    store.upsert(make_stored_bars(spark, A=[1, 2]), NOW)
    assert (store.latest_date(), store.bars().count(), store.last_bars().count()) == (
        day(1),
        2,
        2,
    )


def test_bucket_count_scales_with_stock_count():
    assert [
        stock_count / suggest_bucket_count(stock_count)
        for stock_count in (10**6, 10**9)
    ] == [STOCKS_PER_BUCKET] * 2


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_numbers(spark.range(1000), [F.desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1 and sorted(numbered_df.collect()) == [
        (n, 1000 - n) for n in range(1000)
    ]
    assert with_row_numbers(spark.range(0), ["id"], "number").collect() == []
