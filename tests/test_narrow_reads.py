"""Filtering by symbol or date reads less data without changing any values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from barwright import Settings
from barwright.catalog import jobs
from tests.odd_market import NOW, make_quote_body
from tests.support import assert_rows_equal, day, append_to_table, write_market_tables

NUM_DAYS = (NOW.date() - day(0)).days


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write tables where ``HALTED`` trades in January 2025 and on the last two days, and ``STALE`` only that January."""
    data_dir = tmp_path_factory.mktemp("narrow")
    closes_by_step = {
        step: [50 + (n * step) % 17 for n in range(NUM_DAYS)] for step in (3, 5, 7)
    }
    halted_closes = closes_by_step[5][:30] + [None] * (NUM_DAYS - 32) + [40, 44]
    write_market_tables(
        data_dir,
        DAILY=closes_by_step[3],
        HALTED=halted_closes,
        STALE=closes_by_step[7][:30],
        **{"MKT.IDX": closes_by_step[7]}
    )
    append_to_table(
        data_dir,
        "dashboard_requests",
        [(1, NOW, ["DAILY", "HALTED"], date(2025, 1, 10), date(2025, 1, 20))],
    )
    append_to_table(
        data_dir,
        "quote_payloads",
        [
            (n, symbol, NOW, make_quote_body(45))
            for n, symbol in enumerate(["DAILY", "STALE"])
        ],
    )
    append_to_table(data_dir, "watchlists", [(1, "DAILY"), (1, "MKT.IDX")])
    return data_dir


@pytest.mark.parametrize("name", ["beta_alpha", "align_with_market", "symbol_metrics"])
def test_symbol_filtered_run_matches_full_run(spark, tables, name):
    full_df = spark.createDataFrame(
        jobs()[name](spark, tables).drop("volume_rank").toArrow()
    )
    for symbols in (("STALE",), ("DAILY", "HALTED")):
        filtered_df = jobs()[name](spark, tables, Settings(symbols=symbols)).drop(
            "volume_rank"
        )
        assert_rows_equal(filtered_df, full_df.filter(F.col("symbol").isin(*symbols)))
