"""Hand-computed cases for the fetch plan, point-in-time signals, factor portfolios, risk contributions and candles."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from barwright.operators import hindsight
from barwright.plans import dashboard, ingestion, research, research_sql
from barwright.streaming import candles
from tests.odd_market import NOW, make_daily_body, make_quote_body
from tests.support import (
    assert_rows_equal,
    collect_column,
    day,
    append_to_table,
    write_market_tables,
    price,
    run_sql,
)
from tests.test_plans import get_query_plan, count_shuffles


def test_fetch_plan_counts_gaps_reuses_cached_payloads_and_respects_rate_limits(
    spark, tmp_path
):
    thursday, friday, monday = (
        date(2026, 2, day_of_month) for day_of_month in (19, 20, 23)
    )
    append_to_table(tmp_path, "stocks", [(1, "HOLE"), (2, "YOUNG"), (4, "BARE")])
    append_to_table(
        tmp_path, "stocks", [{"stock_id": 3, "symbol": "GONE", "is_active": False}]
    )
    bars = [
        (1, thursday),
        (1, monday),
        (2, friday),
        (2, monday),
        (3, thursday),
        (4, date(1970, 1, 1)),
    ]
    append_to_table(
        tmp_path,
        "daily_prices",
        [
            (price_id, *bar, *[price(1)] * 4, None, 1)
            for price_id, bar in enumerate(bars)
        ],
    )
    unknown_symbols = [
        "Z" + "".join(letters) for letters in product("ABCDEFGH", repeat=3)
    ]
    append_to_table(
        tmp_path,
        "watchlists",
        [(1, symbol) for symbol in ["GONE", "bad", "HOLE", "HOLE", *unknown_symbols]]
        + [(2, "HOLE")],
    )
    valid_body = make_daily_body({monday: [1] * 5})
    payloads = [
        ("YOUNG", "compact", 23, valid_body),
        ("YOUNG", "compact", 1, "{}"),
        ("HOLE", "compact", 24, valid_body),
    ]
    for payload_id, (symbol, output_size, age_hours, body) in enumerate(payloads):
        append_to_table(
            tmp_path,
            "daily_payloads",
            [(payload_id, symbol, output_size, NOW - timedelta(hours=age_hours), body)],
        )

    plan = {row[0]: row[1:] for row in ingestion.fetch_plan(spark, tmp_path).collect()}
    assert set(plan) == {"HOLE", "YOUNG", "BARE", *unknown_symbols}
    assert plan["HOLE"] == (3, friday, "compact", 2, None, NOW)
    assert plan["YOUNG"] == (2, date(2026, 2, 24), "compact", 0, 0, None)
    assert plan["BARE"] == (
        None,
        None,
        "full",
        0,
        None,
        NOW + timedelta(days=1, seconds=13 * 12),
    )


def test_point_in_time_signals_have_no_lookahead_bias(spark, tmp_path):
    first_fetch, second_fetch, third_fetch = (
        NOW + timedelta(days=days) for days in range(3)
    )
    records = [(day(n), 10, first_fetch) for n in range(1, 20)] + [
        (day(20), 30, first_fetch)
    ]
    records += [
        (day(20), 10, second_fetch),
        (day(0), 99, third_fetch),
        (day(21), float("nan"), third_fetch),
    ]
    rows = [
        (seq, "A", bar_date, 1, 1, 1, close, 1, fetched_at)
        for seq, (bar_date, close, fetched_at) in enumerate(records, 1)
    ]
    append_to_table(
        tmp_path, "raw_bars", [*rows, (0, "A", day(20), 1, 1, 1, 77, 1, third_fetch)]
    )
    assert [
        row[2:]
        for row in sorted(research.point_in_time_signals(spark, tmp_path).collect())
    ] == [
        (20, day(20), 30, 11, "OVERBOUGHT", 10, 10, "NEUTRAL"),
        (20, day(20), 10, 10, "NEUTRAL", 10, 10, "NEUTRAL"),
        (21, day(20), 10, 10, "NEUTRAL", 10, 10, "NEUTRAL"),
    ]


def test_point_in_time_signals_handle_late_bars_and_corrections_in_one_scan(
    spark, tmp_path, capsys
):
    rng, records = random.Random(5), []
    for symbol, day_offset in product("AB", range(150)):
        delays = [
            rng.choice([0] * 8 + [3, 70]),
            *rng.sample(range(90), rng.randrange(3)),
        ]
        records += [
            (symbol, day(day_offset), rng.choice([9, 10, 12]), day_offset + delay)
            for delay in delays
        ]
    records.sort(key=lambda record: record[-1] + rng.randrange(4))
    rows = [
        (seq, symbol, bar_date, 1, 1, 1, close, 1, NOW + timedelta(days=fetch_offset))
        for seq, (symbol, bar_date, close, fetch_offset) in enumerate(records)
    ]
    append_to_table(tmp_path, "raw_bars", rows)
    signals = hindsight.compute_point_in_time_signals(
        spark.read.parquet(f"{tmp_path}/raw_bars.parquet")
    )
    plan = get_query_plan(signals, capsys)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 4)
    assert_rows_equal(signals, run_sql(tmp_path, research_sql.POINT_IN_TIME_SIGNALS))


def test_factor_portfolios_put_ties_in_same_quintile_and_include_delisted_stocks(
    spark, tmp_path
):
    def make_closes(january_close: float, february_close: float) -> list:
        return [100] * 30 + [january_close] + [february_close] * 28

    delisted_closes = {
        "STOPS": make_closes(100, 70)[:40],
        "UP": make_closes(200, 200)[:31],
    }
    write_market_tables(
        tmp_path,
        DOWN=make_closes(50, 60),
        TIED=make_closes(100, 110),
        **delisted_closes,
    )
    portfolios_df = research.factor_portfolios(spark, tmp_path).filter(
        "factor = 'return_20d'"
    )
    assert [row[1:] for row in sorted(portfolios_df.collect())] == [
        (day(30), 1, 1, 1, 20, 20),
        (day(30), 2, 2, 2, -10, -10),
        (day(30), 4, 1, 1, 0, 0),
    ]


def test_late_quote_updates_later_candles_of_same_day(spark, tmp_path, settings):
    def process_quote(quote_id: int, hour: int, quote_price: int, volume: int) -> list:
        fetched_at = datetime(2026, 2, 25, hour, 59 - quote_id)
        append_to_table(
            tmp_path,
            "quote_payloads",
            [
                (
                    quote_id,
                    "A",
                    fetched_at,
                    make_quote_body(quote_price, volume, fetched_at.date()),
                )
            ]
            * 2,
        )
        return [
            row[2:]
            for row in sorted(
                candles.stream_quote_candles(spark, tmp_path, settings).collect()
            )
        ]

    assert process_quote(1, 11, 20, 500) == [(1, 20, 20, 20, 20, 500, 500)]
    assert process_quote(2, 11, 25, 400) == [(2, 25, 25, 20, 20, 500, 500)]
    assert process_quote(3, 9, 18, 300) == [
        (1, 18, 18, 18, 18, 300, 300),
        (2, 25, 25, 20, 20, 500, 200),
    ]


def test_request_indicators_warm_up_on_bars_before_requested_range(spark, tmp_path):
    write_market_tables(tmp_path, A=[*range(1, 50), 40])
    append_to_table(tmp_path, "dashboard_requests", [(1, NOW, ["A"], day(48), day(49))])
    indicators_df = dashboard.request_indicators(spark, tmp_path)
    assert collect_column(indicators_df, "sma_20") == [39.5, 40]
    assert collect_column(indicators_df, "sma_50") == [None, 25.3]
    assert collect_column(indicators_df, "rsi") == pytest.approx([100, 100 * 13 / 22])
    assert collect_column(indicators_df, "daily_return") == pytest.approx(
        [100 / 48, -900 / 49]
    )
