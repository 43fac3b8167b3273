"""Check job outputs against hand-computed values."""

import math
from datetime import date

import pytest

from barwright.catalog import jobs
from tests.odd_market import NOW
from tests.support import day, append_to_table, write_market_tables, price


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the test's tables and returns sorted rows, with floats as pytest.approx."""

    def run_job(name: str) -> list[tuple]:
        rows = sorted(jobs()[name](spark, tmp_path).collect())
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def test_return_moments_and_density(tmp_path, run):
    # The returns are 0, 0, 0 and 100 percent: mean 25, standard deviation 50, z-scores -0.5 (three times) and 1.5.
    write_market_tables(tmp_path, A=[1, 1, 1, 1, 2])
    assert run("return_moments") == [("A", 4, 25, 50, -25, 75, 2, 4)]
    bandwidth = 50 * 4**-0.2
    tail_weight = math.exp(-((100 / bandwidth) ** 2) / 2)
    peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    density = run("return_density")
    assert [density[0], density[-1]] == [
        ("A", 0, 0, peak * (3 + tail_weight) / 4),
        ("A", 199, 100, peak * (3 * tail_weight + 1) / 4),
    ]


def test_var_backtest_reports_breach_after_100_flat_days(tmp_path, run):
    write_market_tables(tmp_path, A=[10] * 101 + [9, 9, 10, 10])
    assert run("var_backtest") == [("A", 4, 1, 25, day(101), 0)]


def test_detects_splits_and_adjusts_prices(tmp_path, run):
    # 105 to 50 is exactly 5 percent off a 2:1 ratio. B is one tick further off, and C halves over 31 days.
    write_market_tables(
        tmp_path, A=[105, 50, 150], B=[105.0001, 50], C=[2] + [None] * 30 + [1]
    )
    assert run("suspected_splits") == [
        ("A", day(1), day(0), 105, 50, "forward", 2, -5500 / 105, -500 / 105),
        ("A", day(2), day(1), 50, 150, "reverse", 3, 200, 0),
    ]
    assert run("split_adjusted_prices")[:3] == [
        ("A", day(0), 1.5, *[157.5] * 4, 200 / 3, None),
        ("A", day(1), 3, *[150] * 4, 100 / 3, -500 / 105),
        ("A", day(2), 1, *[150] * 4, 100, 0),
    ]


def test_feed_audits_report_gaps_quality_issues_and_mismatches(tmp_path, run):
    write_market_tables(tmp_path, A=[5, 5, None, 5])
    records = [
        (1, day(3), 5, 5, 100),
        (2, day(0), 5, 5, 100),
        (3, day(3), 5, 6, 7),
        (4, day(4), math.nan, 5, None),
    ]
    rows = [
        (seq, "A", bar_date, open_price, 5, 5, close, volume, NOW)
        for seq, bar_date, open_price, close, volume in records
    ]
    append_to_table(tmp_path, "raw_bars", rows + rows[1:2])
    assert run("missing_dates") == [("A", day(1), 2), ("A", day(2), 2)]
    assert run("data_quality_report") == [("A", 5, 1, 3, 2, 2, 1, 1, 1)]
    assert run("store_reconciliation") == [
        ("A", day(1), "not_in_feed", None, None, 5),
        ("A", day(3), "differs", "close,volume", 6, 5),
        ("A", day(4), "not_stored", None, 5, None),
    ]


def test_trailing_five_years_excludes_cutoff_date(tmp_path, run):
    append_to_table(
        tmp_path,
        "raw_bars",
        [
            (day_of_month, "A", date(2021, 2, day_of_month), 1, 2, 1, 2, 3, NOW)
            for day_of_month in (25, 26)
        ],
    )
    assert run("trailing_years") == [("A", date(2021, 2, 26), 1, 2, 1, 2, 3)]
