"""Tests for cleaning and auditing the raw feed."""

from math import nan

import pyarrow.parquet as pq
import pytest

from barwright.operators import cleaning, quality
from barwright.plans import feed, feed_sql
from barwright.schemas import TABLES
from barwright.sources.csv_files import read_symbol_csv
from barwright.sources.tables import MarketData
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    collect_column,
    day,
    make_df,
    run_sql,
    get_sample_dir,
)


def make_raw_bars(spark, *closes):
    return make_df(
        spark,
        [
            (n, "A", day(n), close, close, close, close, 1)
            for n, close in enumerate(closes)
        ],
        TABLES["raw_bars"],
    )


def test_dedupe_keeps_latest_record_including_nulls(spark):
    rows = [
        (1, "A", day(0), 1.0, 2.0, 1.0, 2.0, 5),
        *[(2, "A", day(0), None, nan, 3.0, 4.0, None)] * 2,
    ]
    deduped_rows = cleaning.dedupe_bars(
        make_df(spark, rows, TABLES["raw_bars"])
    ).collect()
    assert deduped_rows == [("A", day(0), 2, None, None, 3.0, 4.0, None, 2)]


def test_missing_values_are_only_forward_filled(spark):
    assert collect_column(
        cleaning.fill_missing(make_raw_bars(spark, None, 10, None, 12)), "close"
    ) == [None, 10, 10, 12]


def test_outliers_are_capped_at_three_times_iqr(spark):
    bars = make_raw_bars(spark, None, 10, 11, 12, 13, 100)
    assert collect_column(cleaning.cap_outliers(bars), "close") == [
        None,
        10,
        11,
        12,
        13,
        19,
    ]
    assert cleaning.outlier_bounds(bars).filter("measure = 'close'").collect() == [
        ("A", "close", 11, 13, 5, 19, 1)
    ]


@pytest.mark.parametrize(("clamp_open", "opening"), [(False, 10), (True, 11)])
def test_repair_ohlc_fixes_inconsistent_prices(spark, clamp_open, opening):
    bar = make_df(spark, [(1, "A", day(0), 12, 11, 10.5, 10, 1)], TABLES["raw_bars"])
    assert cleaning.repair_ohlc(bar, clamp_open).select(
        "open", "high", "low"
    ).first() == (opening, 11, 10)


@pytest.mark.parametrize("job", [feed.clean_bars, feed.enrich_bars])
def test_rejects_feed_with_missing_value_columns(spark, tmp_path, job):
    pq.write_table(
        make_arrow_table([(1, "A", day(0))], TABLES["raw_bars"]).drop_columns(
            ["low", "volume"]
        ),
        tmp_path / "raw_bars.parquet",
    )
    with pytest.raises(ValueError, match="low, volume"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("slice_bits", [0, 17, 62])
def test_revisions_are_independent_of_slice_size(spark, odd_market, slice_bits):
    revisions = quality.find_bar_revisions(
        MarketData(spark, odd_market).table("raw_bars"), slice_bits
    )
    assert_rows_equal(revisions, run_sql(odd_market, feed_sql.BAR_REVISIONS))


def test_enriched_csv_round_trips_exactly(spark, odd_market, settings, output):
    enriched = feed.enrich_bars(spark, odd_market, settings)
    assert set(
        read_symbol_csv(spark, f"{output}/processed", enriched.schema).collect()
    ) == set(enriched.collect())
    assert (
        len(list(output.glob("processed/ticker=*")))
        == enriched.select("symbol").distinct().count()
    )
    (csv_path,) = output.glob("processed/ticker=WALK/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header.startswith("date,") and lines == sorted(lines)


def test_approx_feed_coverage_is_within_tolerance(spark):
    estimates = sorted(
        feed.approx_feed_coverage(spark, get_sample_dir("sf0.1")).collect()
    )
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(
            get_sample_dir("sf0.1"), feed_sql.EXACT_FEED_COVERAGE
        ).to_pylist()
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)
