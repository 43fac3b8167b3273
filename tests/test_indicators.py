"""Check indicators against hand-computed values for short series and against pandas for long ones."""

import numpy as np
import pandas as pd
import pytest

from barwright.operators import smoothing
from barwright.operators.indicators import Indicators, with_all_indicators
from tests.support import collect_column, day, make_df, make_stored_bars

FLOAT_BARS_SCHEMA = "symbol string, date date, close double"


def test_daily_cumulative_and_log_returns(spark):
    bars = make_stored_bars(spark, A=[100, 110, 99, 0, 5])
    returns = bars.withColumns(Indicators(bars).returns())
    assert collect_column(returns, "daily_return") == [None, 10, -10, -100, None]
    assert collect_column(returns, "cumulative_return") == pytest.approx(
        [None, 0.1, -0.01, -1, None]
    )
    assert collect_column(returns, "log_return")[3:] == [None, None]


def test_indicators_are_null_until_window_is_full(spark):
    enriched = (
        with_all_indicators(make_stored_bars(spark, A=[10 + n % 3 for n in range(30)]))
        .toPandas()
        .sort_values("date")
    )
    first_non_null_bars = {
        name: int(enriched[name].notna().argmax()) + 1
        for name in ("ema_26", "rsi", "atr", "sma_20", "rolling_high", "volatility")
    }
    assert first_non_null_bars == {
        "ema_26": 1,
        "rsi": 14,
        "atr": 15,
        "sma_20": 20,
        "rolling_high": 20,
        "volatility": 21,
    }


def test_rsi_for_monotonic_and_constant_prices(spark):
    bars = make_stored_bars(
        spark, FALLING=range(14, 0, -1), RISING=range(1, 15), STILL=[0.1] * 14
    )
    latest = bars.withColumn("rsi", Indicators(bars).rsi()).where(bars.date == day(13))
    assert collect_column(latest, "rsi", "symbol") == [0, 100, None]


def test_pivot_levels(spark):
    bar = make_df(spark, [(12, 9, 12)], "high double, low double, close double")
    assert bar.select(*Indicators(bar).pivot_points().values()).first() == (
        11,
        13,
        10,
        14,
        8,
    )


def test_ema_is_seeded_with_first_close(spark):
    assert collect_column(
        smoothing.with_ema(make_stored_bars(spark, A=[10, 20, 30]), spans=[3]), "ema_3"
    ) == [10, 15, 22.5]


def test_ema_matches_pandas_across_many_blocks(spark):
    closes = pd.Series(
        100 * np.exp(np.random.default_rng(1).normal(0, 0.05, 3_000).cumsum())
    )
    bars = make_df(
        spark,
        [("A", day(n), close) for n, close in enumerate(closes)],
        FLOAT_BARS_SCHEMA,
    )
    averages = (
        smoothing.with_ema(bars.repartition(5), spans=[2, 26, 5_000])
        .toPandas()
        .sort_values("date")
    )
    for span in (2, 26, 5_000):
        np.testing.assert_allclose(
            averages[f"ema_{span}"],
            closes.ewm(span=span, adjust=False).mean(),
            rtol=1e-11,
        )


def test_macd_is_exactly_zero_for_constant_price(spark):
    macd_df = smoothing.with_macd(make_stored_bars(spark, A=[987654.3219] * 600))
    assert macd_df.select(
        "macd", "macd_signal", "macd_histogram"
    ).distinct().collect() == [(0, 0, 0)]


@pytest.mark.parametrize("strict", [True, False])
def test_sma_keeps_precision_after_extreme_price_leaves_window(spark, strict):
    closes = pd.Series([None, 1e18, *np.linspace(0.01, 0.02, 80)], dtype=object)
    bars = make_df(
        spark,
        [("A", day(n), close) for n, close in enumerate(closes)],
        FLOAT_BARS_SCHEMA,
    )
    averages = (
        bars.withColumns(Indicators(bars).smas(1, 7, 10, 33, strict=strict))
        .toPandas()
        .sort_values("date")
    )
    for window in (1, 7, 10, 33):
        expected = (
            closes.astype(float)
            .rolling(window, min_periods=window if strict else 1)
            .apply(np.nanmean)
        )
        np.testing.assert_allclose(averages[f"sma_{window}"], expected, rtol=1e-12)
