"""Check risk metrics against hand-computed values."""

import math
from datetime import datetime

import numpy as np
import pytest

from barwright import Settings
from barwright.operators import distribution, risk
from barwright.plans import risk as risk_jobs
from barwright.plans import risk_sql
from tests.support import (
    collect_column,
    day,
    make_df,
    run_sql,
    get_sample_dir,
    make_stored_bars,
)


def returns(spark, **returns_by_symbol):
    rows = [
        (symbol, day(n), value)
        for symbol, values in returns_by_symbol.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, rows, "symbol string, date date, daily_return double")


def test_drawdown_duration_is_measured_from_trough_to_recovery(spark):
    bars = make_stored_bars(
        spark,
        DIP=[100, 120, 90, 110, 120],
        LOST=[100, 50, 50, 75],
        RISING=[100, 101, 102],
        ZERO=[0, 0],
    )
    assert sorted(risk.max_drawdown(bars).collect()) == [
        ("DIP", -25, day(2), day(4), 2, 0),
        ("LOST", -50, day(1), None, 2, -25),
        ("RISING", 0, day(0), day(1), 1, 0),
        ("ZERO", None, None, None, None, None),
    ]


def test_symbol_metrics_require_30_bars_and_leave_undefined_ratios_null(spark):
    bars = make_stored_bars(
        spark,
        MOVING=[100, 102, 102, 100.98, *[101.9898] * 26],
        SHORT=[1] * 29,
        STILL=[0.1] * 30,
    )
    varying, flat = sorted(risk.symbol_metrics(bars).collect())
    assert (
        varying.positive_days,
        varying.avg_win,
        varying.avg_loss,
        varying.profit_factor,
    ) == (2, 1.5, -1, 3)
    assert (flat.symbol, flat.annualized_volatility, flat.best_day_date) == (
        "STILL",
        0,
        day(1),
    )
    assert (
        flat.sharpe_ratio,
        flat.sortino_ratio,
        flat.calmar_ratio,
        flat.profit_factor,
    ) == (None,) * 4


def test_symbol_metrics_respect_settings(spark):
    closes = np.array([1000 + n % 3 * 0.25 for n in range(41)])
    daily_returns = closes[1:] / closes[:-1] - 1
    settings = Settings(
        as_of=datetime(2025, 6, 1),
        risk_free_rate=0.05,
        target_return=0.001,
        return_unit="percent",
    )
    metrics = risk.symbol_metrics(
        make_stored_bars(spark, A=closes), settings=settings
    ).first()
    assert metrics.ytd_return_pct == pytest.approx(0.025)
    assert metrics.sharpe_ratio == pytest.approx(
        252**0.5 * (daily_returns.mean() - 0.05 / 252) / daily_returns.std(ddof=1)
    )
    assert metrics.sortino_ratio == pytest.approx(
        252**0.5
        * (daily_returns.mean() - 0.001 / 252)
        / np.sqrt(np.mean(daily_returns**2))
    )
    inferred_unit_metrics = risk.symbol_metrics(
        make_stored_bars(spark, A=closes)
    ).first()
    assert inferred_unit_metrics.annualized_volatility == pytest.approx(
        100 * metrics.annualized_volatility
    )
    weekly_metrics = risk.symbol_metrics(
        make_stored_bars(spark, A=closes), settings=settings, periods_per_year=52
    ).first()
    assert weekly_metrics.sharpe_ratio == pytest.approx(
        52**0.5 * (daily_returns.mean() - 0.05 / 52) / daily_returns.std(ddof=1)
    )


def test_cvar_includes_all_returns_equal_to_var(spark):
    var_df = distribution.value_at_risk(
        returns(spark, A=[-4, -2, 0, 2, 4], B=[-6, -3, -3, *[1] * 18], C=[7]),
        confidences=(95,),
    )
    assert collect_column(var_df, "var", "symbol") == pytest.approx([-3.6, -3, 7])
    assert collect_column(var_df, "cvar", "symbol") == pytest.approx([-4, -4, 7])


def test_beta_requires_30_observations_and_nonzero_market_variance(spark):
    market_returns = [n % 5 - 2 for n in range(30)]
    stocks = returns(
        spark, DOUBLE=[2 * value for value in market_returns], SHORT=market_returns[:29]
    )
    assert collect_column(
        risk.beta_alpha(stocks, returns(spark, M=market_returns)), "beta", "symbol"
    ) == pytest.approx([2, None])
    assert collect_column(
        risk.beta_alpha(stocks, returns(spark, M=[0.1] * 30)), "alpha", "symbol"
    ) == [None, None]


def test_histogram_assigns_return_on_bin_edge_to_upper_bin(spark):
    histogram = distribution.return_histogram(
        returns(spark, A=[-100 / 3, 0, 50], STILL=[1, 1]), bins=5
    )
    assert collect_column(histogram, "frequency", "bin") == [1, 0, 1, 0, 1]


def test_approx_quantiles_are_within_rank_error_bound(spark):
    pooled_returns = {
        (row["sector"], row["year"]): row["returns"]
        for row in run_sql(get_sample_dir("sf0.1"), risk_sql.POOLED_RETURNS).to_pylist()
    }
    estimates = risk_jobs.approx_value_at_risk(spark, get_sample_dir("sf0.1")).collect()
    expected_counts = {key: len(values) for key, values in pooled_returns.items()}
    assert {
        (row.sector, row.year): row.observations for row in estimates
    } == expected_counts
    for sector, year, count, *quantiles in estimates:
        for probability, estimate in zip((0.01, 0.05, 0.5), quantiles):
            min_rank = max(math.floor((probability - 0.001) * count), 1)
            max_rank = min(math.ceil((probability + 0.001) * count), count)
            assert (
                pooled_returns[sector, year][min_rank - 1]
                <= estimate
                <= pooled_returns[sector, year][max_rank - 1]
            )
