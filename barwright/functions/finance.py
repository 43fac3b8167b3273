"""Definitions of the market signals and ratios, shared by batch and streaming jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS)

# Window lengths, in bars.
SIGNAL_BARS = 20
VOLATILITY_BARS = 20
RSI_BARS = 14
MIN_HISTORY_BARS = 30

# Overbought and oversold price thresholds (exclusive), as percentages of the moving average.
OVERBOUGHT_PERCENT = 105
OVERSOLD_PERCENT = 95

# Overbought and oversold RSI thresholds (inclusive).
RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30

# Returns whose mean absolute value exceeds this are assumed to be percentages.
PERCENT_THRESHOLD = 0.1


def market_position(price: Column, total: Column, divisor: Column | int) -> Column:
    """Classify ``price`` against the average ``total / divisor``; neutral if the average is null.

    Each threshold is computed with a single division, so given an exact total, a price on the threshold is neutral.
    """
    price = price.cast("double")
    return (
        F.when(price > total * OVERBOUGHT_PERCENT / (divisor * 100), "OVERBOUGHT")
        .when(price < total * OVERSOLD_PERCENT / (divisor * 100), "OVERSOLD")
        .otherwise("NEUTRAL")
    )


def rise(move: Column) -> Column:
    """Return the gain of a price move: the move if positive, otherwise 0 (including for null)."""
    return F.greatest(move, F.lit(0))


def relative_strength(gains: Column, total_movement: Column) -> Column:
    """Return the RSI: gains as a percentage of total absolute movement; null if there is no movement."""
    return F.try_divide(gains * 100, total_movement)


def rsi_zone(rsi: Column) -> Column:
    return (
        F.when(rsi >= RSI_OVERBOUGHT, "overbought")
        .when(rsi <= RSI_OVERSOLD, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def return_divisor(mean_abs_return: Column, unit: str = "auto") -> Column:
    """Return the divisor that converts returns to fractions. ``auto`` infers the unit from the mean absolute return."""
    if unit == "auto":
        return F.when(mean_abs_return > PERCENT_THRESHOLD, 100.0).otherwise(1.0)
    if unit not in ("percent", "fraction"):
        raise ValueError(
            f"Unknown return unit {unit!r}; expected auto, percent or fraction"
        )
    return F.lit(100.0 if unit == "percent" else 1.0)


def has_distinct_values(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. A computed stddev can be slightly positive even when they do not."""
    return F.min(value) < F.max(value)


def deviation(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation; exactly 0 for equal values and null for fewer than two."""
    return F.when(has_distinct_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def sharpe_ratio(
    mean: Column,
    std: Column,
    risk_free_rate: float = 0.0,
    periods_per_year: int = TRADING_DAYS,
) -> Column:
    """Return the annualized Sharpe ratio from the per-period mean and standard deviation; null if ``std`` is 0."""
    return F.try_divide(
        (mean - risk_free_rate / periods_per_year) * math.sqrt(periods_per_year), std
    )
