"""Distribution statistics for each series' prices and returns: quantiles, tail risk, moments, histogram and density.

Operators that take returns expect ``daily_return`` to be non-null.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import TICKS, rounded_price
from barwright.functions.vectors import iter_chunks
from barwright.functions.windows import TimeSeriesWindow

# Quantiles included in the price report, in percent.
_PRICE_QUANTILES = {"q1_25th": 25, "median_50th": 50, "q3_75th": 75, "p90_90th": 90}

# Smaller differences are treated as floating-point error when detecting VaR breaches and assigning histogram bins.
_FLOAT_TOLERANCE = 1e-9


def _with_sorted_position(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Add the zero-based row number (``_place``), rank (``_tied_place``) and last index (``_last_place``) by value."""
    ordered_window = Window.partitionBy(by).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positions = {
        "_place": F.row_number().over(ordered_window),
        "_tied_place": F.rank().over(ordered_window),
        "_last_place": F.count("*").over(full_window),
    }
    return df.withColumns({name: position - 1 for name, position in positions.items()})


def _quantile_times_100(value_col: str, percentile: int) -> Column:
    """Aggregate to 100 times the linearly interpolated quantile. Integer weights keep integer inputs exact."""
    weight = 100 - F.abs(F.col("_place") * 100 - F.col("_last_place") * percentile)
    return F.sum(F.when(weight > 0, weight * F.col(value_col)))


def price_percentiles(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Compute the exact quartiles and 90th percentile of stored closes, to two decimals, plus the min and max."""
    ranked = _with_sorted_position(
        bars.withColumn("_ticks", TICKS.read("close")), "_ticks", by
    )
    quantiles = [
        rounded_price(_quantile_times_100("_ticks", percentile), F.lit(100), 2).alias(
            name
        )
        for name, percentile in _PRICE_QUANTILES.items()
    ]
    return ranked.groupBy(by).agg(
        *quantiles, F.max("close").alias("max_price"), F.min("close").alias("min_price")
    )


def value_at_risk(
    returns: DataFrame, by: str = "symbol", confidences: tuple[int, ...] = (95, 99)
) -> DataFrame:
    """Compute historical ``var`` and ``cvar`` (the mean return at or below it) per series and percent confidence."""

    def compute_tail_risk(confidence: int) -> Column:
        percentile = 100 - confidence
        quantile = _quantile_times_100("daily_return", percentile) / 100
        # Select the tail by rank, since rounding can leave the computed quantile just below a return it should equal.
        in_tail = F.col("_tied_place") * 100 <= F.col("_last_place") * percentile
        return F.struct(
            F.lit(confidence).alias("confidence_pct"),
            F.count("*").alias("observations"),
            quantile.alias("var"),
            F.least(F.avg(F.when(in_tail, F.col("daily_return"))), quantile).alias(
                "cvar"
            ),
        )

    tail_risk = (
        _with_sorted_position(returns, "daily_return", by)
        .groupBy(by)
        .agg(F.array(*map(compute_tail_risk, confidences)).alias("tails"))
    )
    return tail_risk.select(by, F.inline_outer("tails"))


def pooled_value_at_risk(
    returns: DataFrame, pool_cols: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate the VaR and median of pools of any size, using quantile sketches with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("daily_return", [0.01, 0.05, 0.5], accuracy)
    quantile_cols = (
        quantiles[index].alias(name)
        for index, name in enumerate(("var_99", "var_95", "median_return"))
    )
    return returns.groupBy(*pool_cols).agg(
        F.count("*").alias("observations"), *quantile_cols
    )


def var_backtest(
    returns: DataFrame, by: str = "symbol", window: int = 100, confidence: int = 95
) -> DataFrame:
    """Count how often a return fell below the VaR estimated from the preceding ``window`` returns."""
    lower_index, remainder = divmod((window - 1) * (100 - confidence), 100)

    @F.pandas_udf("array<double>")
    def rolling_var_udf(histories: pd.Series) -> pd.Series:
        def compute_rolling_var(values: np.ndarray) -> np.ndarray:
            windows = np.lib.stride_tricks.sliding_window_view(values[:-1], window)
            lower, upper = np.vstack(
                [
                    np.sort(chunk)[:, [lower_index, lower_index + (remainder > 0)]]
                    for chunk in iter_chunks(windows)
                ]
            ).T
            return lower + (upper - lower) * (remainder / 100)

        return histories.map(compute_rolling_var)

    daily_var = (
        returns.groupBy(by)
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "daily_return"))).alias(
                "history"
            )
        )
        .where(F.size("history") > window)
        .select(
            by,
            "history",
            F.posexplode(rolling_var_udf("history.daily_return")).alias(
                "offset", "limit"
            ),
        )
        .withColumn("day", F.col("history")[F.col("offset") + window])
    )
    breach_date = F.when(
        F.col("limit") - F.col("day.daily_return") > _FLOAT_TOLERANCE, F.col("day.date")
    )
    return daily_var.groupBy(by).agg(
        F.count("*").alias("tested_days"),
        F.count(breach_date).alias("breaches"),
        (F.count(breach_date) * 100 / F.count("*")).alias("breach_rate"),
        F.max(breach_date).alias("last_breach_date"),
        F.max_by("limit", "offset").alias("latest_var"),
    )


def return_moments(returns: DataFrame, by: str = "symbol") -> DataFrame:
    """Compute the mean, standard deviation, one-sigma band, and bias-corrected skewness and excess kurtosis."""
    count = F.count("*")
    mean = F.avg("daily_return")
    std = finance.deviation("daily_return")
    has_variance = finance.has_distinct_values("daily_return")
    skewness = F.try_divide(
        F.skewness("daily_return") * F.sqrt(count * (count - 1)), count - 2
    )
    kurtosis = F.try_divide(
        ((count + 1) * F.kurtosis("daily_return") + 6) * (count - 1),
        (count - 2) * (count - 3),
    )
    return returns.groupBy(by).agg(
        count.alias("observations"),
        mean.alias("mean_return"),
        std.alias("std_return"),
        (mean - std).alias("lower_band"),
        (mean + std).alias("upper_band"),
        F.when(has_variance, skewness).alias("skewness"),
        F.when(has_variance, kurtosis).alias("kurtosis"),
    )


def return_histogram(
    returns: DataFrame, by: str = "symbol", bins: int = 50
) -> DataFrame:
    """Count returns in equal-width bins from min to max, including empty bins. Constant series are omitted."""
    full_window = TimeSeriesWindow(by).whole
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin")
    unclamped_bin = (
        F.floor((F.col("daily_return") - low) * bins / (high - low) + _FLOAT_TOLERANCE)
        + 1
    )
    return (
        returns.withColumns(
            {
                "low": F.min("daily_return").over(full_window),
                "high": F.max("daily_return").over(full_window),
            }
        )
        .where(low < high)
        .groupBy(
            by,
            "low",
            "high",
            F.least(unclamped_bin, F.lit(bins)).cast("int").alias("bin"),
        )
        .count()
        .groupBy(by, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            by,
            "bin",
            (low + (high - low) * (bin_number - 1) / bins).alias("bin_low"),
            (low + (high - low) * bin_number / bins).alias("bin_high"),
            F.coalesce(F.try_element_at("counts", bin_number), F.lit(0)).alias(
                "frequency"
            ),
        )
    )


def return_density(
    returns: DataFrame, by: str = "symbol", num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid.

    Constant series are omitted. Every return contributes to every grid point, so the sum is computed in NumPy to
    avoid generating a row for each combination.
    """

    @F.pandas_udf("array<double>")
    def kde_udf(samples: pd.Series) -> pd.Series:
        def estimate_density(values: np.ndarray) -> np.ndarray:
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            grid = np.linspace(values.min(), values.max(), num_points)[:, None]
            total = sum(
                np.exp(-0.5 * ((grid - chunk) / bandwidth) ** 2).sum(axis=1)
                for chunk in iter_chunks(values)
            )
            return total / (len(values) * bandwidth * math.sqrt(math.tau))

        return samples.map(estimate_density)

    low, high = F.col("low"), F.col("high")
    return (
        returns.groupBy(by)
        .agg(
            F.collect_list("daily_return").alias("sample"),
            F.min("daily_return").alias("low"),
            F.max("daily_return").alias("high"),
        )
        .where(low < high)
        .select(
            by, low, high, F.posexplode(kde_udf("sample")).alias("point_no", "density")
        )
        .select(
            by,
            "point_no",
            (low + (high - low) * F.col("point_no") / (num_points - 1)).alias(
                "return_pct"
            ),
            "density",
        )
    )
