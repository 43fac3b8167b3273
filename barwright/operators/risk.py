"""Risk and return metrics, one row per series."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import PriceUnits, finite, percent_change
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators import indicators
from barwright.operators.history import valid_returns
from barwright.operators.smoothing import ema_decay
from barwright.settings import DEFAULTS, Settings

TECHNICAL_METRICS = (
    "last_close",
    "last_volume",
    "sma_7",
    "sma_20",
    "ema_10",
    "market_position",
    "volatility_20d",
)
RETURN_METRICS = (
    "start_date",
    "end_date",
    "total_days",
    "total_return",
    "ytd_return_pct",
    "annualized_return",
    "annualized_volatility",
)
RATIO_METRICS = ("sharpe_ratio", "sortino_ratio", "calmar_ratio")
WIN_LOSS_METRICS = (
    "positive_days",
    "negative_days",
    "win_rate",
    "avg_win",
    "avg_loss",
    "profit_factor",
    "best_day",
    "best_day_date",
    "worst_day",
    "worst_day_date",
)
ALL_METRICS = (
    *TECHNICAL_METRICS,
    *RETURN_METRICS,
    *RATIO_METRICS,
    "max_drawdown",
    *WIN_LOSS_METRICS,
)

MIN_PAIRED_DAYS = 30


def symbol_metrics(
    bars: DataFrame,
    by: str = "symbol",
    settings: Settings = DEFAULTS,
    periods_per_year: int = finance.TRADING_DAYS,
) -> DataFrame:
    """Compute :data:`ALL_METRICS` for each series with enough history. Undefined metrics are null.

    Requires one shuffle, two window passes and one aggregation. Metrics not selected downstream are pruned from the
    plan. The annualized return compounds the mean return, whereas the Calmar ratio uses the price's annual growth rate.
    """
    units = PriceUnits.of(bars)
    totals = _aggregate_profile_totals(
        _with_profile_inputs(bars, by, units, settings.return_unit), by, units, settings
    )

    def to_fraction(name: str) -> Column:
        return F.col(name) / F.col("divisor")

    first_close, last_close, year_start_close = (
        units.read(name) for name in ("first_close", "last_close", "year_start_close")
    )
    mean_return = to_fraction("mean")
    return_count = F.col("valid_returns")
    recent_sum = F.col("sum_20")
    cagr = (
        F.pow(
            F.try_divide(last_close, first_close),
            F.try_divide(F.lit(periods_per_year), return_count),
        )
        - 1
    )
    annualization_factor = 100 * math.sqrt(periods_per_year)
    recent_std = F.when(
        return_count >= finance.VOLATILITY_BARS, to_fraction("recent_std")
    ).otherwise(0.0)
    derived_metrics = {
        "sma_7": units.price(F.col("sum_7"), 7),
        "sma_20": units.price(recent_sum, finance.SIGNAL_BARS),
        "ema_10": units.price(last_close + F.col("ema_gap")),
        "market_position": finance.market_position(
            F.col("last_close"), recent_sum, finance.SIGNAL_BARS * units.scale
        ),
        "volatility_20d": recent_std * annualization_factor,
        "total_return": percent_change(last_close, first_close),
        "ytd_return_pct": F.when(year_start_close.isNull(), 0.0).otherwise(
            percent_change(last_close, year_start_close)
        ),
        "annualized_return": finite(
            (F.pow(mean_return + 1, periods_per_year) - 1) * 100
        ),
        "annualized_volatility": to_fraction("std") * annualization_factor,
        "sharpe_ratio": finance.sharpe_ratio(
            mean_return, to_fraction("std"), settings.risk_free_rate, periods_per_year
        ),
        "sortino_ratio": finance.sharpe_ratio(
            mean_return,
            to_fraction("downside"),
            settings.target_return,
            periods_per_year,
        ),
        "calmar_ratio": finite(F.try_divide(cagr, F.abs("max_drawdown") / 100)),
        "win_rate": F.try_divide(F.col("positive_days") * 100, return_count),
    }
    return (
        totals.filter(F.col("total_days") >= finance.MIN_HISTORY_BARS)
        .withColumns(derived_metrics)
        .select(by, *ALL_METRICS)
    )


def _with_profile_inputs(
    bars: DataFrame, by: str, units: PriceUnits, return_unit: str
) -> DataFrame:
    """Add the per-bar window columns required by :func:`_aggregate_profile_totals`."""
    window = TimeSeriesWindow(by)
    close = units.read("close")
    daily_return = F.col("daily_return")
    return (
        bars.withColumns(
            {
                "previous": window.lag(close),
                "peak": F.max(close).over(window.so_far),
                "recency": window.recency(),
                "base": indicators.Indicators(bars, by).previous_close,
            }
        )
        .withColumn("daily_return", percent_change(close, F.col("base")))
        .withColumns(
            {
                "later_returns": F.count(daily_return).over(window.whole)
                - F.count(daily_return).over(window.so_far),
                "divisor": _series_divisor(by, return_unit),
                "best": F.max(daily_return).over(window.whole),
                "worst": F.min(daily_return).over(window.whole),
            }
        )
    )


def _aggregate_profile_totals(
    bars: DataFrame, by: str, units: PriceUnits, settings: Settings
) -> DataFrame:
    close = units.read("close")
    daily_return = F.col("daily_return")
    recency = F.col("recency")
    bar_date = F.col("date")
    win = F.when(daily_return > 0, daily_return)
    loss = F.when(daily_return < 0, daily_return)
    return bars.groupBy(by).agg(
        F.min(bar_date).alias("start_date"),
        F.max(bar_date).alias("end_date"),
        F.count("*").alias("total_days"),
        F.min_by("close", bar_date).alias("first_close"),
        F.max_by("close", bar_date).alias("last_close"),
        F.max_by("volume", bar_date).alias("last_volume"),
        F.min_by(
            "close", F.when(F.year(bar_date) == settings.as_of.year, bar_date)
        ).alias("year_start_close"),
        F.sum(F.when(recency <= 7, close)).alias("sum_7"),
        F.sum(F.when(recency <= finance.SIGNAL_BARS, close)).alias("sum_20"),
        # The final EMA equals the last close plus the exponentially weighted sum of (previous close - close).
        F.sum((F.col("previous") - close) * F.pow(F.lit(ema_decay(10)), recency)).alias(
            "ema_gap"
        ),
        F.min(percent_change(close, F.col("peak"))).alias("max_drawdown"),
        F.count(daily_return).alias("valid_returns"),
        F.max("divisor").alias("divisor"),
        F.avg(daily_return).alias("mean"),
        finance.deviation(daily_return).alias("std"),
        F.stddev_samp(
            F.when(F.col("later_returns") < finance.VOLATILITY_BARS, daily_return)
        ).alias("recent_std"),
        F.sqrt(
            F.avg(
                F.when(
                    daily_return / F.col("divisor") < settings.target_return,
                    daily_return * daily_return,
                )
            )
        ).alias("downside"),
        F.count(win).alias("positive_days"),
        F.count(loss).alias("negative_days"),
        F.coalesce(F.avg(win), F.lit(0.0)).alias("avg_win"),
        F.coalesce(F.avg(loss), F.lit(0.0)).alias("avg_loss"),
        F.try_divide(F.coalesce(F.sum(win), F.lit(0.0)), -F.sum(loss)).alias(
            "profit_factor"
        ),
        F.max(daily_return).alias("best_day"),
        F.min(F.when(daily_return == F.col("best"), bar_date)).alias("best_day_date"),
        F.min(daily_return).alias("worst_day"),
        F.min(F.when(daily_return == F.col("worst"), bar_date)).alias("worst_day_date"),
    )


def check_min_history(
    keys: DataFrame, bars: DataFrame, by: str = "symbol"
) -> DataFrame:
    """Annotate each row of ``keys`` with whether its series has enough history, and its inferred return unit."""
    history_stats = (
        indicators.with_daily_return(bars, by)
        .groupBy(by)
        .agg(
            F.count("*").alias("total_days"),
            F.count("daily_return").alias("valid_returns"),
            F.avg(F.abs("daily_return")).alias("mean_abs_return"),
        )
    )
    mean_abs_return = F.col("mean_abs_return")
    status_cols = {
        "status": F.when(
            F.col("total_days") >= finance.MIN_HISTORY_BARS, "OK"
        ).otherwise("Insufficient data"),
        "assumed_unit": F.when(
            mean_abs_return > finance.PERCENT_THRESHOLD, "percent"
        ).when(mean_abs_return.isNotNull(), "fraction"),
    }
    return (
        keys.join(history_stats, by, "left")
        .fillna(0, ["total_days", "valid_returns"])
        .withColumns(status_cols)
    )


def with_normalized_return(
    returns: DataFrame, by: str = "symbol", unit: str = "auto"
) -> DataFrame:
    """Add ``normalized_return``: ``daily_return`` converted to a fraction, as used by the risk metrics."""
    return returns.withColumn(
        "normalized_return", F.col("daily_return") / _series_divisor(by, unit)
    )


def _series_divisor(by: str, unit: str) -> Column:
    return finance.return_divisor(
        F.avg(F.abs("daily_return")).over(TimeSeriesWindow(by).whole), unit
    )


def max_drawdown(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Compute each series' maximum drawdown, its earliest trough date, the recovery date and the current drawdown.

    The duration runs from the trough until the close regains the prior peak, or to the last bar if it never does.
    """
    drawdown = F.col("drawdown")
    bar_date = F.col("date")
    trough = F.min(
        F.when(drawdown.isNotNull(), F.struct(drawdown, bar_date, "running_peak"))
    ).over(TimeSeriesWindow(by).whole)
    is_recovered = (bar_date > F.col("trough.date")) & (
        F.col("close") >= F.col("trough.running_peak")
    )
    trough_date = F.max("trough.date")
    recovery_date = F.min(F.when(is_recovered, bar_date))
    return (
        indicators.with_drawdown(bars, by)
        .withColumn("trough", trough)
        .groupBy(by)
        .agg(
            F.min(drawdown).alias("max_drawdown"),
            trough_date.alias("max_drawdown_date"),
            recovery_date.alias("recovery_date"),
            F.datediff(F.coalesce(recovery_date, F.max(bar_date)), trough_date).alias(
                "drawdown_duration_days"
            ),
            F.max_by(drawdown, bar_date).alias("current_drawdown"),
        )
    )


def with_market_return(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Add ``market_return``: the ``daily_return`` of the single series ``market`` on the same date, or null if missing.

    ``market`` is aggregated to one row per date before it is broadcast, which bounds its size regardless of the input.
    """
    market_by_date = (
        valid_returns(market)
        .groupBy("date")
        .agg(F.max("daily_return").alias("market_return"))
    )
    return returns.join(F.broadcast(market_by_date), "date", "left")


def beta_alpha(
    returns: DataFrame,
    market: DataFrame,
    by: str = "symbol",
    risk_free_rate: float = DEFAULTS.risk_free_rate,
) -> DataFrame:
    """Compute beta and annualized Jensen's alpha over the dates that each series shares with the market."""
    asset_return = F.col("daily_return") / 100
    market_return = F.col("market_return") / 100
    daily_risk_free = risk_free_rate / finance.TRADING_DAYS
    paired_days = F.regr_count(asset_return, market_return)
    beta = F.when(
        (paired_days >= MIN_PAIRED_DAYS)
        & finance.has_distinct_values(F.when(asset_return.isNotNull(), market_return)),
        F.regr_slope(asset_return, market_return),
    )
    alpha = (
        F.regr_avgy(asset_return, market_return)
        - daily_risk_free
        - beta * (F.regr_avgx(asset_return, market_return) - daily_risk_free)
    ) * finance.TRADING_DAYS
    return (
        with_market_return(returns, market)
        .groupBy(by)
        .agg(paired_days.alias("paired_days"), beta.alias("beta"), alpha.alias("alpha"))
    )
