"""Technical indicators for every bar, over stored (decimal) or cleaned (floating-point) prices."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import PriceUnits, finite, percent_change
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.smoothing import RESUME_COLUMN, resumable_increment, with_macd

INDICATOR_COLUMNS = (
    "daily_return",
    "log_return",
    "cumulative_return",
    "return_5d",
    "return_20d",
    "return_252d",
    "volatility",
    "volatility_annualized",
    "atr",
    "sma_20",
    "sma_50",
    "sma_200",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "macd_histogram",
    "rsi",
    "rolling_high",
    "rolling_low",
    "pivot",
    "r1",
    "s1",
    "r2",
    "s2",
)

# The longest lookback window of any persisted indicator.
_WARM_UP_BARS = 200


class Indicators:
    """Builds indicator column expressions for a DataFrame of bars.

    Windows count bars, not calendar days, and end at the current bar. Any number of indicators in one ``select``
    cost one shuffle, one sort and two window passes. Returns are in percent unless stated otherwise, and undefined
    values are null. Bars filtered from a longer history may include a precomputed ``previous_close`` column.
    """

    def __init__(self, bars: DataFrame, by: str = "symbol"):
        self.bars = bars
        self.series = TimeSeriesWindow(by)
        self.units = PriceUnits.of(bars)
        self.close = self.units.read("close")
        has_previous_close = "previous_close" in bars.columns
        self.previous_close = (
            self.units.read("previous_close")
            if has_previous_close
            else self.series.lag(self.close)
        )

    @cached_property
    def move(self) -> Column:
        """The change from the previous close, in the table's price units."""
        return self.close - self.previous_close

    @cached_property
    def daily_return(self) -> Column:
        return percent_change(self.close, self.previous_close)

    def period_return(self, periods: int) -> Column:
        return percent_change(self.close, self.series.lag(self.close, periods))

    def log_return(self) -> Column:
        return F.log(F.try_divide(self.close, self.previous_close)) * 100

    def growth(self) -> Column:
        """Return the cumulative growth factor of the daily returns; null before the first return."""
        factor = resumable_increment(
            self.bars,
            self.daily_return / 100 + 1,
            F.col(RESUME_COLUMN)["growth"],
            neutral=1.0,
        )
        return F.product(factor).over(self.series.so_far)

    def cumulative_return(self) -> Column:
        """Return the compounded return to date as a fraction; null on bars without a daily return."""
        return F.when(self.daily_return.isNotNull(), self.growth() - 1)

    def returns(self) -> dict[str, Column]:
        """Return the daily, log and cumulative returns, plus the trailing 5-, 20- and 252-bar returns."""
        base_returns = {
            "daily_return": self.daily_return,
            "log_return": self.log_return(),
            "cumulative_return": self.cumulative_return(),
        }
        return base_returns | {
            f"return_{period}d": self.period_return(period)
            for period in (5, 20, finance.TRADING_DAYS)
        }

    def volatility(self, window: int = finance.VOLATILITY_BARS) -> Column:
        """Return the rolling sample standard deviation of daily returns; null if any in the window is missing."""
        return self.series.deviation(self.daily_return, window)

    def annualized_volatility(self, window: int = finance.VOLATILITY_BARS) -> Column:
        return self.volatility(window) * finance.ANNUALIZATION_FACTOR

    def average_true_range(self, window: int = 14) -> Column:
        """Return the simple moving average of the true range (the high-low range extended to the previous close)."""
        high = self.units.read("high")
        low = self.units.read("low")
        previous_close = self.previous_close
        max_range = F.greatest(
            high - low, F.abs(high - previous_close), F.abs(low - previous_close)
        )
        true_range = F.when(
            high.isNotNull() & low.isNotNull() & previous_close.isNotNull(), max_range
        )
        return self.units.price(self.series.strict(F.sum, true_range, window), window)

    def close_sum(self, window: int, strict: bool = True) -> Column:
        """Return the rolling sum of closes, in the table's price units."""
        return (self.series.exact_sum if self.units.exact else self.series.float_sum)(
            self.close, window, strict
        )

    def sma(self, window: int, strict: bool = True) -> Column:
        """Return the simple moving average of the close. Partial windows are averaged only if ``strict`` is false."""
        bar_count = (
            window
            if strict
            else F.least(F.count(self.close).over(self.series.so_far), F.lit(window))
        )
        return self.units.price(self.close_sum(window, strict), bar_count)

    def smas(self, *windows: int, strict: bool = True) -> dict[str, Column]:
        return {f"sma_{window}": self.sma(window, strict) for window in windows}

    def market_position(self, window: int = finance.SIGNAL_BARS) -> Column:
        """Classify the close by whether it is more than 5% above or below its moving average."""
        return finance.market_position(
            F.col("close"), self.close_sum(window), window * self.units.scale
        )

    def rsi(self, window: int = finance.RSI_BARS) -> Column:
        """Return the RSI from unsmoothed sums of gains and losses. A null change, as on the first bar, counts as 0."""
        gain_sum, abs_change_sum = (
            F.sum(finance.rise(change)).over(self.series.last(window))
            for change in (self.move, F.abs(self.move))
        )
        return F.when(
            self.series.position() >= window,
            finance.relative_strength(gain_sum, abs_change_sum),
        )

    def headline(self) -> dict[str, Column]:
        """Return the summary metrics displayed with a current price: daily return, RSI and annualized volatility."""
        return {
            "daily_return": self.daily_return,
            "rsi": self.rsi(),
            "volatility_annualized": self.annualized_volatility(),
        }

    def price_channel(self, window: int = 20) -> dict[str, Column]:
        """Return the highest high and lowest low of the last ``window`` bars."""
        return {
            "rolling_high": self.series.strict(
                F.max, F.col("high").cast("double"), window
            ),
            "rolling_low": self.series.strict(
                F.min, F.col("low").cast("double"), window
            ),
        }

    def pivot_points(self) -> dict[str, Column]:
        """Return the classic pivot point with two resistance and two support levels, all from the current bar."""
        high = self.units.read("high")
        low = self.units.read("low")
        hlc_sum = high + low + self.close
        tripled_levels = {
            "pivot": hlc_sum,
            "r1": hlc_sum * 2 - low * 3,
            "s1": hlc_sum * 2 - high * 3,
            "r2": hlc_sum + (high - low) * 3,
            "s2": hlc_sum - (high - low) * 3,
        }
        return {
            name: self.units.price(level, 3) for name, level in tripled_levels.items()
        }

    def relative_performance(self) -> Column:
        """Return the close rebased to 100 at the first bar."""
        return F.try_divide(
            self.close * 100, F.first(self.close).over(self.series.so_far)
        )


def with_daily_return(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Add ``daily_return``, the percent change from the previous close; null if that close is missing or zero."""
    indicators = Indicators(bars, by)
    lagged = bars.withColumn("_previous", indicators.previous_close)
    return lagged.withColumn(
        "daily_return", percent_change(indicators.close, F.col("_previous"))
    ).drop("_previous")


def with_drawdown(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Add ``running_peak``, the highest close to date, and ``drawdown``, the percent change from that peak."""
    indicators = Indicators(bars, by)
    peaks = bars.withColumn(
        "running_peak", F.max("close").over(indicators.series.so_far)
    )
    return peaks.withColumn(
        "drawdown",
        percent_change(indicators.close, indicators.units.read("running_peak")),
    )


def with_all_indicators(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Add the 25 :data:`INDICATOR_COLUMNS`, replacing NaN and infinite values with null."""
    indicators = Indicators(bars, by)
    oscillators = {
        "volatility": indicators.volatility(),
        "atr": indicators.average_true_range(),
        "rsi": indicators.rsi(),
    }
    # The EMAs need an extra sort, so compute them first, while the rows are still narrow.
    enriched = (
        with_macd(bars, by)
        .withColumns(
            indicators.returns()
            | oscillators
            | indicators.smas(20, 50, 200)
            | indicators.price_channel()
        )
        .withColumns(
            indicators.pivot_points()
            | {
                "volatility_annualized": F.col("volatility")
                * finance.ANNUALIZATION_FACTOR
            }
        )
    )
    return enriched.select(
        *bars.drop(*INDICATOR_COLUMNS).columns,
        *(finite(F.col(name)).alias(name) for name in INDICATOR_COLUMNS),
    )


def with_checkpoint_state(ema_bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Add the checkpoint state needed to resume a computation to bars that already have their EMAs.

    This adds ``growth`` and ``warm_up_from``, the earliest date a resumed computation must read. If the input has a
    :data:`RESUME_COLUMN`, bars on or before its date were only needed for warm-up and are dropped.
    """
    indicators = Indicators(ema_bars, by)
    series = indicators.series
    warm_up_from = F.coalesce(
        series.lag("date", _WARM_UP_BARS - 1), F.first("date").over(series.so_far)
    )
    states = ema_bars.withColumns(
        {"growth": indicators.growth(), "warm_up_from": warm_up_from}
    )
    if RESUME_COLUMN not in ema_bars.columns:
        return states
    return states.filter(
        F.isnull(RESUME_COLUMN) | (F.col("date") > F.col(RESUME_COLUMN)["date"])
    ).drop(RESUME_COLUMN)


def get_month_end_rows(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Return the last row of each series in every calendar month."""
    is_month_end = ~F.trunc("date", "month").eqNullSafe(
        F.trunc(TimeSeriesWindow(by).lead("date"), "month")
    )
    return bars.withColumn("_is_last", is_month_end).filter("_is_last").drop("_is_last")
