"""Technical indicators for every stored bar, and the chart datasets derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.finance import ANNUALIZATION_FACTOR, rsi_zone
from barwright.operators import distribution, history, smoothing
from barwright.operators.indicators import Indicators, with_drawdown
from barwright.runtime import output_dir, scratch_table
from barwright.settings import DEFAULTS, Settings
from barwright.sources import sinks
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData

CANDLESTICK_BARS = 90


def _select_indicators(data: MarketData, **columns: Column) -> DataFrame:
    return data.with_symbol(data.prices.withColumns(columns), "date", *columns)


def period_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily, log, cumulative, weekly, monthly and yearly returns."""
    data = MarketData(spark, data_dir, settings)
    return _select_indicators(
        data, **Indicators(data.prices, STOCK_ID_COLUMN).returns()
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 20-bar volatility, both daily and annualized, and the 14-bar average true range."""
    data = MarketData(spark, data_dir, settings)
    indicators = Indicators(data.prices, STOCK_ID_COLUMN)
    volatility_df = _select_indicators(
        data, volatility=indicators.volatility(), atr=indicators.average_true_range()
    )
    return volatility_df.select(
        "symbol",
        "date",
        "volatility",
        (F.col("volatility") * ANNUALIZATION_FACTOR).alias("volatility_annualized"),
        "atr",
    )


def moving_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute simple moving averages over 20, 50 and 200 bars, with the overbought or oversold signal."""
    data = MarketData(spark, data_dir, settings)
    indicators = Indicators(data.prices, STOCK_ID_COLUMN)
    return _select_indicators(
        data,
        close=F.col("close"),
        **indicators.smas(20, 50, 200),
        market_position=indicators.market_position(),
    )


def ema_macd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute EMAs and MACD, with its signal line and histogram, over each symbol's full history."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        smoothing.with_macd(data.prices, STOCK_ID_COLUMN),
        "date",
        "ema_12",
        "ema_26",
        "macd",
        "macd_signal",
        "macd_histogram",
    )


def rsi_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 14-bar relative strength index and label it overbought, oversold or neutral."""
    data = MarketData(spark, data_dir, settings)
    return _select_indicators(
        data, rsi=Indicators(data.prices, STOCK_ID_COLUMN).rsi()
    ).withColumn("zone", rsi_zone(F.col("rsi")))


def support_resistance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 20-bar price channel and the classic pivot levels."""
    data = MarketData(spark, data_dir, settings)
    indicators = Indicators(data.prices, STOCK_ID_COLUMN)
    return _select_indicators(
        data, **indicators.price_channel(), **indicators.pivot_points()
    )


def drawdown_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the drawdown of each close from the symbol's running maximum close."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        with_drawdown(data.prices, STOCK_ID_COLUMN),
        "date",
        "close",
        "running_peak",
        "drawdown",
    )


def last_n_bars(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    count: int = CANDLESTICK_BARS,
) -> DataFrame:
    """Return the latest ``count`` bars for each symbol, for candlestick charts."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        history.last_n_bars(data.last_prices(count), count, STOCK_ID_COLUMN)
    )


def chart_datasets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price trends, performance rebased to 100 and rolling volatility from ``settings.chart_start`` onward.

    Writes them to ``charts_<day>``, along with the datasets for the return distribution, RSI and candlestick charts.
    Moving averages and RSI are computed over the full history; the other metrics use only the chart date range.
    """
    data = MarketData(spark, data_dir, settings)
    output_path = f"{output_dir(spark, settings)}/charts_{settings.today:%Y%m%d}"
    indicators = Indicators(data.prices, STOCK_ID_COLUMN)
    full_history_columns = indicators.smas(20, 50) | {"rsi": indicators.rsi()}
    chart_range_columns = {
        "relative_performance": indicators.relative_performance(),
        "realized_volatility": indicators.annualized_volatility(),
        "daily_return": indicators.daily_return,
    }
    chart_df = (
        data.prices.withColumns(full_history_columns)
        .filter(F.col("date") >= settings.chart_start)
        .withColumns(chart_range_columns)
    )
    is_base = (F.col("symbol") == settings.market_symbol).alias("is_base")
    series_columns = (
        "date",
        "close",
        "volume",
        "sma_20",
        "sma_50",
        "relative_performance",
        is_base,
        "realized_volatility",
    )
    series_df = scratch_table(
        data.with_symbol(chart_df, *series_columns, "daily_return", "rsi")
    )
    returns_df = history.valid_returns(series_df)
    datasets = {
        "series": series_df.drop("daily_return", "rsi"),
        "return_moments": distribution.return_moments(returns_df),
        "return_histogram": distribution.return_histogram(returns_df),
        "return_density": distribution.return_density(returns_df),
        "rsi_zones": series_df.select(
            "symbol", "date", "rsi", rsi_zone(F.col("rsi")).alias("zone")
        ),
        "last_n_bars": last_n_bars(spark, data_dir, settings),
    }
    return sinks.write_tables(datasets, output_path)["series"]
