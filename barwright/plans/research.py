"""Research jobs that evaluate stored prices and indicators: split detection, backtests and point-in-time signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import backtest, factors, hindsight, splits
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS, Settings
from barwright.sources import sinks
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData


def suspected_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect suspected unadjusted splits, which appear as extreme price moves in every return and risk metric."""
    data = MarketData(spark, data_dir, settings)
    splits_df = splits.with_splits(data.prices, STOCK_ID_COLUMN).filter(
        F.isnotnull("kind")
    )
    return data.with_symbol(
        splits_df,
        "date",
        "prev_date",
        "prev_close",
        "close",
        "kind",
        "ratio",
        "daily_return",
        "adjusted_return",
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write price histories adjusted for suspected splits to ``split_adjusted_<time>``, leaving the store unchanged."""
    data = MarketData(spark, data_dir, settings)
    adjusted_df = data.with_symbol(
        splits.adjust_for_splits(data.prices, STOCK_ID_COLUMN)
    )
    return sinks.write_table(
        adjusted_df, f"{output_dir(spark, settings)}/split_adjusted_{settings.stamp}"
    )


def signal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest buying each symbol when oversold and selling when overbought, against a buy-and-hold baseline."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(backtest.signal_backtest(data.prices, STOCK_ID_COLUMN))


def point_in_time_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's close, SMA and signal from only the data fetched by each day, alongside the final values.

    Backtesting on the final values introduces look-ahead bias from later corrections. Writes ``signal_history_<time>``.
    """
    signals_df = hindsight.compute_point_in_time_signals(
        MarketData(spark, data_dir, settings).table("raw_bars")
    )
    return sinks.write_table(
        signals_df, f"{output_dir(spark, settings)}/signal_history_{settings.stamp}"
    )


def factor_portfolios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute next-month returns of quintile portfolios sorted by momentum, RSI and volatility."""
    data = MarketData(spark, data_dir, settings)
    rebalance_dates_df = factors.rebalance_dates(data.whole_market.prices)
    return factors.compute_factor_portfolios(
        factors.holdings(data.listed_prices, rebalance_dates_df, STOCK_ID_COLUMN),
        STOCK_ID_COLUMN,
    )
