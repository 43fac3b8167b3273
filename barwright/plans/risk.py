"""Risk, return and distribution metrics per symbol, over the configured analysis date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import distribution, history, indicators, risk
from barwright.settings import DEFAULTS, Settings
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData


def _get_valid_returns(data: MarketData) -> DataFrame:
    return history.valid_returns(
        indicators.with_daily_return(data.analyzed_prices, STOCK_ID_COLUMN)
    )


def _get_market_returns(data: MarketData) -> DataFrame:
    market = data.whole_market
    index_id = (
        market.stocks.filter(F.col("symbol") == data.settings.market_symbol)
        .select(F.max(STOCK_ID_COLUMN))
        .scalar()
    )
    return indicators.with_daily_return(
        market.analyzed_prices.filter(F.col(STOCK_ID_COLUMN) == index_id),
        STOCK_ID_COLUMN,
    )


def history_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each stock has enough history for metrics, and report the inferred unit of its returns."""
    data = MarketData(spark, data_dir, settings)
    status_df = risk.check_min_history(
        data.symbols, data.analyzed_prices, STOCK_ID_COLUMN
    )
    return status_df.select(
        "symbol",
        "total_days",
        "valid_returns",
        "status",
        "mean_abs_return",
        "assumed_unit",
    )


def normalize_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid daily return in percent, along with the normalized fraction used by the risk metrics."""
    data = MarketData(spark, data_dir, settings)
    normalized_df = risk.with_normalized_return(
        _get_valid_returns(data), STOCK_ID_COLUMN, settings.return_unit
    )
    return data.with_symbol(normalized_df, "date", "daily_return", "normalized_return")


def symbol_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all risk and return metrics for each symbol with enough history."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        risk.symbol_metrics(data.analyzed_prices, STOCK_ID_COLUMN, settings)
    )


def technical_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's moving averages, signal and 20-day volatility as of its latest bar."""
    return symbol_metrics(spark, data_dir, settings).select(
        "symbol", *risk.TECHNICAL_METRICS
    )


def return_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's date range, its total, year-to-date and annualized returns, and annualized volatility."""
    return symbol_metrics(spark, data_dir, settings).select(
        "symbol", *risk.RETURN_METRICS
    )


def risk_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each symbol's Sharpe, Sortino and Calmar ratio."""
    return symbol_metrics(spark, data_dir, settings).select(
        "symbol", *risk.RATIO_METRICS
    )


def win_loss_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's winning and losing day counts, profit factor, and best and worst days."""
    return symbol_metrics(spark, data_dir, settings).select(
        "symbol", *risk.WIN_LOSS_METRICS
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's maximum drawdown, its trough and recovery dates, and the current drawdown."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(risk.max_drawdown(data.analyzed_prices, STOCK_ID_COLUMN))


def align_with_market(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each symbol's returns to market returns on dates where both exist, giving the observations used for beta."""
    data = MarketData(spark, data_dir, settings)
    aligned_df = risk.with_market_return(
        _get_valid_returns(data), _get_market_returns(data)
    ).filter(F.isnotnull("market_return"))
    return data.with_symbol(aligned_df, "date", "daily_return", "market_return")


def beta_alpha(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's beta and annualized Jensen's alpha against the market index."""
    data = MarketData(spark, data_dir, settings)
    returns_df = indicators.with_daily_return(data.analyzed_prices, STOCK_ID_COLUMN)
    return data.with_symbol(
        risk.beta_alpha(
            returns_df,
            _get_market_returns(data),
            STOCK_ID_COLUMN,
            settings.risk_free_rate,
        )
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's historical value at risk and expected shortfall at 95% and 99% confidence."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        distribution.value_at_risk(_get_valid_returns(data), STOCK_ID_COLUMN)
    )


def var_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each symbol's rolling 95% value at risk against the next day's realized return."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        distribution.var_backtest(_get_valid_returns(data), STOCK_ID_COLUMN)
    )


def approx_value_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approximate value at risk and median of daily returns, pooled by sector and year."""
    data = MarketData(spark, data_dir, settings)
    sector_returns_df = (
        _get_valid_returns(data)
        .join(data.sectors, STOCK_ID_COLUMN)
        .withColumn("year", F.year("date"))
    )
    return distribution.pooled_value_at_risk(sector_returns_df, ["sector", "year"])


def return_moments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean, standard deviation, skewness and excess kurtosis of each symbol's daily returns."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        distribution.return_moments(_get_valid_returns(data), STOCK_ID_COLUMN)
    )


def return_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a 50-bin histogram of each symbol's daily returns."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        distribution.return_histogram(_get_valid_returns(data), STOCK_ID_COLUMN)
    )


def return_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a kernel density estimate of each symbol's daily returns, evaluated at 200 points."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        distribution.return_density(_get_valid_returns(data), STOCK_ID_COLUMN)
    )
