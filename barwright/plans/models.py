"""Market-wide correlation analysis, clustering and forecasting jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import models, panel, peers, portfolio
from barwright.settings import DEFAULTS, Settings
from barwright.sources.tables import STOCK_ID_COLUMN, MarketData

# Sector label for the market-wide row. Real sector names are uppercase, so it cannot collide with them.
WHOLE_MARKET = "all"


def _build_panel(data: MarketData) -> DataFrame:
    return panel.build_market_panel(
        data.prices, STOCK_ID_COLUMN, calendar=data.whole_market.prices
    )


def market_wide_portfolio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure market and per-sector diversification: mean correlation and equal-weight portfolio risk over 60 days."""
    data = MarketData(spark, data_dir, settings)
    sector_panel_df = _build_panel(data).join(data.sectors, STOCK_ID_COLUMN)
    exploded_df = sector_panel_df.withColumn(
        "sector", F.explode(F.array("sector", F.lit(WHOLE_MARKET)))
    )
    metrics_df = portfolio.portfolio_metrics(
        exploded_df, "sector", "percent", settings.risk_free_rate
    )
    return metrics_df.select(
        "sector",
        "members",
        "avg_correlation",
        "portfolio_volatility",
        "portfolio_sharpe",
    )


def principal_market_factor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the first principal component of the last 60 days' returns and each symbol's loading on it."""
    data = MarketData(spark, data_dir, settings)
    return panel.compute_principal_factor(data.with_symbol(_build_panel(data)))


def approx_closest_peer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each symbol's approximate nearest neighbor by return correlation over the last 60 days."""
    data = MarketData(spark, data_dir, settings)
    return peers.find_closest_peers(data.with_symbol(_build_panel(data)))


def risk_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster symbols into five groups by volatility, drawdown and win rate."""
    data = MarketData(spark, data_dir, settings)
    return models.with_clusters(
        data.with_symbol(models.compute_risk_profiles(data.prices, STOCK_ID_COLUMN)),
        models.PROFILE_FEATURES,
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each symbol's volatility over its next 20 bars from market-wide volatility persistence."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        models.forecast_volatility(data.listed_prices, STOCK_ID_COLUMN)
    )


def next_day_direction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability of a higher next close for each bar of the current year, training on earlier years."""
    data = MarketData(spark, data_dir, settings)
    return data.with_symbol(
        models.predict_next_day_direction(
            data.listed_prices, date(settings.as_of.year, 1, 1), STOCK_ID_COLUMN
        )
    )
