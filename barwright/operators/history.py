"""Select the most recent bars of each series without running window functions over the full history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.indicators import Indicators, with_daily_return
from barwright.operators.ranking import top_n_per_group

CARD_COLUMNS = (
    "date",
    "close",
    "daily_return",
    "rsi",
    "volatility_annualized",
    "direction",
)
CARD_BARS = max(finance.VOLATILITY_BARS, finance.RSI_BARS) + 1


def get_latest_dates(bars: DataFrame, count: int = 1) -> list[date]:
    """Return the latest ``count`` distinct dates, newest first."""
    return [
        row.date
        for row in bars.select("date").distinct().orderBy(F.desc("date")).take(count)
    ]


def last_n_bars(bars: DataFrame, count: int, by: str = "symbol") -> DataFrame:
    """Return the latest ``count`` bars of each series, regardless of age, ranked by ``recency`` (1 is the latest)."""
    return top_n_per_group(bars, [by], [F.desc("date")], count, "recency")


def filter_with_warm_up(
    bars: DataFrame, start: date | Column, warm_up_rows: int, by: str = "symbol"
) -> DataFrame:
    """Keep bars on or after ``start``, plus up to ``warm_up_rows`` earlier bars per series to fill rolling windows."""
    with_lead_date = bars.withColumn(
        "_reach", TimeSeriesWindow(by).lead("date", warm_up_rows)
    )
    return with_lead_date.filter(F.isnull("_reach") | (F.col("_reach") >= start)).drop(
        "_reach"
    )


def with_previous_close(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Add ``previous_close`` so that daily returns can still be computed after earlier bars are filtered out."""
    return bars.withColumn("previous_close", TimeSeriesWindow(by).lag("close"))


def get_returns_since(
    bars: DataFrame, start: date, by: str = "symbol", extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the bars on or after ``start`` that have a valid ``daily_return``, with their close and ``extra_columns``.

    The first return is based on the last close before ``start``, regardless of age. Earlier history is aggregated to
    that close before the shuffle.
    """
    recent_bars = bars.filter(F.col("date") >= start).select(
        by, "date", "close", *extra_columns
    )
    prior_closes = (
        bars.filter(F.col("date") < start)
        .groupBy(by)
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    )
    return valid_returns(
        with_daily_return(
            recent_bars.unionByName(prior_closes, allowMissingColumns=True), by
        )
    )


def valid_returns(returns: DataFrame) -> DataFrame:
    """Filter out rows whose ``daily_return`` is null, NaN or infinite."""
    return returns.filter(F.abs("daily_return") < float("inf"))


def direction() -> Column:
    """Return the trend direction for a stock card: ``up`` if ``daily_return`` is positive, otherwise ``down``."""
    return F.when(F.col("daily_return") > 0, "up").otherwise("down")


def compute_latest_metrics(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Return the latest bar of each series with its daily return, RSI, annualized volatility and ``direction``."""
    recent_bars = last_n_bars(bars, CARD_BARS, by)
    latest_bars = recent_bars.withColumns(
        Indicators(recent_bars, by).headline()
    ).filter(F.col("recency") == 1)
    return latest_bars.drop("recency").withColumn("direction", direction())
