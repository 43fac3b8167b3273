"""Market-wide analytics: latest snapshot, breadth, sector performance and signal episodes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import TICKS, percent_change, rounded_price
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.indicators import Indicators
from barwright.operators.ranking import compute_group_medians, with_ranks
from barwright.runtime import materialize


def compute_market_snapshot(
    returns: DataFrame, snapshot_date: date, by: str = "symbol"
) -> DataFrame:
    """Compute trend, volatility, signal and volume metrics for every series with a row on ``snapshot_date``.

    ``returns`` must contain stored bars with a ``daily_return``, none later than ``snapshot_date``. Series with a
    short history use the rows available.
    """
    is_recent = F.col("recency") <= finance.SIGNAL_BARS
    close_sum = F.sum(F.when(is_recent, TICKS.read("close")))
    bar_count = F.count_if(is_recent)
    latest_close = F.max_by("close", "date")
    snapshot = (
        returns.withColumn("recency", TimeSeriesWindow(by).recency())
        .groupBy(by)
        .agg(
            F.max("date").alias("date"),
            latest_close.alias("close"),
            F.max_by("volume", "date").alias("volume"),
            rounded_price(close_sum, bar_count, 2).alias("sma_20"),
            F.round(
                F.stddev_samp(F.when(is_recent, F.col("daily_return")))
                * finance.ANNUALIZATION_FACTOR,
                2,
            ).alias("volatility_20d"),
            finance.market_position(
                latest_close, close_sum, bar_count * TICKS.scale
            ).alias("market_position"),
            F.sum(F.when(F.year("date") == snapshot_date.year, F.col("volume"))).alias(
                "cumulative_volume_ytd"
            ),
        )
    )
    ranked = with_ranks(
        materialize(snapshot.filter(F.col("date") == snapshot_date)), "volume"
    )
    return ranked.withColumnRenamed("top_rank", "volume_rank").drop("bottom_rank")


def compute_market_breadth(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Count, per date, the series that traded, advanced, declined, were overbought or oversold, or hit a 20-bar high or low.

    The advance-decline line is a running sum over an unpartitioned window, which holds only one row per date.
    """
    indicators = Indicators(bars, by)
    enriched = bars.withColumns(
        indicators.price_channel()
        | {"move": indicators.move, "market_position": indicators.market_position()}
    )
    daily_counts = enriched.groupBy("date").agg(
        F.count("*").alias("traded"),
        F.count_if(F.col("move") > 0).alias("advancers"),
        F.count_if(F.col("move") < 0).alias("decliners"),
        F.count_if(F.col("market_position") == "OVERBOUGHT").alias("overbought"),
        F.count_if(F.col("market_position") == "OVERSOLD").alias("oversold"),
        F.count_if(F.col("high") == F.col("rolling_high")).alias("at_high"),
        F.count_if(F.col("low") == F.col("rolling_low")).alias("at_low"),
    )
    return daily_counts.withColumn(
        "advance_decline_line",
        F.sum(F.col("advancers") - F.col("decliners")).over(Window.orderBy("date")),
    )


def compute_sector_performance(monthly_bars: DataFrame) -> DataFrame:
    """Aggregate monthly bars with ``sector`` and ``market_cap`` into mean, median and cap-weighted sector returns."""
    group_keys = ["sector", "month"]
    monthly_return = F.col("monthly_return")
    weight = F.when(
        monthly_return.isNotNull() & (F.col("market_cap") > 0),
        F.col("market_cap").cast("double"),
    )
    monthly_bars = materialize(
        monthly_bars.select(
            *group_keys, "total_volume", monthly_return, weight.alias("weight")
        )
    )
    totals = monthly_bars.groupBy(group_keys).agg(
        F.count("*").alias("members"),
        F.sum("total_volume").alias("total_volume"),
        F.avg(monthly_return).alias("avg_return"),
        F.try_divide(F.sum(monthly_return * F.col("weight")), F.sum("weight")).alias(
            "cap_weighted_return"
        ),
    )
    return totals.join(
        compute_group_medians(monthly_bars, "monthly_return", group_keys),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "members",
        "total_volume",
        "avg_return",
        F.col("median").alias("median_return"),
        "cap_weighted_return",
    )


def find_signal_episodes(
    bars: DataFrame, by: str = "symbol", horizons: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Return each run of consecutive overbought or oversold bars, with forward returns over ``horizons`` from its start."""
    indicators = Indicators(bars, by)
    series = indicators.series
    close = indicators.close
    signal = F.col("signal")
    forward_returns = {
        f"return_{horizon}d_after": percent_change(series.lead(close, horizon), close)
        for horizon in horizons
    }
    return (
        bars.withColumn("signal", indicators.market_position())
        .withColumns(
            forward_returns
            | {
                "starts": signal != series.lag(signal),
                "is_last": series.lead("date").isNull(),
            }
        )
        .filter(signal != "NEUTRAL")
        .withColumn(
            "start_date",
            F.max(F.when(F.col("starts"), F.col("date"))).over(series.so_far),
        )
        .groupBy(by, "start_date", "signal")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.bool_or("is_last").alias("ongoing"),
            *(F.min_by(name, "date").alias(name) for name in forward_returns),
        )
    )
