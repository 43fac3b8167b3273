"""Backtest a trading strategy based on the overbought/oversold signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.numeric import finite, percent_change
from barwright.operators.indicators import Indicators


def signal_backtest(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Backtest buying at an oversold close and selling at the next overbought close, ignoring transaction costs.

    Series with too little history are excluded. A position is open exactly while the latest non-neutral signal is
    oversold, so trades can be derived with window functions instead of a loop.
    """
    indicators = Indicators(bars, by)
    series = indicators.series
    close = indicators.close
    was_held = F.col("was_held")
    latest_signal = F.last(F.nullif("signal", F.lit("NEUTRAL")), ignorenulls=True).over(
        series.so_far
    )
    growth_factor = F.coalesce(
        F.when(was_held, F.try_divide(close, indicators.previous_close)), F.lit(1.0)
    )
    equity_curve = (
        bars.withColumn("signal", indicators.market_position())
        .withColumn("held", latest_signal.eqNullSafe("OVERSOLD"))
        .withColumn("was_held", F.coalesce(series.lag("held"), F.lit(False)))
        .withColumn("equity", F.product(growth_factor).over(series.so_far))
        .withColumn("peak", F.max("equity").over(series.so_far))
    )
    results = equity_curve.groupBy(by).agg(
        F.count_if(F.col("held") & ~was_held).alias("trades"),
        F.max_by("held", "date").alias("still_held"),
        F.count_if(was_held).alias("days_held"),
        finite((F.max_by("equity", "date") - 1) * 100).alias("strategy_return"),
        F.min(finite(percent_change(F.col("equity"), F.col("peak")))).alias(
            "strategy_max_drawdown"
        ),
        percent_change(F.max_by(close, "date"), F.min_by(close, "date")).alias(
            "buy_hold_return"
        ),
        F.count("*").alias("bars"),
    )
    return results.filter(F.col("bars") >= finance.MIN_HISTORY_BARS).drop("bars")
