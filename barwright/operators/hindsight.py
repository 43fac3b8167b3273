"""Point-in-time signals, computed from the data known on each day, before later corrections and backfills."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import finance
from barwright.functions.finance import SIGNAL_BARS
from barwright.functions.numeric import finite
from barwright.functions.vectors import array_sum
from barwright.functions.windows import TimeSeriesWindow

# A close within this tolerance of a threshold, relative to its moving average, is treated as equal to the threshold.
_RELATIVE_TOLERANCE = 1e-9

_FINAL_COLUMNS = ("final_close", "final_sma_20", "final_position")

_STEPS_PER_BLOCK = 32

# Size partitions by row count: each task sorts its rows several times, a cost Spark cannot infer from the small shuffle.
_DELIVERIES_PER_TASK = 500_000


def _market_position(close: Column, average: Column) -> Column:
    return finance.market_position(
        close + F.signum(average - close) * average * _RELATIVE_TOLERANCE, average, 1
    )


def _get_closes_as_of(raw: DataFrame) -> DataFrame:
    """Return the end-of-day ``close`` and its previous value, ``before``, per bar and fetch date (``as_of``)."""
    valid_rows = raw.filter(finite(F.col("close")) > 0)
    daily_groups = valid_rows.groupBy(
        "symbol", "date", F.col("fetched_at").cast("date").alias("as_of")
    )
    as_of_window = Window.partitionBy("symbol", "date").orderBy("as_of")
    return (
        daily_groups.agg(
            F.max("ingest_seq").alias("ingest_seq"),
            F.max_by("close", "ingest_seq").alias("delivered"),
        )
        .withColumn("close", F.max_by("delivered", "ingest_seq").over(as_of_window))
        .withColumn("before", F.lag("close").over(as_of_window))
    )


def _get_close_changes(raw: DataFrame) -> DataFrame:
    """Return each changed ``close`` per symbol and ``as_of`` date, collapsing unchanged bars into one null-close row.

    ``step`` numbers a symbol's fetch dates up to ``last_step``, and ``known_bars`` is its cumulative bar count.
    """
    is_changed = F.isnotnull("as_of") & ~F.col("close").eqNullSafe(F.col("before"))
    change_columns = (
        F.when(is_changed, F.col(name)).alias(name) for name in ("date", "close")
    )
    num_partitions = max(
        math.ceil(raw.count() / _DELIVERIES_PER_TASK),
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    as_of_window = Window.partitionBy("symbol").orderBy("as_of")
    return (
        _get_closes_as_of(raw.filter(F.isnotnull("symbol")))
        .groupBy("symbol", "as_of", *change_columns)
        .agg(F.count_if(F.isnull("before")).alias("new_bars"))
        .repartition(num_partitions, "symbol")
        .withColumns(
            {
                "known_bars": F.sum("new_bars").over(as_of_window),
                "step": F.dense_rank().over(as_of_window),
            }
        )
        .withColumn("last_step", F.max("step").over(Window.partitionBy("symbol")))
    )


def _build_close_versions(changes: DataFrame) -> DataFrame:
    """Return one version per change, with its bar's final values and a validity interval ``[step, end)``.

    A version expires when it is corrected or its bar drops out of the signal window.
    """
    series = TimeSeriesWindow("symbol", "is_bar")
    bars = changes.groupBy(
        "symbol", F.isnotnull("close").alias("is_bar"), "date", "last_step"
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("step", "as_of", "known_bars", "close"))
        ).alias("versions")
    )
    lookahead = series.ordered.rowsBetween(1, SIGNAL_BARS)
    expiry_step = F.when(
        F.count("*").over(lookahead) == SIGNAL_BARS,
        F.max(F.col("versions")[0]["step"]).over(lookahead),
    )
    final_bars = (
        bars.withColumn("final_close", F.element_at("versions", -1)["close"])
        .withColumn(
            "final_sma_20", finite(series.strict(F.avg, "final_close", SIGNAL_BARS))
        )
        .withColumn(
            "final_position",
            _market_position(F.col("final_close"), F.col("final_sma_20")),
        )
        .withColumn(
            "end",
            F.when(
                F.col("is_bar"), F.least(expiry_step, F.col("last_step") + 1)
            ).otherwise(0),
        )
    )

    def with_end_step(version: Column, index: Column) -> Column:
        return version.withField(
            "end", F.least("end", F.get("versions", index + 1)["step"])
        )

    return final_bars.select(
        "symbol",
        "date",
        *_FINAL_COLUMNS,
        F.inline(F.transform("versions", with_end_step)),
    )


def _group_into_blocks(versions: DataFrame) -> DataFrame:
    """Group versions by symbol and block of steps.

    ``days`` holds the block's fetch dates, and ``standing`` the closes valid on any of them, newest bar first.
    """
    step, end = F.col("step"), F.col("end")
    first_block, last_block = (
        F.floor(bound / _STEPS_PER_BLOCK) for bound in (step, F.greatest(step, end - 1))
    )
    fetch_day = F.when(
        first_block == F.col("block"), F.struct("step", "as_of", "known_bars")
    )
    valid_version = F.when(
        step < end, F.struct("date", "step", "end", "close", *_FINAL_COLUMNS)
    )
    return (
        versions.withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy("symbol", "block")
        .agg(
            F.collect_set(fetch_day).alias("days"),
            F.sort_array(F.collect_list(valid_version), asc=False).alias("standing"),
        )
    )


def compute_point_in_time_signals(raw: DataFrame) -> DataFrame:
    """Return the latest bar, moving average and signal known per symbol and fetch date, alongside their final values.

    Raw records are first reduced per bar to those that changed the close, so frequently fetched symbols cause no skew.
    A close is valid until it is corrected or the next 20 bars are known. It is replicated once per block of fetch dates
    rather than once per date, and each date selects its 20 closes from its block. This keeps the number of sorted rows
    close to the input size.
    """
    step = F.col("step")
    valid_versions = F.filter(
        "standing", lambda version: (version["step"] <= step) & (step < version["end"])
    )
    close_sum = array_sum(F.col("recent"), lambda version: version["close"])
    signals = (
        _group_into_blocks(_build_close_versions(_get_close_changes(raw)))
        .select("symbol", "standing", F.inline("days"))
        .withColumn("recent", F.slice(valid_versions, 1, SIGNAL_BARS))
        .withColumn(
            "mean", F.when(F.size("recent") == SIGNAL_BARS, close_sum / SIGNAL_BARS)
        )
        .withColumn("last", F.explode(F.slice("recent", 1, 1)))
        .withColumns(
            {
                name: F.when(F.isnotnull("last.date"), F.col("last")[name])
                for name in ("close", *_FINAL_COLUMNS)
            }
        )
        .withColumn("sma_20", finite(F.col("mean")))
    )
    position = _market_position(F.col("close"), F.col("sma_20")).alias(
        "market_position"
    )
    return signals.select(
        "symbol",
        "as_of",
        "known_bars",
        "last.date",
        "close",
        "sma_20",
        position,
        *_FINAL_COLUMNS,
    )
