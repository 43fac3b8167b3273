"""Detect missing bars and schedule fetches within the provider's rate limits."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.text import date_array_literal, timestamp_ntz_literal
from barwright.functions.windows import TimeSeriesWindow
from barwright.operators.constraints import EPOCH
from barwright.operators.ranking import with_row_numbers

# Provider API limits: bars per compact response, daily request quota, and seconds between requests.
COMPACT_BARS = 100
FETCHES_PER_DAY = 500
FETCH_INTERVAL_SECONDS = 12


def trading_days(prices: DataFrame, today: date) -> list[date]:
    """Return the stored bar dates other than the ``EPOCH`` placeholder, then every later weekday up to ``today``."""
    stored_dates = sorted(
        day
        for (day,) in prices.select("date")
        .filter(F.col("date") != EPOCH)
        .distinct()
        .collect()
    )
    latest_date = max(stored_dates, default=today)
    later_dates = (
        latest_date + timedelta(days=offset)
        for offset in range(1, (today - latest_date).days + 1)
    )
    return stored_dates + [day for day in later_dates if day.isoweekday() <= 5]


def find_missing_days(
    prices: DataFrame, days: Sequence[date], by: str = "symbol"
) -> DataFrame:
    """Return each series' ``missing_days`` count and ``first_missing`` date, starting from its first bar in ``days``.

    Series with no bar in ``days`` are omitted. Gaps are computed as differences between day indexes, which avoids
    cross joining each series with the calendar.
    """
    calendar = prices.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(date_array_literal(days)).alias("day", "date")
    )
    day_index = F.col("day")
    gap_size = F.col("skipped")
    bars = prices.join(F.broadcast(calendar), "date")
    next_day_index = F.coalesce(TimeSeriesWindow(by).lead(day_index), F.lit(len(days)))
    return (
        bars.withColumn("skipped", F.greatest(next_day_index - day_index - 1, F.lit(0)))
        .groupBy(by)
        .agg(
            F.sum(gap_size).alias("missing_days"),
            F.get(
                date_array_literal(days), F.min(F.when(gap_size > 0, day_index + 1))
            ).alias("first_missing"),
        )
    )


def with_outputsize(requests: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add the smallest ``outputsize`` that covers ``first_missing``, or ``full`` if that date is null."""
    compact_start = min(days[-COMPACT_BARS:], default=date.max)
    return requests.withColumn(
        "outputsize",
        F.when(F.col("first_missing") >= compact_start, "compact").otherwise("full"),
    )


def with_fetch_times(requests: DataFrame, now: datetime) -> DataFrame:
    """Add ``fetch_at`` to rows without a ``cached_payload_id``, scheduling those with the most ``watchers`` first."""
    is_cached = F.isnotnull("cached_payload_id")
    queue_index = F.col("_number") - 1
    queued = with_row_numbers(
        requests, [is_cached, F.desc("watchers"), "symbol"], "_number"
    )
    batch_start = F.timestamp_add(
        "DAY", F.floor(queue_index / FETCHES_PER_DAY), timestamp_ntz_literal(now)
    )
    fetch_at = F.timestamp_add(
        "SECOND", queue_index % FETCHES_PER_DAY * FETCH_INTERVAL_SECONDS, batch_start
    )
    return queued.withColumn("fetch_at", F.when(~is_cached, fetch_at)).drop("_number")
