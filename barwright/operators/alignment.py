"""Align the return series of each group's members (e.g. a watchlist) on common dates.

A symbol can belong to many groups and a group can have many members, but the number of dates is bounded by the
calendar. Each history is therefore packed into a single row of arrays, and only those rows are joined and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import find_skewed_keys, salted_join
from barwright.runtime import materialize, run_concurrently


def group_members(entries: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct, non-null symbols of each group."""
    return entries.filter(F.isnotnull("symbol")).select(group_col, "symbol").distinct()


def pack_returns(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row of sorted ``dates`` and matching ``returns``, preserving null returns."""
    packed = returns.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("date", "daily_return"))).alias("history")
    )
    return packed.select(
        *keys,
        F.col("history.date").alias("dates"),
        F.col("history.daily_return").alias("returns"),
    )


def _with_day_index(histories: DataFrame) -> DataFrame:
    """Add ``first_return_date`` and ``day_index``, which maps days since that date to the latest return's index."""
    dates = F.col("dates")
    non_null_indices = F.col("known")

    def repeat_until_next_return(index: Column, ordinal: Column) -> Column:
        next_date = F.get(dates, F.get(non_null_indices, ordinal + 1))
        return F.array_repeat(
            index, F.coalesce(F.datediff(next_date, F.get(dates, index)), F.lit(1))
        )

    indices = F.array_compact(
        F.transform("returns", lambda value, index: F.when(value.isNotNull(), index))
    )
    index_columns = {
        "first_return_date": F.get(dates, F.get(non_null_indices, 0)),
        "day_index": F.flatten(F.transform(non_null_indices, repeat_until_next_return)),
    }
    return (
        histories.withColumn("known", indices).withColumns(index_columns).drop("known")
    )


def _latest_return_index(day: Column) -> Column:
    """Return the array index of the latest non-null return on or before ``day``."""
    return F.get(
        "day_index",
        F.least(F.datediff(day, "first_return_date"), F.size("day_index") - 1),
    )


def _group_sizes_and_starts(member_histories: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ``size`` and ``start``: the latest first return date, or null if a member has no returns."""
    start = F.when(
        F.count("first_return_date") == F.count("*"), F.max("first_return_date")
    )
    return member_histories.groupBy(group_col).agg(
        F.count("*").alias("size"), start.alias("start")
    )


def _group_calendars(
    member_histories: DataFrame, group_col: str, complete_only: bool
) -> DataFrame:
    """Return each group's ``size`` and ``calendar``, its members' trading days from the group's start onward.

    Only that part of each history is exploded, so a long history adds no rows for a group with a recent start. A
    group with a null start still gets one row, with an empty calendar.
    """
    last_index = F.size("dates") - 1
    index = F.col("place")
    first_index = F.when(F.isnull("start"), last_index).otherwise(
        _latest_return_index(F.col("start"))
    )
    daily_counts = (
        member_histories.withColumn(
            "place", F.explode(F.sequence(first_index, last_index))
        )
        .groupBy(group_col, "size", "start", F.get("dates", index).alias("date"))
        .agg(F.count(F.get("returns", index)).alias("own_returns"))
    )
    include_date = (
        F.col("own_returns") == F.col("size")
        if complete_only
        else F.col("date") >= F.col("start")
    )
    calendar = F.sort_array(F.collect_list(F.when(include_date, F.col("date"))))
    return daily_counts.groupBy(group_col, "size").agg(calendar.alias("calendar"))


def align_returns(
    members: DataFrame, histories: DataFrame, group_col: str, fill: str = "ffill"
) -> DataFrame:
    """Return one row per group and member with a history, with ``returns`` aligned on the group's common ``dates``.

    ``histories`` is the output of :func:`pack_returns`, keyed by ``symbol``. A missing return is forward-filled
    (``ffill``) or set to zero (``zero``), or its date is dropped for the whole group (``drop``). For each common
    date, ``return_dates`` holds the date of the member's latest return. Each row also includes the group's
    ``size`` and the member's ``bar_count``, ``first_bar`` and ``last_bar``.
    """
    if fill not in ("ffill", "zero", "drop"):
        raise ValueError(f"Unknown fill {fill!r}; expected ffill, zero or drop")
    spark = members.sparkSession
    indexed_histories, memberships = run_concurrently(
        spark,
        lambda: materialize(_with_day_index(histories)),
        lambda: materialize(members),
    )
    skewed_symbols, skewed_groups = run_concurrently(
        spark,
        lambda: find_skewed_keys(memberships, ["symbol"]),
        lambda: find_skewed_keys(memberships, [group_col]),
    )

    def join_histories(df: DataFrame, *columns: str) -> DataFrame:
        history_df = (
            indexed_histories.select(*columns) if columns else indexed_histories
        )
        return salted_join(
            df, history_df, ["symbol"], spread_by=group_col, hot=skewed_symbols
        )

    def join_members(group_df: DataFrame) -> DataFrame:
        # Join histories last to avoid shuffling a copy for every member row.
        return join_histories(
            salted_join(
                memberships,
                group_df,
                [group_col],
                spread_by="symbol",
                hot=skewed_groups,
            )
        )

    def fill_return(history_index: Column, calendar_index: Column) -> Column:
        latest = F.get("returns", history_index)
        is_observed = F.get("dates", history_index) == F.get("calendar", calendar_index)
        return F.when(is_observed, latest).otherwise(0.0) if fill == "zero" else latest

    group_stats = _group_sizes_and_starts(
        join_histories(memberships, "symbol", "first_return_date"), group_col
    )
    with_calendar = join_members(
        _group_calendars(
            join_members(group_stats), group_col, complete_only=fill == "drop"
        )
    )
    return with_calendar.withColumn(
        "places", F.transform("calendar", _latest_return_index)
    ).select(
        group_col,
        "symbol",
        "size",
        F.size("dates").alias("bar_count"),
        F.array_min("dates").alias("first_bar"),
        F.array_max("dates").alias("last_bar"),
        F.transform("places", lambda index: F.get("dates", index)).alias(
            "return_dates"
        ),
        F.transform("places", fill_return).alias("returns"),
        F.col("calendar").alias("dates"),
    )


def returns_matrix(aligned: DataFrame, group_col: str) -> DataFrame:
    """Explode the output of :func:`align_returns` to long format: one row per group, date and member."""
    exploded = aligned.select(
        group_col, "symbol", F.inline(F.arrays_zip("dates", "returns", "return_dates"))
    )
    return exploded.select(
        group_col,
        F.col("dates").alias("date"),
        "symbol",
        F.col("returns").alias("daily_return"),
        F.col("return_dates").alias("return_date"),
    )


def pivot_returns(matrix: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot a single group's long-format returns to one column per symbol in ``symbols``, for display."""
    return (
        matrix.groupBy("date")
        .pivot("symbol", list(symbols))
        .agg(F.first("daily_return"))
    )
