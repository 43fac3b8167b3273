"""Exact ranks, medians and top-N rows for groups that may be as large as the whole market."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.runtime import scratch_table

# Values are ranked within log-scale bands about 0.4% wide. All finite doubles fit in fewer than 400,000 bands.
_BANDS_PER_LOG_UNIT = 256

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def compute_rank_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """For each group and distinct non-null value, count the rows ``tied`` with, ``below`` and ``above`` that value.

    A plain window would sort each group in a single task. Instead, equal values are pre-aggregated so that a hot value
    becomes one row, distinct values are sorted within narrow bands, and only the band totals go through a single task.
    """
    value = F.col(value_col)
    band_size = F.col("count")
    band = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BANDS_PER_LOG_UNIT
    )
    banded = df.filter(value.isNotNull()).withColumn("_band", band)
    value_counts = banded.groupBy(*group_cols, "_band", value_col).agg(
        F.count("*").alias("tied")
    )

    cumulative_window = Window.partitionBy(*group_cols).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {
        "_offset": F.sum(band_size).over(cumulative_window) - band_size,
        "_total": F.sum(band_size).over(group_window),
    }
    band_offsets = banded.groupBy(*group_cols, "_band").count().withColumns(offset_cols)

    cumulative_count = F.col("_offset") + F.sum("tied").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(band_offsets, [*group_cols, "_band"])
        .withColumn("_up_to_here", cumulative_count)
        .select(
            *group_cols,
            value_col,
            "tied",
            (F.col("_up_to_here") - F.col("tied")).alias("below"),
            (F.col("_total") - F.col("_up_to_here")).alias("above"),
        )
    )


def with_ranks(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``top_rank`` and ``bottom_rank``, dropping rows with a null value. Ties share a rank and leave gaps.

    Both sides of the final join are plain shuffles, so adaptive query execution can split skewed partitions.
    """
    ranks = compute_rank_counts(df, value_col, group_cols).select(
        *group_cols,
        value_col,
        (F.col("above") + 1).cast("int").alias("top_rank"),
        (F.col("below") + 1).cast("int").alias("bottom_rank"),
    )
    return df.join(ranks.hint("merge"), [*group_cols, value_col])


def compute_group_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for an even count."""
    is_middle = F.abs(F.col("above") - F.col("below")) <= F.col("tied")
    return (
        compute_rank_counts(df, value_col, group_cols)
        .filter(is_middle)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit per group within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, numbered in ``row_no``. ``order_by`` should break all ties."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def row_index_in_partition() -> Column:
    """Return the 0-based row index within each partition. It must be evaluated for every row, not conditionally."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. ``order_by`` should break all ties.

    An unpartitioned window would sort all rows in a single task. Instead, range partitions are sorted in parallel and
    stored, and each row's index is offset by the sizes of the preceding partitions (one offset per shuffle partition).
    """
    index_cols = {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
    indexed = scratch_table(df.orderBy(*order_by).withColumns(index_cols))
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<long>"), F.col("_range")
    )
    return indexed.withColumn(output_col, offset + F.col("_place")).drop(*index_cols)
