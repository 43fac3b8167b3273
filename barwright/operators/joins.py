"""Join helpers that keep work evenly distributed when join keys are skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

# Only the most frequent keys are salted, which bounds the data collected and broadcast. Each remaining key holds
# less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4_096
ROWS_PER_SALT = 2_000


def select_skewed_keys(
    key_counts: DataFrame, on: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> pa.Table:
    """Return the keys whose ``count`` exceeds ``rows_per_salt``, with the number of salts for each in ``_salts``."""
    row_count = F.col("count")
    skewed_keys = (
        key_counts.where(row_count > rows_per_salt)
        .orderBy(row_count.desc())
        .limit(MAX_HOT_KEYS)
    )
    return skewed_keys.select(
        *on,
        F.least(F.ceil(row_count / rows_per_salt), F.lit(MAX_SALTS)).alias("_salts"),
    ).toArrow()


def find_skewed_keys(
    rows: DataFrame, on: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> pa.Table:
    """Count ``rows`` per key and return the skewed keys chosen by :func:`select_skewed_keys`."""
    return select_skewed_keys(rows.groupBy(*on).count(), on, rows_per_salt)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: pa.Table | None = None,
) -> DataFrame:
    """Run a salted inner or left equi-join, where ``left`` may be skewed and ``right`` has few rows per key.

    Left rows with a hot key are salted by the hash of ``spread_by``, and only the matching right rows are replicated.
    Adaptive query execution misses the skew when narrow rows are joined to whole histories, because it only considers
    input bytes. Hot keys are found by counting ``left``, unless ``hot`` supplies them from a cheaper DataFrame.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    join_keys = list(on)
    hot = find_skewed_keys(left, join_keys) if hot is None else hot
    if not hot.num_rows:
        return left.join(right, join_keys, how)

    hot_keys = F.broadcast(left.sparkSession.createDataFrame(hot))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = left.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = right.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: a key's replicas start in one partition and would stay there if the left side were broadcast.
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def cogroup_by_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup both DataFrames by ``on``, re-aliasing their columns to avoid ambiguity when they share lineage."""
    left_aliased, right_aliased = (
        df.select(*(F.col(name).alias(name) for name in df.columns))
        for df in (left, right)
    )
    return left_aliased.groupBy(*on).cogroup(right_aliased.groupBy(*on))
