"""Retention policy: identify superseded copies of store partitions that readers no longer need."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.text import timestamp_ntz_literal
from barwright.operators.ranking import with_row_numbers

PARTITION_KEY = ("bucket_id", "month")


def find_superseded_copies(
    copies: DataFrame, as_of: datetime, grace_period: timedelta
) -> DataFrame:
    """Return each superseded copy and whether its ``grace_period`` has expired.

    Copies with the same :data:`PARTITION_KEY` are ordered by ``committed_at``, then ``copy_id``. Uncommitted copies are
    ignored, and the latest copy of a partition is never returned, regardless of age. Extra columns are passed through.

    A frequently refreshed partition can account for much of the table, so a window over the partition key would be
    skewed. Instead, all copies are numbered in one distributed sort and self-joined on the next row number.
    """
    if grace_period < timedelta(0):
        raise ValueError(
            f"A grace period of {grace_period} would give up copies that are still current"
        )
    committed = copies.filter(F.isnotnull("committed_at"))
    numbered = with_row_numbers(
        committed, [*PARTITION_KEY, "committed_at", "copy_id"], "_number"
    )
    successors = numbered.select(
        *PARTITION_KEY,
        (F.col("_number") - 1).alias("_number"),
        F.col("copy_id").alias("superseded_by"),
        F.col("committed_at").alias("superseded_at"),
    )
    removable_at = F.col("superseded_at") + F.lit(grace_period)
    return numbered.join(successors, [*PARTITION_KEY, "_number"]).select(
        *copies.drop("committed_at").columns,
        "superseded_by",
        "superseded_at",
        removable_at.alias("removable_at"),
        (removable_at <= timestamp_ntz_literal(as_of)).alias("removable"),
    )
