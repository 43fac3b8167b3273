"""Vector helpers for return series: array expressions and NumPy views of Arrow list columns."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMBINERS = {
    "sum": (np.add, F.sum),
    "max": (np.maximum, F.max),
    "min": (np.minimum, F.min),
}


def array_sum(
    values: Column, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + transform(x))


def array_has_distinct_values(values: Column | str) -> Column:
    return F.array_min(values) < F.array_max(values)


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def iter_chunks(values: np.ndarray, size: int = 512) -> Iterator[np.ndarray]:
    """Yield consecutive slices of ``values`` to keep intermediate arrays small."""
    return (values[start : start + size] for start in range(0, len(values), size))


def standardize(values: np.ndarray, mask: np.ndarray | bool = True) -> np.ndarray:
    """Center each vector along the last axis and scale it to unit norm, so that dot products are correlations.

    Only entries where ``mask`` is true are used; the others become 0. A constant vector becomes NaN.
    """
    has_variance = values.min(-1, where=mask, initial=np.inf) < values.max(
        -1, where=mask, initial=-np.inf
    )
    count = values.shape[-1] if mask is True else mask.sum(-1, keepdims=True)
    centered = values - values.sum(-1, where=mask, keepdims=True) / np.maximum(count, 1)
    if mask is not True:
        centered[~mask] = 0.0
    centered /= np.where(
        has_variance, np.sqrt(np.einsum("...i,...i", centered, centered)), np.nan
    )[..., None]
    return centered


def aggregate_batches(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray], how: str = "sum"
) -> np.ndarray:
    """Compute a fixed-size summary of each Arrow batch of ``df`` and reduce them element-wise to a flat array.

    Summaries are reduced within each partition and then across partitions, so only one is collected to the driver.
    """
    local_reduce, global_agg = _COMBINERS[how]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarize(batch).ravel().astype(float)
            for batch in batches
            if batch.num_rows
        )
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                {
                    "entry": np.arange(len(first)),
                    "value": reduce(local_reduce, summaries, first),
                }
            )

    aggregated = (
        df.mapInArrow(summarize_partition, "entry long, value double")
        .groupBy("entry")
        .agg(global_agg("value").alias("value"))
    )
    return aggregated.toArrow().sort_by("entry")["value"].to_numpy()
