"""A balanced market panel: every series that has a return on each of the latest dates.

The panel has far more symbols than dates, so computations use the small date-by-date Gram matrix instead of the full
symbol-by-symbol correlation matrix.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.vectors import (
    array_has_distinct_values,
    as_matrix,
    aggregate_batches,
    standardize,
)
from barwright.operators.alignment import pack_returns
from barwright.operators.history import get_latest_dates, get_returns_since
from barwright.runtime import materialize

PANEL_DAYS = 60


def build_market_panel(
    bars: DataFrame,
    by: str = "symbol",
    days: int = PANEL_DAYS,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return ``dates`` and ``returns`` arrays for each series with a return on all of the latest ``days`` dates.

    Series with constant returns are excluded. Dates come from ``calendar`` if given, otherwise from ``bars``.
    """
    start_date = min(
        get_latest_dates(bars if calendar is None else calendar, days), default=date.max
    )
    packed = pack_returns(get_returns_since(bars, start_date, by), [by])
    return packed.filter(
        (F.size("returns") == days) & array_has_distinct_values("returns")
    )


def compute_principal_factor(panel: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` on the first principal component, and its explained variance ratio.

    For standardized returns ``Z``, the correlation matrix ``Z Z'`` has the same nonzero eigenvalues as the much smaller
    Gram matrix ``Z' Z``. The leading eigenvector of ``Z' Z`` is the factor's return series, and a loading is a symbol's
    correlation with that series.
    """
    panel = materialize(panel.select("symbol", "returns"))

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.pad(
            standardize(as_matrix(batch["returns"])),
            ((0, 0), (0, 1)),
            constant_values=1.0,
        )
        return augmented.T @ augmented

    gram = aggregate_batches(panel.select("returns"), compute_gram_matrix)
    if not len(gram):
        return panel.select(
            "symbol", F.lit(0.0).alias("loading"), F.lit(0.0).alias("explained_share")
        )
    gram = gram.reshape(round(len(gram) ** 0.5), -1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    factor = eigenvectors[:, -1] * (
        1 if gram[-1, :-1] @ eigenvectors[:, -1] >= 0 else -1
    )

    @F.arrow_udf("double")
    def compute_loading(returns: pa.Array) -> pa.Array:
        return pa.array(standardize(as_matrix(returns)) @ factor)

    return panel.select(
        "symbol",
        compute_loading("returns").alias("loading"),
        F.lit(float(eigenvalues[-1] / gram[-1, -1])).alias("explained_share"),
    )
