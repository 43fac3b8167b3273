"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barwright.plans import (
    daily,
    dashboard,
    feed,
    indicators,
    ingestion,
    loading,
    market,
    models,
    periods,
    research,
    risk,
    stored_indicators,
    watchlists,
)
from barwright.streaming import candles, health, monthly, refresh, signals

_MODULES = (
    ingestion,
    feed,
    loading,
    daily,
    stored_indicators,
    indicators,
    periods,
    market,
    risk,
    watchlists,
    dashboard,
    research,
    models,
    refresh,
    monthly,
    signals,
    candles,
    health,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules that take ``(spark, data_dir, settings)``, ordered by topic."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }
