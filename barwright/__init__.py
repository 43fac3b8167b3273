"""Daily market bars on Spark: ingestion, a price store, indicators, risk and portfolio reports."""

import sys

from pyspark import cloudpickle

from barwright.settings import Settings

__all__ = ["Settings"]

# Pickle the few NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
