"""Churn analytics on Spark: from raw customer feeds to ranked models and retention offers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
