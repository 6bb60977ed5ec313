"""Spark jobs that take a trading-card catalog from raw records to a monitored rarity model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so the package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
