"""Spark jobs for trades, market data, order books, balances and payments."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
