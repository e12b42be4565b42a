"""Broadcast models and indexes to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its class definitions; a plain broadcast pickles them by reference."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue:
    def __init__(self, data: bytes):
        self._data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._data,)
