"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definition.

    Spark serializes task functions by value, but pickles a broadcast object's class by reference.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
