"""Broadcast this package's objects without requiring it to be installed on executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleWrapper:
    """Serializes a value and the classes and functions it needs with cloudpickle. Unpickles as the wrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    return spark.sparkContext.broadcast(_PickleWrapper(value))
