"""Broadcast helpers for models and search tables of bounded size."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value using cloudpickle, so executors do not need to import its classes."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled:
    """Wrapper around a serialized payload that unpickles to the original value."""

    def __init__(self, payload: bytes) -> None:
        self._content = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)
