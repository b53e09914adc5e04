"""Broadcast models to Spark executors."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class _PickleByValue:
    """Wrapper that unpickles as the wrapped model, even where the model's classes are not installed."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a getter for tasks to call. Each Python worker loads it once."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(model))
    return lambda: broadcast.value
