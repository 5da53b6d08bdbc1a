"""Broadcast fixed-size helper objects to the executors instead of serialising them with every task."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serialises an object with cloudpickle and unpickles as that object.

    Broadcasts use the standard pickler, which would only store a reference to the object's class.
    """

    def __init__(self, helper: object) -> None:
        self._pickled = cloudpickle.dumps(helper)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_helper[Helper](spark: SparkSession, helper: Helper) -> Broadcast[Helper]:
    """Broadcast a helper object. Each Python worker reuses its copy, including any cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(helper))
