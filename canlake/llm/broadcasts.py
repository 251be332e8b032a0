"""Helpers for broadcasting instances of this package's classes."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its class definition, so executors do not need the package installed.

    Each Python worker deserializes the model once and reuses it, including any cached state, across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
