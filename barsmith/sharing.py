"""Broadcast variables for instances of this package's classes."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class BroadcastValue(Generic[T]):
    """Broadcasts a bounded-size value using cloudpickle. As a context manager, it destroys the broadcast on exit.

    A plain broadcast pickles classes by reference, which would require installing this package on every executor.
    """

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def fetch(self) -> T:
        """Deserialize and return a new copy of the value."""
        return cloudpickle.loads(self._broadcast.value)

    def __enter__(self) -> "Shared[T]":
        return self

    def __exit__(self, *_: object) -> None:
        self._broadcast.destroy()
