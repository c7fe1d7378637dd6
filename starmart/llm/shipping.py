"""Broadcast models to the executors' Python workers."""

import ctypes
import gc
import platform
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


@dataclass
class _PickleByValue:
    """Wrapper that unpickles to ``value``. Spark broadcasts use plain pickle, which stores classes by reference only."""

    value: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: T) -> "Broadcast[T]":
    """Broadcast an object from this package, even to executors that do not have the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def make_evicting_loader(broadcast: "Broadcast[T]") -> Callable[[], T]:
    """Return a function that tasks call to load a large broadcast value.

    Reused workers retain broadcasts and array memory from earlier tasks. The first call on a worker frees that memory
    before loading the value, which reduces peak memory usage.
    """

    def load() -> T:
        # The worker caches the broadcast, including this flag, for as long as its tasks need the value.
        if not hasattr(broadcast, "has_room"):
            gc.collect()
            pa.default_memory_pool().release_unused()
            if platform.libc_ver()[0] == "glibc":
                ctypes.CDLL(None).malloc_trim(0)
            broadcast.has_room = True
        return broadcast.value

    return load
