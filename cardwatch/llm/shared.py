"""What the column functions of this package share: read-only objects and small batches."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A read-only object such as a vocabulary or a fitted model, broadcast together with its code.

    A plain broadcast refers to classes by name, which executors without the package cannot
    resolve.  ``value`` is unpacked once per task.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __getstate__(self):
        return {"_sent": self._sent}

    def release(self) -> None:
        """Free the object everywhere, once no table that needs it is still to be computed."""
        self._sent.destroy()

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._sent.value)


SLICE_ROWS = 256


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches`` a few at a time.

    Spark hands over thousands of rows at once.  Returning results for small slices keeps those of
    long texts from piling up in a worker.
    """
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
