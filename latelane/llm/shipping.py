"""Broadcast and Arrow batching helpers for sending models and texts to the executors' Python workers."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class. Each worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless it is already configured for the session.

    Text data fills Spark's default 64 MB batches, and each task then holds several such buffers off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
