"""Tuning for joins between a batch of changes and much larger stored tables.

By default, Spark either broadcasts the batch through the driver, once per join, or shuffles the whole stored
table. Runtime Bloom filters avoid both: the scan drops nearly all non-matching rows, and only the rest are
shuffled for the join. These optimizations do not change join results.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from latelane.session import Stage, configured

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_THRESHOLD_BYTES = 256 << 10
FILTER_BITS_PER_KEY = 8
FEWEST_FILTER_KEYS = 10_000


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit automatic broadcasts to very small tables, unless the session has already disabled them."""
    broadcast_disabled = spark.conf.get(BROADCAST_SETTING).startswith("-")
    return configured(
        spark,
        (
            {}
            if broadcast_disabled
            else {BROADCAST_SETTING: str(BROADCAST_THRESHOLD_BYTES)}
        ),
    )


def enable_runtime_filters(
    spark: SparkSession, num_keys: int
) -> AbstractContextManager[None]:
    """Temporarily enable runtime Bloom filters on scans of any size, sized for about `num_keys` rows of `lookup_keys`.

    Spark caps the filter size, at 8 MB by default. If the keys exceed its capacity, more false positives reach the join.
    """
    num_keys = max(num_keys, FEWEST_FILTER_KEYS)
    options = {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1g",
        "expectedNumItems": str(num_keys),
        "numBits": str(FILTER_BITS_PER_KEY * num_keys),
    }
    return configured(
        spark,
        {
            f"spark.sql.optimizer.runtime.bloomFilter.{name}": options[name]
            for name in options
        },
    )


def lookup_keys(keys: DataFrame, stage: Stage) -> DataFrame:
    """Stage the distinct `keys` and add an always-true predicate, as Spark only builds runtime filters from filtered scans."""
    return stage(keys.groupBy(*keys.columns).count()).filter("count > 0").drop("count")
