"""Spark session setup, shared storage for intermediate data, and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from latelane.sources.files import FileSystem

Result = TypeVar("Result")
Stage = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Zstd compresses string IDs and timestamps much better than Snappy, which only encodes repeated sequences.
PARQUET_CODEC = "zstd"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk in RocksDB and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job runs many plans with shared stages, far more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session loads its own classes, and codegen is faster without per-session class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
}

_folder_lock = threading.Lock()
_settings_lock = threading.Lock()
# Keyed by (session, setting): the number of active overrides, and the original value to restore.
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("latelane").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    On a cluster, `spark.checkpoint.dir` must be set. A local session falls back to a
    temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="latelane-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path, compression=PARQUET_CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def staged(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, enabling column pruning and accurate size estimates for joins.

    The files are deleted when the application exits.
    """
    path = new_work_dir(frame.sparkSession, "staged")
    staged_df = _write_and_read(frame, path)
    FileSystem(frame.sparkSession, path).remove_at_exit(path)
    return staged_df


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If contexts overlap, the last to exit restores the original values."""
    with _settings_lock:
        for name, value in settings.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name))
            _override_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                _override_ref_counts[spark, name] -= 1
                if not _override_ref_counts[spark, name]:
                    del _override_ref_counts[spark, name]
                    spark.conf.set(name, _original_settings.pop((spark, name)))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` for the steps of a long job, and delete its files when the context exits.

    Within the context Spark also cleans up shuffle files after each action, so peak disk usage depends on
    the largest step rather than the sum of all steps.
    """
    scratch_dir = new_work_dir(spark, "scratch")
    step_ids = count()
    prev_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda frame: _write_and_read(frame, f"{scratch_dir}/{next(step_ids)}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, prev_cleanup)
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
