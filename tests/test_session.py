import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from latelane.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    materialize,
    get_shared_dir,
    new_work_dir,
)


def make_stub_session(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_work_dir(spark, "test").startswith(f"{checkpoint_dir}/test-")


def test_cluster_session_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_stub_session("yarn", []))


def test_local_session_defaults_to_temp_checkpoint_dir():
    checkpoint_dirs = []
    assert [
        get_shared_dir(make_stub_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_run_in_parallel_runs_concurrently_and_preserves_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert run_in_parallel(
        spark, [lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]]
    ) == ["a", "b"]


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])
