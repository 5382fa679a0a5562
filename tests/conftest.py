from __future__ import annotations

from contextlib import ExitStack

import pytest

from latelane.session import create_session
from tests.odd_tables import make_corrupted_tables
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # DST in this zone skipped midnight during the sample period; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:

        def override_settings(settings: dict[str, str]) -> None:
            for name, value in settings.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield override_settings


@pytest.fixture
def treat_tables_as_large(configure):
    """Return a function that disables automatic broadcast joins."""
    return lambda: configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a clean export with its feeds and uploads."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(sample, tmp_path_factory) -> str:
    """Write a copy of the sample with nulls, malformed values and orphaned foreign keys in all non-key columns."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_corrupted_tables(sample))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
