"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crestline.session import build_session
from crestline.sources.tables import SCHEMAS
from tests.tables import generate_edge_case_tables, write_tables

# Thousands of small plans run once each, so the JVM's optimizing JIT compiler only adds overhead.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Simulate large inputs by disabling partition coalescing and automatic broadcast joins.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a DST time zone to catch results that depend on the time zone."""
    session = build_session(
        "crestline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides a session setting for the duration of a test."""
    original_settings = {}

    def set_option(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Apply the ``MANY_PARTITIONS`` settings for the duration of a test."""
    for setting in MANY_PARTITIONS.items():
        configure(*setting)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the largest sample tables, used for accuracy tests."""
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create small edge-case tables with ties, corrections, extreme values and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an empty table for each schema."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
    )


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
