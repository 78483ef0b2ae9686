"""Shared Spark session and test data fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import builders
from wagelens.session import get_session

# The suite runs thousands of tiny jobs, which do not benefit from the optimizing JIT compiler or heap resizing.
_JVM_OPTIONS = "-Xms3g -Xmn512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with DST, to expose time-zone-dependent behaviour."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_options(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(options):
        original_conf = {name: spark.conf.get(name, None) for name in options}
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at its three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, duplicates and boundary values."""
    return builders.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), rows=1500
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)
