"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from logloom.session import get_or_create_session
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    session = get_or_create_session(
        "logloom tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Query planning dominates on tiny tables, so using only the C1 JIT compiler is faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "2g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def site_data() -> str:
    """Return the sample data directory: one month of a small site's logs and a small corpus."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return a directory of tables with nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
