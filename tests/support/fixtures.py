"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from linewise.runtime.session import build_session
from tests.support.dirty_feed import make_dirty_tables
from tests.support.inputs import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so test with an unusual offset (UTC+05:45).
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a small, realistic feed."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    """Return the directory of a generated feed with many nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("dirty"), make_dirty_tables(seed=7))
