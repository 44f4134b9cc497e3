"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from chainlog.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.datasets import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in one that is far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("chainlog-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a realistic dataset of a few thousand logs."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small edge-case dataset with many ties, collisions, extreme values and malformed rows."""
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small datasets span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
