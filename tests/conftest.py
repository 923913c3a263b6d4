import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests.support import CLUSTER_LIKE_CONF

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("holdfast tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path to the 200-subscriber dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to the 2,000-subscriber dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to the 20,000-subscriber dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def like_a_cluster(spark):
    for key, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONF:
        spark.conf.unset(key)
