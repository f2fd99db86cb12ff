"""Shared fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from marketloom.operators.joins import BROADCAST_LIMIT_SETTING
from marketloom.session import build_session, overriding
from tests import awkward

# Force small inputs through the large-data code paths: multiple partitions and no broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone, so use one with a half-hour offset and a DST change in the test week.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("marketloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the directory of the sample tables (default settings) or the edge-case tables (large-data settings)."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_root") / "sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
