"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from tests.made_up import generate_dirty_tables, write_tables
from tests.support import settings
from yardbook.session import (
    BROADCAST_BYTES,
    SMALL_DATA_SETTINGS,
    TASK_ROWS,
    build_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", SMALL_DATA_SETTINGS | warehouse_conf)
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths by disabling broadcasts and limiting the rows per task."""
    conf_overrides = {
        BROADCAST_BYTES: "-1",
        TASK_ROWS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test once with the default settings and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture(params=["sample", "damaged and huge"])
def data_dir(request):
    """Run a test once on the sample tables and once on the dirty tables with ``as_if_huge``."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
