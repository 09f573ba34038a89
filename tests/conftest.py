"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from aulastat.session import (
    CATALOGUE_SIZE_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_session,
    overridden,
)
from aulastat.sinks.scratch import SHARED_FOLDER_SETTING
from tests.tables import generate_edge_case_tables, write_tables

# These settings force small test tables through the code paths meant for very large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    CATALOGUE_SIZE_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
