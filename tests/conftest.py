from __future__ import annotations

import os
from pathlib import Path

import pytest

from spokehouse import Warehouse, build_session
from tests import brute_force, odd_rows
from tests.helpers import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "scratch"),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("spokehouse-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def sample_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def data_dir(small_dir, tmp_path_factory):
    """Write the small dataset with edge-case rows added to each table and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("tables"), odd_rows.TABLES, on_top_of=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def lake(duck):
    return brute_force.ExpectedFileResults(duck)
