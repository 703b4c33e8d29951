"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shortfinal.cluster import start_session
from shortfinal.plans.inputs import Inputs
from shortfinal.settings import LISBON
from shortfinal.sources.store import Store
from shortfinal.sources.tables import create_airports_df
from tests.rough_data import write_edge_case_folder

# Tests run many small, short-lived query plans, so the optimising JIT compiler isn't worth its cost.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        # A time zone with a half-hour offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = start_session("shortfinal tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_folder(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def rough(spark, rough_dir) -> Inputs:
    return Inputs(spark, rough_dir)


@pytest.fixture(scope="session")
def lisbon(spark):
    return create_airports_df(spark, LISBON)


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that opens a new Store on the same directory to simulate a new run."""
    return lambda: Store(spark, str(tmp_path / "output"))
