"""Shared Spark session and test data fixtures."""

import os

import pytest

from ridecast.operators.features import ZoneLookup
from ridecast.schemas import ZONES as ZONE_FIELDS
from ridecast.session import build_session
from ridecast.sources.layout import Layout
from tests.odd_rows import copy_with_edge_cases
from tests.support import ZONES, make_df, make_small_models, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return a folder containing the sample tables with edge-case rows added."""
    return copy_with_edge_cases(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def zones(spark):
    return make_df(spark, ZONE_FIELDS, ZONES)


@pytest.fixture(scope="session")
def lookup(zones) -> ZoneLookup:
    return ZoneLookup(zones)


@pytest.fixture
def layout(spark, tmp_path) -> Layout:
    """Return a layout with an empty base folder and the two small test models."""
    models_dir = write_tables(tmp_path / "models", **make_small_models())
    return Layout(str(tmp_path / "base"), models=models_dir)
