"""Shared Spark session and test data fixtures."""

import os

import pytest

from heatledger.jobs.store import Store
from heatledger.session import build_session, settings
from tests import odd_data


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-default time zone and locale to expose results that depend on them."""
    locale_options = (
        "-Duser.timezone=America/New_York -Duser.language=de -Duser.country=DE"
    )
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{locale_options} -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force small tables through the large-scale code paths."""
    with settings(spark, odd_data.LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(
        odd_data.to_arrow_table(rows, schema), schema
    )


@pytest.fixture
def store(spark, tmp_path):
    """Return a store at a temporary path that does not exist yet."""
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    """Return the edge-case rows, keyed by table name."""
    return odd_data.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(spark, odd_rows, tmp_path_factory):
    """Create a data folder containing the edge-case tables."""
    return odd_data.write_data_folder(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_folder(spark, odd_rows, tmp_path_factory):
    """Create a data folder with devices, dashboard filters and inspections, but no readings."""
    reference_tables = {
        name: odd_rows[name] for name in ("devices", "dashboard_filters", "inspections")
    }
    return odd_data.write_data_folder(
        tmp_path_factory.mktemp("empty"), **reference_tables
    )
