"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest

from halfstar.session import build_session, settings
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import SCHEMAS, create_literal_df
from tests import awkward_data
from tests.support import sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so minimize per-job overhead.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema (or a ``SCHEMAS`` key) and literal rows."""
    return lambda schema, rows: create_literal_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so small tables exercise the large-table code path."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))
