"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyframe.literals import create_literal_df
from tallyframe.operators import ranking, skew
from tallyframe.session import create_session
from tallyframe.sources import columnar
from tests.helpers import LARGE_TABLE_SETTINGS, settings
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries failed tasks once, in a time zone that skipped 2011-12-30."""
    session = create_session(
        "tallyframe-tests",
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def large_table_plans(spark, monkeypatch) -> Iterator[None]:
    """Force large-table query plans on small inputs and ensure that every hot key is detected."""
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(ranking, "MAX_PLAIN_GROUP", 50)
    monkeypatch.setattr(columnar, "_SMALL_WRITE_BYTES", -1)
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd_as_if_large", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over all data directories. The edge-case data uses large-table query plans."""
    if request.param == "odd_as_if_large":
        request.getfixturevalue("large_table_plans")
        return request.getfixturevalue("odd_dir")
    return request.getfixturevalue(f"{request.param}_dir")
