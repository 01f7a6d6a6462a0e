"""Shared fixtures for the local SparkSession and test data directories."""

import os

import pytest

from reelrank.session import build_session, create_small_dataframe
from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCAST_CONFIG, NON_DEFAULT_SESSION_CONFIG, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def nothing_is_small(spark):
    with configured(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture
def unusual_session(spark):
    with configured(spark, NON_DEFAULT_SESSION_CONFIG):
        yield
