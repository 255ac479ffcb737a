"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from releasewake.session import build_session
from releasewake.sources.tables import TableReader
from tests.configuring import LARGE_SCALE_CONF, settings
from tests.forums import make_edge_case_tables, write_forum_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "releasewake-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "6g",
            # Test inputs are tiny, so favor fast JVM startup over peak throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Force the code paths used for large datasets."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample(spark):
    """Return a reader for the supplied sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return TableReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return a reader for generated edge-case tables."""
    return TableReader(
        spark,
        write_forum_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
    )


@pytest.fixture(scope="session")
def forum(spark, tmp_path_factory):
    """Return a factory that builds input tables from rows; omitted tables are empty."""
    return lambda **tables: TableReader(
        spark, write_forum_tables(tmp_path_factory.mktemp("forum"), **tables)
    )
