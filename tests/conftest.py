"""Shared fixtures for the SparkSession and input directories."""

import os
from pathlib import Path

import pytest

from tests import awkward_chain
from tests.support import force_large_table_paths, write_tables
from tillcast.session import local_session
from tillcast.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # Many clusters disable _SUCCESS markers, so the code must not depend on them.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # The tests run thousands of tiny queries, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(os.cpu_count(), conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_chain.tables())


@pytest.fixture(scope="session")
def awkward_copy_dir(tmp_path_factory):
    """Write the edge-case tables to a separate directory so no persisted matrix is shared."""
    return write_tables(tmp_path_factory.mktemp("awkward_copy"), awkward_chain.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request, spark):
    """Run a test with the default limits, then with even tiny groups treated as skewed."""
    if request.param == "roomy":
        yield
    else:
        with force_large_table_paths(spark, group_rows=4):
            yield
