import os

import pytest

from lapsecast.session import get_spark
from tests.support import session_settings, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs: enlarge the code cache and avoid the TCP delay on each Python task.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small data: hot keys are split and automatic broadcast joins are disabled."""
    settings = {
        "spark.lapsecast.hotKeyRows": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["usual", "awkward_and_split"])
def data_dir(request):
    """Provide the standard tables, then edge-case tables (nulls, duplicates, skew) on the large-table code paths."""
    if request.param == "usual":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
