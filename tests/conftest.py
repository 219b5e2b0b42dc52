"""Shared fixtures, including one local SparkSession for all tests. ``TEST_DATA_DIR`` points to the sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_records
from tests.support import write_tables
from wardline import Workspace, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries, where optimization and tracking overhead outweighs the benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("wardline-tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_records()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(data_dir, awkward_dir, empty_dir):
    return {"sample": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run all selected cases of a parametrized test concurrently, since query planning dominates tiny Spark jobs."""
    futures = {}

    def get_result(node, check_fn):
        for item in request.session.items:
            if item.function is node.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check_fn, **item.callspec.params)
        return futures[node.nodeid].result()

    with ThreadPoolExecutor(6) as pool:
        yield get_result
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
