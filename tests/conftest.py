"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Row

from pairloom.queries.index import all_queries
from pairloom.session import build_session
from tests.made_up import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="folder inside TEST_DATA_DIR that the queries are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module", params=["made_up", "given"])
def folder(request, made_up_folder):
    """Return the input table directory, parametrized over synthetic edge-case data and the provided dataset."""
    if request.param == "made_up":
        return made_up_folder
    return str(
        request.getfixturevalue("data_root")
        / request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, folder):
    """Run the queries of the module's selected tests concurrently, as each leaves most cores idle on small tables."""
    marks = [
        item.get_closest_marker("query")
        for item in request.session.items
        if item.module is request.module
    ]
    queries = all_queries()

    def run_query(name):
        return queries[name].run(spark, folder).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {mark.args[0]: pool.submit(run_query, mark.args[0]) for mark in marks if mark}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries):
    """Return the result of the query named by the test's ``query`` marker, as an Arrow table."""
    return running_queries.pop(
        request.node.get_closest_marker("query").args[0]
    ).result()


@pytest.fixture
def found(result):
    """Return the query result as a list of ``Row`` objects."""
    return [Row(**record) for record in result.to_pylist()]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
