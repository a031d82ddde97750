"""Shared fixtures: a session-scoped local SparkSession and the test stores."""

import os
from functools import partial
from pathlib import Path

import pytest

from ledgerflow import Store, build_session
from tests import builders
from tests.odd_store import generate_edge_case_tables

# The tests run thousands of tiny plans, all too short-lived to benefit from the optimizing JIT.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the generated stores sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return the path of a small edge-case store: ties, nulls, dangling ids and malformed files."""
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a table's DataFrame from dicts of only the relevant columns."""
    return partial(builders.frame, spark)


@pytest.fixture
def make_store(spark, tmp_path_factory):
    """Return a factory that builds a writable store from a mapping of tables to row dicts."""

    def create_store(tables=None):
        return Store(
            spark, builders.write_tables(tmp_path_factory.mktemp("store"), tables or {})
        )

    return create_store
