import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from starmart.cli import QUERIES
from starmart.operators.skew import HOT_KEY_ROWS
from starmart.session import build_session
from starmart.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_sources

# Each Hypothesis example runs several Spark jobs, so use a small, deterministic set.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=1g -Xms4g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces shuffle joins and skew handling on tiny tables, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS, "5")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def query_result(started_queries, query, tables):
    """Return the result of the test's `query` on its `tables`. Edge-case tables use the `strained` session."""
    return started_queries[query, tables].result()


@pytest.fixture(scope="session", autouse=True)
def started_queries(request):
    """Run the selected queries in the background during other tests, since planning dominates small queries."""

    def run_query(query, session, source_dir):
        return QUERIES[query](session, source_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in filter(_needs_query_result, request.session.items):
        query, tables = item.callspec.params["query"], item.callspec.params["tables"]
        session = request.getfixturevalue(
            "strained" if tables == "odd_dir" else "spark"
        )
        futures[query, tables] = pool.submit(
            run_query, query, session, request.getfixturevalue(tables)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=_needs_query_result)


def _needs_query_result(item) -> bool:
    return "query_result" in item.fixturenames
