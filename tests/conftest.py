import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rollcall.queries.catalog import QUERIES
from tests.dirty_tables import generate_dirty_tables
from tests.support import FORCE_SKEW_JOIN_CONF, get_executed_plan, write_tables

# Startup and framework overhead dominate on tiny inputs. These settings do not affect query plans.
FAST_STARTUP_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}
UNSCALABLE_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session with a DST time zone and the Turkish locale, which lowercases differently."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected tests' queries and yield futures keyed by ``name`` and ``tables``.

    Small queries leave most cores idle, so they run concurrently while the other tests proceed.
    The dirty tables run with settings that force large-table plans, so both small- and large-table
    plans are checked. For those runs, the plan of every intermediate write is checked as well.
    """
    default_session = spark.newSession()
    skew_session = spark.newSession()
    for key, value in FORCE_SKEW_JOIN_CONF.items():
        skew_session.conf.set(key, value)

    def assert_scalable_plan(df: DataFrame) -> None:
        plan = get_executed_plan(df)
        assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]

    def check_and_write(
        writer: DataFrameWriter, *args, write=DataFrameWriter.parquet, **options
    ):
        if writer._df.sparkSession is skew_session:
            assert_scalable_plan(writer._df)
        write(writer, *args, **options)

    def run_query(name: str, fixture_name: str, folder: str) -> pa.Table:
        df = QUERIES[name](
            skew_session if fixture_name == "dirty_folder" else default_session, folder
        )
        arrow_table = df.toArrow()
        assert_scalable_plan(df)
        return arrow_table

    test_params = [
        test.callspec.params
        for test in request.session.items
        if _uses_result_fixture(test)
    ]
    cases = [(params["name"], params["tables"]) for params in test_params]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_uses_result_fixture)


def _uses_result_fixture(test: pytest.Item) -> bool:
    return "result" in test.fixturenames
