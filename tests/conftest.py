import os
from pathlib import Path

import pytest

from marketspark.session import build_session
from marketspark.sources.readers import stream_files
from marketspark.sources.store import TableStore
from marketspark.sources.warehouse import IMPORTED_TABLES
from marketspark.streaming.target import StreamTarget
from tests.awkward_market import write_edge_case_market
from tests.support import write_file


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # The test data spans a DST transition in this zone, exposing any session time zone dependency.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("marketspark-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the directory of realistic sample market tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_market(spark, tmp_path_factory) -> str:
    """Write a small market dataset with many edge cases and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs still run in multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(store, awkward_market) -> TableStore:
    store.import_tables(awkward_market, IMPORTED_TABLES)
    return store


@pytest.fixture
def target(tmp_path) -> StreamTarget:
    return StreamTarget(str(tmp_path / "tables"), str(tmp_path / "progress"))


@pytest.fixture
def running(spark, tmp_path):
    """Yield a function that starts a streaming job and returns a callable to send it one batch."""
    topic_dir = tmp_path / "topic"
    output_dir = str(tmp_path / "tables")
    queries = []
    topic_dir.mkdir()

    def start_job(feed, job, *args):
        target = StreamTarget(output_dir, str(tmp_path / "progress"), "50 milliseconds")
        queries.append(job(stream_files(spark, feed, str(topic_dir)), target, *args))

        def send_batch(*records) -> TableStore:
            staged_path = tmp_path / f"{len(list(topic_dir.iterdir()))}.parquet"
            write_file(feed, list(records), staged_path)
            (topic_dir / staged_path.name).hardlink_to(staged_path)
            queries[-1].processAllAvailable()
            return TableStore(spark, output_dir)

        return send_batch

    yield start_job
    for query in queries:
        query.stop()
