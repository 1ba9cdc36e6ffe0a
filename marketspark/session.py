"""Spark session setup and helpers, including the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8
MAX_BROADCAST_BYTES = 64 * 1024**2

# Lets adaptive query execution (AQE) resize cached partitions, which also sizes the output files.
SIZED_CACHES_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    SIZED_CACHES_SETTING: "true",
    # Every micro-batch runs the same few hundred generated classes. These two settings keep them
    # in the codegen cache, even across the sessions Spark clones for streams and cached plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, listing partition directories on the driver is faster than launching a Spark job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}

_SETTING_LOCK = threading.RLock()


def build_session(
    name: str = "marketspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with project defaults. Set resources via `settings` or spark-submit."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if (master or "").startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    Falls back to a temporary directory only in local mode, where there is a single machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketspark-")
    shared_dir = shared_dir.rstrip("/")
    if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure the JSON size of `rows` and return whether it is within the broadcast limit."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a derived lookup table and add a broadcast hint if its measured size allows.

    Spark can only estimate the output size of a join or aggregation, and would start shuffling the
    large side before runtime statistics are available. Above the limit, the join falls back to a
    regular shuffle join, where AQE handles skewed keys.
    """
    rows = checkpoint_to_shared_dir(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


@contextmanager
def tallied(
    rows: DataFrame, **aggregates: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Yield cached `rows` and their `aggregates`, computed in the pass that fills the cache."""
    rows.persist()
    try:
        yield rows, dict(zip(aggregates, rows.agg(*aggregates.values()).first()))
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse within the block and unpersist on exit."""
    with tallied(rows, size=count("*")):
        yield rows


class ObservedMetrics(Mapping):
    """Aggregate metrics collected with `DataFrame.observe` as part of another action.

    Reading a metric blocks until the first action on the observed DataFrame completes.
    """

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def taken_from(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Return `rows` with an observation that collects `aggregates` on write or checkpoint."""
        observation = Observation()
        self._observations |= dict.fromkeys(aggregates, observation)
        return rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )

    def __getitem__(self, name: str) -> Any:
        return self._observations[name].get[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._observations)

    def __len__(self) -> int:
        return len(self._observations)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, e.g. to start a stream, which copies the session config."""
    with _SETTING_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def run_in_parallel[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
