"""Run logs for scheduled jobs and streaming queries: metrics, duration and outcome.

A run's metrics are collected as it executes and committed atomically with the rows they count, so
the log reflects exactly the committed work no matter when the run stops. Each job has its own log
table in the store it writes to, so jobs never block each other on logging.
"""

import queue
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, try_element_at, when
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming import listener as events

from marketspark.functions.times import utc_time
from marketspark.operators.keyed import first_per_key
from marketspark.session import create_small_df
from marketspark.sources.store import Change, TableStore
from marketspark.sources.table import Table
from marketspark.sources.upserts import build_copy_on_write_append

PUBLISHED = "published"
SUCCEEDED = "succeeded"
FAILED = "failed"
MAX_ERROR_LENGTH = 2000

# How long to wait for the final progress events after a query has terminated.
_PROGRESS_POLL_SECONDS = 10


@dataclass(frozen=True)
class Job:
    """A scheduled job. Across a run's steps, `counts` are summed and `peaks` take the maximum."""

    name: str
    counts: tuple[str, ...]
    peaks: tuple[str, ...] = ()

    @property
    def log(self) -> Table:
        """The run log table, with one row per published `step` and one per finished attempt."""
        return Table(
            f"{self.name}_runs",
            """run_time timestamp_ntz, started_at timestamp_ntz, seconds double, status string,
            step string, totals map<string, bigint>, error string, run_date date""",
            day="run_date",
        )


TICK_INGEST = Job("tick_ingest", ("accepted", "rejected"), peaks=("max_lag",))
PRICE_LOAD = Job(
    "price_load",
    (
        "intraday_inserted",
        "daily_inserted",
        "intraday_changed",
        "daily_changed",
        "symbols",
    ),
)
NEWS_STORE = Job("news_store", ("quarantined", "written"))
NEWS_LOAD = Job("news_load", ("inserted",))


@dataclass(frozen=True)
class JobRun:
    """A single attempt of the `job` run identified by `run_time`."""

    store: TableStore
    job: Job
    run_time: datetime
    started_at: datetime = field(default_factory=utc_time)

    def recording(
        self, metrics: Mapping[str, int | None], batch: tuple[str, int] | None = None
    ) -> Callable[[], Change]:
        """Return a deferred change, last in its commit, that logs a batch's or run's `metrics`."""
        step = "#".join(map(str, batch or ["all"]))
        return lambda: self._entry(PUBLISHED, step, dict(metrics))

    def end(self, error: BaseException | None = None) -> None:
        """Log how long the attempt took and whether it succeeded."""
        message = error and f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
        store = TableStore(self.store.spark, self.store.root)
        store.publish(self._entry(FAILED if error else SUCCEEDED, error=message))

    def _entry(
        self,
        status: str,
        step: str | None = None,
        metrics: dict | None = None,
        error: str | None = None,
    ) -> Change:
        store = TableStore(self.store.spark, self.store.root)
        log_table = self.job.log
        timing = (
            self.run_time,
            self.started_at,
            (utc_time() - self.started_at).total_seconds(),
        )
        row = *timing, status, step, metrics, error, self.run_time.date()
        return build_copy_on_write_append(
            store, log_table, create_small_df(store.spark, [row], log_table.columns)
        )


@contextmanager
def logged_run(
    store: TableStore, job: Job, run_time: datetime | None = None
) -> Iterator[JobRun]:
    """Yield a `JobRun` and log its success or failure on exit. `run_time` defaults to now."""
    run = JobRun(store, job, utc_time(run_time))
    try:
        yield run
    except BaseException as error:
        run.end(error)
        raise
    run.end()


def run_totals(store: TableStore, job: Job) -> DataFrame:
    """Return the `value` of each `metric` per `run_time` of a job, including runs with no input.

    Steps repeated by a rerun are deduplicated.
    """
    steps_df = first_per_key(store.read(job.log), ["run_time", "step"], "started_at")
    metric = col("metric")
    value = try_element_at("totals", metric)
    value_sum = coalesce(F.sum(value), lit(0))
    return (
        steps_df.withColumn("metric", explode(lit([*job.counts, *job.peaks])))
        .groupBy(lit(job.name).alias("job"), "run_time", "metric")
        .agg(
            when(metric.isin(*job.counts), value_sum)
            .otherwise(F.max(value))
            .alias("value")
        )
    )


def attempts(store: TableStore, job: Job) -> DataFrame:
    """Return the duration and outcome of every attempt of each run of a job."""
    finished_df = store.read(job.log).filter(col("status") != PUBLISHED)
    return finished_df.select(
        lit(job.name).alias("job"),
        "run_time",
        "started_at",
        "seconds",
        "status",
        "error",
    )


def get_batch_log_table(stream_name: str) -> Table:
    """Return the table that stores Spark's progress metrics for each micro-batch of a stream.

    `state_rows` and `state_bytes` have one entry per stateful operator, last operator first.
    `offsets_behind` is the consumer lag, which only Kafka sources report.
    """
    return Table(
        f"{stream_name}_batches",
        """batch_no bigint, started_at timestamp_ntz, seconds double, input_rows bigint,
        offsets_behind bigint, state_rows array<bigint>, state_bytes array<bigint>,
        run_date date""",
        day="run_date",
    )


def run_monitored(
    store: TableStore, stream_name: str, start_query: Callable[[], StreamingQuery]
) -> None:
    """Run a streaming query until it terminates, appending each micro-batch to its batch log."""
    log_table = get_batch_log_table(stream_name)
    listener = _ProgressListener()
    store.spark.streams.addListener(listener)
    try:
        query = start_query()
        try:
            for progress in listener.of(query):
                progress_df = create_small_df(
                    store.spark, [_build_batch_log_row(progress)], log_table.columns
                )
                store.publish(build_copy_on_write_append(store, log_table, progress_df))
            query.awaitTermination()
        finally:
            query.stop()
    finally:
        store.spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    """Queues progress events for the waiting thread, so log writes don't block other listeners."""

    def __init__(self) -> None:
        self._queue = queue.SimpleQueue()

    def onQueryStarted(self, event: events.QueryStartedEvent) -> None:
        """There is nothing to log before the first batch."""

    def onQueryProgress(self, event: events.QueryProgressEvent) -> None:
        self._queue.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event: events.QueryTerminatedEvent) -> None:
        self._queue.put((str(event.runId), None))

    def of(self, query: StreamingQuery) -> Iterator[events.StreamingQueryProgress]:
        """Yield the progress of each micro-batch of `query` until it terminates."""
        while True:
            was_active = query.isActive
            try:
                run_id, progress = self._queue.get(timeout=_PROGRESS_POLL_SECONDS)
            except queue.Empty:
                if was_active:
                    continue
                return
            if run_id == query.runId:
                if progress is None:
                    return
                yield progress


def _build_batch_log_row(progress: events.StreamingQueryProgress) -> tuple:
    started_at = utc_time(datetime.fromisoformat(progress.timestamp))
    lags = [source.metrics.get("maxOffsetsBehindLatest") for source in progress.sources]
    return (
        progress.batchId,
        started_at,
        progress.batchDuration / 1000,
        progress.numInputRows,
        max((int(lag) for lag in lags if lag), default=None),
        [operator.numRowsTotal for operator in progress.stateOperators],
        [operator.memoryUsedBytes for operator in progress.stateOperators],
        started_at.date(),
    )
