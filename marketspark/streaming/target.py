"""Write a stream to a table store with exactly-once batch commits.

Ticks can arrive days late and usually must still be included, so no watermark could safely evict
their state. Most jobs therefore store their state in their output tables: each batch is aggregated
independently and merged with the affected rows. Each table's `combine` is associative, so results
do not depend on batch boundaries, and executors hold no state between batches.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketspark.monitoring import JobRun
from marketspark.session import SIZED_CACHES_SETTING, run_in_parallel
from marketspark.sources.store import Change, TableStore
from marketspark.sources.table import Table
from marketspark.sources.upserts import upserting

type Step = Callable[[DataFrame], DataFrame]

# The query ID that Spark persists in the checkpoint. Batch IDs are unique within a query ID.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` of an uncommitted micro-batch, and the store as of the start of that batch."""

    rows: DataFrame
    store: TableStore
    stream_id: str
    number: int
    run: JobRun | None

    def publish(self, *changes: Change, totals: Mapping | None = None) -> None:
        """Commit `changes` together with the batch ID and, if the run is logged, its `totals`."""
        batch_key = self.stream_id, self.number
        run_log_update = self.run and self.run.recording(totals or {}, batch_key)
        self.store.publish(*changes, batch=batch_key, last=run_log_update)

    def upsert(
        self, updates: Mapping[Table, DataFrame], totals: Mapping | None = None
    ) -> None:
        """Upsert each DataFrame in `updates` into its table, in a single commit."""
        upsert_tasks = [
            partial(upserting, self.store, *update) for update in updates.items()
        ]
        self.publish(*run_in_parallel(self.store.spark, upsert_tasks), totals=totals)


@dataclass(frozen=True)
class StreamTarget:
    """The output location, checkpoint and trigger of a streaming job.

    Attributes:
        output: the root path of the table store. Jobs that write different tables may share one.
        progress: the job's own checkpoint directory. Reusing it resumes the job; with a new one,
            everything in the source is treated as new data.
        every: the trigger interval, such as '1 minute'. If unset, the job processes all available
            data and stops, which suits a periodic schedule.
        run: the scheduled run whose log records the batch totals, if any.
    """

    output: str
    progress: str
    every: str | None = None
    run: JobRun | None = None

    def keep(self, table: Table, stream: DataFrame, transform: Step) -> StreamingQuery:
        """Start a query that applies `transform` to each batch and upserts it into `table`."""
        return self.start(
            stream, lambda batch: batch.upsert({table: transform(batch.rows)})
        )

    def start(
        self, stream: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch to `handler`, which is responsible for committing it.

        After a restart, Spark replays the batch that was in progress. Its batch ID is used to
        check whether it was already committed.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(spark, self.output)
            stream_id = (
                spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY) or self.progress
            )
            # Batches run in the query's cloned session, so the caller's config is unaffected.
            batch_df.sparkSession.conf.set(SIZED_CACHES_SETTING, "true")
            if batch_id > store.last_batch(stream_id):
                handler(MicroBatch(batch_df, store, stream_id, batch_id, self.run))
            else:
                # Force evaluation: stateful operators only save state when their rows are computed.
                batch_df.write.save(format="noop", mode="append")

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.progress).trigger(
            **trigger_options
        )
        return writer.outputMode("update").foreachBatch(process_batch).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
