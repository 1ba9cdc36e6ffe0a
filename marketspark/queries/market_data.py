"""Access to the input tables used by the built-in queries."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.times import utc_timestamp_lit
from marketspark.monitoring import run_monitored
from marketspark.operators import listings
from marketspark.session import new_run_dir
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import read_files, stream_files
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_SECTOR,
    DIM_STOCK,
    IMPORTED_TABLES,
)
from marketspark.streaming.target import StreamTarget, await_termination


@dataclass(frozen=True)
class MarketData:
    """Read-only access to a directory of feeds and warehouse tables stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: Table) -> DataFrame:
        return read_files(self.spark, table, table.location_in(self.folder))

    def named_stocks(self) -> DataFrame:
        """Return all stocks joined with their company name and exchange."""
        return listings.join_company_details(self[DIM_STOCK], self[DIM_COMPANY])

    def profiles(self) -> DataFrame:
        """Return all stocks joined with their company details and sector."""
        return listings.profiles(self[DIM_STOCK], self[DIM_COMPANY], self[DIM_SECTOR])

    def empty_store(self) -> TableStore:
        """Create an empty table store in the shared directory."""
        return TableStore(self.spark, new_run_dir(self.spark, "store"))

    def warehouse_copy(self, tables: Iterable[Table] = IMPORTED_TABLES) -> TableStore:
        """Create a table store initialized with a copy of the given warehouse tables."""
        store = self.empty_store()
        store.import_tables(self.folder, tables)
        return store

    def stream_through(
        self, feed: Table, job: Callable[..., StreamingQuery], *args
    ) -> TableStore:
        """Run a streaming `job` over an entire feed and return a new store with its output."""
        run_dir = new_run_dir(self.spark, "stream")
        target = StreamTarget(
            output=f"{run_dir}/tables", progress=f"{run_dir}/progress"
        )
        stream = stream_files(self.spark, feed, feed.location_in(self.folder))
        await_termination(job(stream, target, *args))
        return TableStore(self.spark, target.output)

    def replay_topic(
        self, cutoffs: Sequence[datetime], job: Callable[..., StreamingQuery], *args
    ) -> TableStore:
        """Replay the tick topic in chunks, run `job` after each one, and return the output store.

        Each of the `cutoffs` is the `received_at` at which the next chunk starts. The job resumes
        from its checkpoint for each chunk, and its micro-batches are logged under its name.
        """
        store = self.empty_store()
        checkpoint_dir = new_run_dir(self.spark, "progress")
        for stream in self.deliveries(cutoffs):
            start_query = partial(
                job, stream, StreamTarget(store.root, checkpoint_dir), *args
            )
            run_monitored(store, job.__name__, start_query)
        store.refresh()
        return store

    def deliveries(self, cutoffs: Sequence[datetime]) -> Iterator[DataFrame]:
        """Append tick messages to one directory in chunks, yielding a stream over it after each.

        Each chunk is read as a single micro-batch, regardless of its size.
        """
        topic_dir = new_run_dir(self.spark, "topic")
        received_at = col("received_at")
        for start, end in pairwise([None, *cutoffs, None]):
            messages = self[TICK_MESSAGES]
            messages = (
                messages.filter(received_at >= utc_timestamp_lit(start))
                if start
                else messages
            )
            messages = (
                messages.filter(received_at < utc_timestamp_lit(end))
                if end
                else messages
            )
            messages.write.parquet(topic_dir, mode="append")
            yield stream_files(
                self.spark, TICK_MESSAGES, topic_dir, files_per_batch=2**31 - 1
            )
