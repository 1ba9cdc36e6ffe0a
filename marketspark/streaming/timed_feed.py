"""The timed feed: every listed symbol's latest price at every push, even without new ticks.

The feed runs on broker time, which any message advances for all symbols. The only state is the
feed table itself. Each batch reads and extends every symbol's current runs, so it processes only
its own ticks plus two rows per symbol. A late message, such as one from a lagging shard, reopens
only the runs that it could affect.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.symbols import optional_symbol_filter
from marketspark.functions.times import utc_timestamp_lit, instant_to_utc
from marketspark.operators.messages import get_accepted_ticks, parse_messages
from marketspark.operators.pushes import (
    PUSH_FIELDS,
    STALE,
    next_push_time,
    compute_push_runs,
)
from marketspark.operators.skew import lookup_join
from marketspark.sources.store import FILE_PATH_COLUMN, TableStore
from marketspark.sources.table import Table, partition_by_hour
from marketspark.sources.upserts import build_copy_on_write_append
from marketspark.sources.warehouse import DIM_STOCK
from marketspark.streaming.target import MicroBatch, StreamTarget

PUSH_SECONDS = 2

# Past runs are partitioned by the hour in which their tick was replaced. Current runs go in this
# sentinel partition, which sorts after all others.
_CURRENT_SLOT = 99_999_999

TIMED_FEED = Table(
    "timed_feed",
    """symbol string, first_push timestamp_ntz, last_push timestamp_ntz, push_count bigint,
    status string, seq bigint, price double, volume bigint, event_time timestamp_ntz,
    source string, replaced_at timestamp_ntz""",
    key=("symbol", "first_push"),
    slot=lambda: coalesce(partition_by_hour("replaced_at")(), lit(_CURRENT_SLOT)),
    cluster=("symbol", "first_push"),
)


def keep_timed_feed(
    messages: DataFrame,
    target: StreamTarget,
    warehouse: TableStore,
    symbols: Collection[str] | None = None,
    push_seconds: float = PUSH_SECONDS,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Maintain push runs for all listed symbols or a subset, up to the push after the last message.

    Runs are built by `compute_push_runs`. Every push belongs to exactly one run per symbol,
    regardless of delivery order or restarts. Listed stocks are reloaded for each batch, and a new
    stock's feed begins with that batch.

    Args:
        push_seconds: the interval between pushes, which must not change for a given table.
        wall_clock: whether wall-clock time also advances the feed, so that a long-running job
            continues to push while the whole topic is idle.
    """
    interval = timedelta(seconds=push_seconds)
    symbol_filter = optional_symbol_filter(symbols)
    messages = messages.select("seq", "received_at", "payload")
    if wall_clock:
        rate_stream = messages.sparkSession.readStream.load(
            format="rate", numPartitions=1
        )
        heartbeats = rate_stream.select(
            instant_to_utc("timestamp").alias("received_at")
        )
        messages = messages.unionByName(heartbeats, allowMissingColumns=True)

    def extend_runs(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn(
            "first_push", next_push_time("received_at", interval)
        )
        min_push, max_push = batch_df.agg(
            F.min("first_push"), F.max("first_push")
        ).first()
        if min_push is None:
            return
        warehouse.refresh()
        listed_symbols = (
            warehouse.read(DIM_STOCK).filter(symbol_filter).select("symbol")
        )
        is_unaffected = coalesce(
            col("replaced_at") <= utc_timestamp_lit(min_push), lit(False)
        )
        affected_runs = _read_runs_since_hour(batch.store, min_push).filter(
            ~is_unaffected
        )
        affected_files, last_push = affected_runs.agg(
            collect_set(FILE_PATH_COLUMN), F.max("last_push")
        ).first()

        candidate_columns = ["symbol", "first_push", *PUSH_FIELDS]
        ticks = get_accepted_ticks(parse_messages(batch_df)).select(*candidate_columns)
        candidates = (
            lookup_join(ticks, listed_symbols, "symbol", "seq", "left_semi")
            .unionByName(
                affected_runs.filter(col("status") != STALE).select(*candidate_columns)
            )
            .unionByName(
                listed_symbols.withColumn("first_push", utc_timestamp_lit(min_push)),
                allowMissingColumns=True,
            )
        )
        runs = compute_push_runs(
            candidates,
            utc_timestamp_lit(max(max_push, last_push or max_push)),
            interval,
        )
        batch.publish(
            build_copy_on_write_append(
                batch.store,
                TIMED_FEED,
                runs,
                affected_files,
                lambda df: df.filter(is_unaffected),
            )
        )

    return target.start(messages, extend_runs)


def read_pushes_since(
    store: TableStore, since: datetime, symbol: str | None = None
) -> DataFrame:
    """Read the runs that end after `since`, the time of the last push a client received."""
    runs = _read_runs_since_hour(store, since).filter(
        optional_symbol_filter(symbol and [symbol])
    )
    return runs.filter(col("last_push") > utc_timestamp_lit(since)).drop(
        FILE_PATH_COLUMN, "replaced_at"
    )


def _read_runs_since_hour(store: TableStore, since: datetime) -> DataFrame:
    """Read the runs whose tick is still current or was replaced in or after the hour of `since`."""
    epoch_hour = (since - datetime(1970, 1, 1)) // timedelta(hours=1)
    partitions = [
        partition
        for partition in store.pieces(TIMED_FEED)
        if int(partition) >= epoch_hour
    ]
    return store.read_pieces(TIMED_FEED, store.pieces_of(TIMED_FEED, partitions))
