"""An append-only outbox of timed pushes, for publishers that cannot retract a push.

The timed feed rewrites past pushes when a message arrives late. The outbox instead uses timers in
Spark's state store, which fire once the broker-time watermark passes the next push, whether or not
a symbol has ticks. Rows are final once written, and no batch reads the table.

Symbols are hashed into groups. Each group shares one timer and one state store entry and is
processed as a unit, so the number of state store calls does not grow with the number of symbols.
"""

import sys
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from marketspark.functions.symbols import optional_symbol_filter
from marketspark.functions.times import micros_between, utc_timestamp_lit, utc_time
from marketspark.operators.board import PLACEHOLDER_SOURCE
from marketspark.operators.messages import parse_messages
from marketspark.operators.pushes import FRESH, PLACEHOLDER, PUSH_FIELDS, STALE
from marketspark.session import with_settings
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import stream_files
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table, partition_by_hour
from marketspark.sources.warehouse import DIM_STOCK
from marketspark.streaming.target import StreamTarget, await_termination
from marketspark.streaming.timed_feed import PUSH_SECONDS

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WATERMARK_DELAY_SECONDS = 10
SYMBOL_GROUPS = 256

_TICK_SCHEMA = (
    "seq bigint, price double, volume bigint, event_time timestamp_ntz, source string"
)

OUTBOX = Table(
    "push_outbox",
    f"""symbol string, first_push timestamp_ntz, last_push timestamp_ntz, push_count bigint,
    status string, {_TICK_SCHEMA}""",
    key=("symbol", "first_push"),
    slot=partition_by_hour("last_push"),
    cluster=("symbol", "first_push"),
)

_CANDIDATE_SCHEMA = pa.schema(
    {"symbol": "string", "push": "int64", "seq": "int64", "tick": "string"}
)
_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Timers require the RocksDB state store provider.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def keep_outbox(
    messages: DataFrame,
    target: StreamTarget,
    warehouse: TableStore,
    after: datetime,
    symbols: Collection[str] | None = None,
    push_seconds: float = PUSH_SECONDS,
    wait_seconds: float = WATERMARK_DELAY_SECONDS,
    state_partitions: int | None = None,
    symbol_groups: int = SYMBOL_GROUPS,
) -> StreamingQuery:
    """Append run-length encoded pushes later than `after`, for all listed symbols or a subset.

    A push is written once any message is received `wait_seconds` after the push time. It contains
    the symbol's highest-seq tick received before that time, marked fresh when first sent and stale
    afterwards, or a placeholder if there is no tick yet. A tick that arrives after its push was
    written is sent with the next push. Listed stocks are loaded each time the query starts; pushes
    for a stock that is listed later begin with its first tick.

    `after`, `push_seconds`, `symbol_groups` and `state_partitions` (default: one per core) cannot
    change after the first start. Each task holds one group's unsent ticks in memory at a time.
    """
    interval_ms = round(push_seconds * 1000)
    wait_ms = round(wait_seconds * 1000)
    if interval_ms < 1 or wait_ms < 0:
        raise ValueError(
            "pushes are at least a millisecond apart, and no wait is negative"
        )
    warehouse.refresh()
    listed_symbols = (
        warehouse.read(DIM_STOCK)
        .where(optional_symbol_filter(symbols))
        .select("symbol")
        .distinct()
    )
    candidates = _build_push_candidates(messages, interval_ms, wait_ms).join(
        listed_symbols, "symbol", "left_semi"
    )
    processor = _PushProcessor(interval_ms, (utc_time(after) - _EPOCH) // _MILLISECOND)
    group_key = pmod(xxhash64("symbol"), lit(symbol_groups)).alias("group")
    candidates, listed_symbols = (
        df.select(group_key, "*").groupBy("group")
        for df in (candidates, listed_symbols)
    )
    push_ranges = candidates.transformWithStateInPandas(
        processor,
        "symbol string, first bigint, last bigint, is_new boolean, tick string",
        outputMode="update",
        timeMode="eventTime",
        initialState=listed_symbols,
    )
    spark = messages.sparkSession
    num_partitions = str(state_partitions or spark.sparkContext.defaultParallelism)
    with with_settings(
        spark, _STATE_STORE_CONF | {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return target.keep(
            OUTBOX, push_ranges, lambda batch_df: _to_outbox_rows(batch_df, interval_ms)
        )


def catch_up_outbox(
    messages: DataFrame, target: StreamTarget, *args, **options
) -> StreamingQuery:
    """Run `keep_outbox` as a periodic job whose source may deliver its backlog out of order.

    All available messages are first staged in the job's checkpoint directory, where they are
    retained, and then processed as a single batch. This ensures that no push is finalized while a
    tick it should contain is still unread.
    """
    if target.every:
        raise ValueError(
            "catching up ends with the backlog, so it takes no time between batches"
        )
    staging_dir = f"{target.progress}/backlog"
    writer = messages.select("seq", "received_at", "payload").writeStream
    writer = writer.option("checkpointLocation", f"{staging_dir}-progress").trigger(
        availableNow=True
    )
    await_termination(writer.start(staging_dir, "parquet"))
    backlog = stream_files(
        messages.sparkSession, TICK_MESSAGES, staging_dir, files_per_batch=2**31 - 1
    )
    return keep_outbox(backlog, target, *args, **options)


def merge_adjacent_runs(outbox: DataFrame) -> DataFrame:
    """Merge outbox runs that were split at batch boundaries."""
    runs = outbox.groupBy("symbol", "status", *PUSH_FIELDS).agg(
        F.min("first_push").alias("first_push"),
        F.max("last_push").alias("last_push"),
        F.sum("push_count").alias("push_count"),
    )
    return runs.select(*OUTBOX.schema.names)


class _PushProcessor(StatefulProcessor):
    """Buffers the push candidates of a symbol group, ordered by symbol and push number.

    A symbol's first candidate is its most recently sent tick, stored with its last push number. The
    rest are pending. Times are in milliseconds, and push number n occurs at n * interval.
    """

    def __init__(self, interval: int, after: int) -> None:
        self._interval, self._after = interval, after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            "feed", "offers binary"
        )

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        candidates = self._with_symbols(
            self._load(timerValues), initialState["symbol"], timerValues
        )
        self._save(candidates)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        candidates = self._load(timerValues)
        buffer = []
        buffered_count = 0
        for chunk in rows:
            buffer.append(chunk[_CANDIDATE_SCHEMA.names])
            # Merging sorts all candidates, so defer it until the buffer has at least as many rows.
            if (buffered_count := buffered_count + len(chunk)) >= len(candidates):
                candidates = self._merged(candidates, buffer, timerValues)
                buffer = []
                buffered_count = 0
        self._save(
            self._merged(candidates, buffer, timerValues) if buffer else candidates
        )
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        candidates = self._load(timerValues)
        next_push = self._next_push(timerValues)
        due = candidates[candidates["push"] < next_push]
        is_new, is_replaced = (
            due["symbol"].duplicated(keep) for keep in ("first", "last")
        )
        retained = candidates.drop(due.index[is_replaced])
        self._save(retained.assign(push=retained["push"].clip(lower=next_push - 1)))
        self._handle.registerTimer(next_push * self._interval)
        push_ranges = pd.DataFrame(
            {
                "symbol": due["symbol"],
                "first": due["push"] + ~is_new,
                "last": due["push"]
                .shift(-1, fill_value=next_push)
                .where(is_replaced, next_push)
                - 1,
                "is_new": is_new,
                "tick": due["tick"],
            }
        )
        yield push_ranges[push_ranges["first"] <= push_ranges["last"]]

    def _next_push(self, timer_values: TimerValues) -> int:
        return (
            max(self._after, timer_values.getCurrentWatermarkInMs()) // self._interval
            + 1
        )

    def _with_symbols(
        self, candidates: pd.DataFrame, symbols: pd.Series, timer_values: TimerValues
    ) -> pd.DataFrame:
        """Return `candidates` with a placeholder tick added for each new symbol in `symbols`."""
        placeholders = (
            symbols[~symbols.isin(candidates["symbol"])].drop_duplicates().to_frame()
        )
        placeholders = placeholders.assign(
            push=self._next_push(timer_values) - 1, seq=-(2**63), tick=""
        )
        return (
            pd.concat([candidates, placeholders], ignore_index=True)
            if len(placeholders)
            else candidates
        )

    def _merged(
        self,
        candidates: pd.DataFrame,
        chunks: list[pd.DataFrame],
        timer_values: TimerValues,
    ) -> pd.DataFrame:
        """Merge `chunks` into `candidates`, deferring late ticks to their symbol's next push."""
        incoming = pd.concat(chunks, ignore_index=True)
        candidates = self._with_symbols(candidates, incoming["symbol"], timer_values)
        last_push = candidates.drop_duplicates("symbol").set_index("symbol")["push"]
        incoming["push"] = incoming["push"].clip(
            lower=incoming["symbol"].map(last_push) + 1
        )
        return _filter_increasing_seq(pd.concat([candidates, incoming]))

    def _load(self, timer_values: TimerValues) -> pd.DataFrame:
        """Load the group's candidates. For a new group, register a timer and return no rows."""
        if state := self._state.get():
            return pa.ipc.open_stream(state[0]).read_pandas(use_threads=False)
        self._handle.registerTimer(self._next_push(timer_values) * self._interval)
        return _CANDIDATE_SCHEMA.empty_table().to_pandas(use_threads=False)

    def _save(self, candidates: pd.DataFrame) -> None:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, _CANDIDATE_SCHEMA, options=options) as writer:
            writer.write(pa.table(dict(candidates.items()), _CANDIDATE_SCHEMA))
        self._state.update((sink.getvalue().to_pybytes(),))


def _filter_increasing_seq(candidates: pd.DataFrame) -> pd.DataFrame:
    """Sort candidates by symbol and push, keeping those that raise their symbol's highest seq."""
    sort_columns = ["symbol", "push", "seq"]
    candidates = candidates.sort_values(
        sort_columns, ascending=[True, True, False], ignore_index=True
    )
    running_max = candidates.assign(
        seq=candidates.groupby("symbol", sort=False)["seq"].cummax()
    )
    return candidates[~running_max.duplicated(["symbol", "seq"])]


def _build_push_candidates(
    messages: DataFrame, interval: int, wait_ms: int
) -> DataFrame:
    """Return each `symbol`'s ticks as JSON, with their `seq` and earliest eligible `push` number.

    Every message advances the watermark. The watermark column is then dropped, so it still drives
    the timers but Spark does not discard late ticks. Each Arrow batch is deduplicated to one tick
    per symbol and push, which reduces skew from hot symbols before the shuffle.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.dropna().sort_values("seq").drop_duplicates(
                ["symbol", "push"], keep="last"
            )

    parsed = parse_messages(messages.select("seq", "received_at", "payload"))
    candidates = (
        parsed.withColumn("epoch", utc_timestamp_lit(_EPOCH))
        .withColumn("clock", timestamp_micros(micros_between("epoch", "received_at")))
        .withWatermark("clock", f"{wait_ms} milliseconds")
        .select(
            when(isnull("reason"), col("symbol")).alias("symbol"),
            expr(f"unix_millis(clock) div {interval} + 1").alias("push"),
            "seq",
            to_json(struct(*PUSH_FIELDS), _MICROSECOND_TIMESTAMP_OPTIONS).alias("tick"),
        )
    )
    return candidates.mapInPandas(
        deduplicate_batches, "symbol string, push bigint, seq bigint, tick string"
    )


def _to_outbox_rows(push_ranges: DataFrame, interval: int) -> DataFrame:
    """Convert each tick's range of push numbers, from `first` to `last`, into outbox rows."""
    first = col("first")
    last = col("last")
    has_tick = col("tick") != ""

    def build_run(start: Column, end: Column, status: Column) -> Column:
        push_times = (
            utc_timestamp_lit(_EPOCH) + lit(interval * _MILLISECOND) * push
            for push in (start, end)
        )
        fields = zip((*push_times, end - start + 1, status), OUTBOX.schema.names[1:])
        return struct(*(value.alias(name) for value, name in fields))

    repeat_start = first + (col("is_new") & has_tick).cast("int")
    fresh_run = build_run(first, repeat_start - 1, lit(FRESH))
    repeat_run = build_run(
        repeat_start, last, when(has_tick, STALE).otherwise(PLACEHOLDER)
    )
    source = when(has_tick, col("source")).otherwise(PLACEHOLDER_SOURCE)
    return (
        push_ranges.withColumn(
            "fields", from_json("tick", _TICK_SCHEMA, _MICROSECOND_TIMESTAMP_OPTIONS)
        )
        .select("symbol", inline(array(fresh_run, repeat_run)), "fields.*", "tick")
        .where(col("push_count") > 0)
        .withColumn("source", source)
    )
