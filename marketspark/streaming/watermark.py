"""One-minute bars that are finalized as the event-time watermark advances.

Open bars are held in Spark's state store and evicted once the watermark passes them. Spark would
silently drop ticks for a closed minute, so the raw ticks are also unioned with the aggregated
output. A new tick in an open minute always updates a bar for that minute, so any other new tick is
late and is written to a side table.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.prices import PRICE_COLUMNS, null_to_zero
from marketspark.functions.times import (
    micros_since_year_one,
    minute_interval,
    tumbling_window_start,
)
from marketspark.operators.bars import BAR_KEY, build_minute_bars
from marketspark.operators.keyed import last_per_key
from marketspark.operators.messages import (
    TICK_FIELDS,
    get_accepted_ticks,
    parse_messages,
)
from marketspark.session import tallied, with_settings
from marketspark.sources.online import BARS
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table
from marketspark.streaming.deliveries import get_ledger_table, read_processed_seqs
from marketspark.streaming.ingest import LATE_TICKS
from marketspark.streaming.target import MicroBatch, StreamTarget

DELAY_MINUTES = 10

# Spark emits the full bar on every update, so the version with the highest tick count is latest.
WATERMARKED_BARS = replace(
    BARS,
    name="watermarked_bars",
    combine=partial(last_per_key, key=BAR_KEY, order="tick_count"),
)
TICKS_BEHIND_WATERMARK = replace(LATE_TICKS, name="ticks_behind_watermark")
WATERMARK = Table(
    "bar_watermark",
    "watermark timestamp_ntz",
    combine=lambda df: df.agg(F.max("watermark").alias("watermark")),
)

# By default, Spark filters late rows using the previous batch's watermark, unless an empty batch or
# a restart intervened. This setting makes a minute close in the same batch however the job is run.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def keep_watermarked_bars(
    messages: DataFrame,
    target: StreamTarget,
    delay_minutes: int = DELAY_MINUTES,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain bars that close `delay_minutes` behind the maximum event time across all symbols.

    A tick whose minute was closed by an earlier batch goes to a side table, so each accepted tick
    ends up either in one bar or in that table, regardless of delivery order. A single producer
    whose clock runs far ahead closes the bars of all symbols; `keep_on_time_bars` uses broker time
    instead.

    `state_partitions` (default: one per core) cannot change after the first start.
    """
    parsed = parse_messages(messages.select("seq", "received_at", "payload"))
    ticks = get_accepted_ticks(parsed).select("seq", "received_at", *TICK_FIELDS)
    # Spark's watermark starts at the Unix epoch, so shift event times to ensure none precede it.
    shifted_micros = (
        micros_since_year_one("event_time").cast("bigint") + _MICROS_PER_DAY
    )
    on_time_ticks = (
        ticks.withColumn("clock", timestamp_micros(shifted_micros))
        .withWatermark("clock", f"{delay_minutes} minutes")
        .select(*ticks.columns, window("clock", "1 minute").alias("minute"))
        .dropDuplicates(["minute", "seq"])
    )
    updated_bars = build_minute_bars(on_time_ticks, also_by=["minute"]).drop("minute")
    bars_and_ticks = updated_bars.select(struct("*").alias("bar")).unionByName(
        ticks.select(struct("*").alias("tick")), allowMissingColumns=True
    )
    spark = messages.sparkSession
    num_partitions = str(state_partitions or spark.sparkContext.defaultParallelism)
    with with_settings(
        spark, _SINGLE_WATERMARK_CONF | {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return target.start(bars_and_ticks, partial(_publish_batch, delay_minutes))


def _publish_batch(delay_minutes: int, batch: MicroBatch) -> None:
    store = batch.store
    ledger = get_ledger_table(WATERMARKED_BARS.name)
    if store.holds(WATERMARK) and store.last_batch(batch.stream_id) < 0:
        raise ValueError(
            "these bars can only be continued from their own progress folder"
        )
    with tallied(batch.rows, ticks=count("tick")) as (batch_df, counts):
        if not counts["ticks"]:
            return
        bars, ticks = (
            batch_df.filter(isnotnull(column)).select(f"{column}.*")
            for column in ("bar", "tick")
        )
        new_ticks = ticks.distinct().join(
            read_processed_seqs(store, ledger, ticks), "seq", "left_anti"
        )
        late_ticks = new_ticks.withColumn(
            "window_start", tumbling_window_start("event_time", "1 minute")
        ).join(bars.select("window_start").distinct(), "window_start", "left_anti")
        watermark = ticks.agg(
            (F.max("event_time") - minute_interval(delay_minutes)).alias("watermark")
        )
        batch.upsert(
            {
                WATERMARKED_BARS: bars,
                TICKS_BEHIND_WATERMARK: late_ticks,
                WATERMARK: watermark,
                ledger: new_ticks,
            }
        )


def read_bars_with_late_counts(store: TableStore) -> DataFrame:
    """Return the bar, late tick count and closed flag for each symbol and minute with ticks."""
    window_start = tumbling_window_start("event_time", "1 minute").alias("window_start")
    late_counts = (
        store.read(TICKS_BEHIND_WATERMARK).groupBy("symbol", window_start).count()
    )
    is_closed = (
        col("window_start") + minute_interval(1) <= store.read(WATERMARK).scalar()
    )
    return (
        store.read(WATERMARKED_BARS)
        .join(late_counts, list(BAR_KEY), "full")
        .select(
            *BAR_KEY,
            *PRICE_COLUMNS,
            when(isnull("tick_count"), 0).otherwise(col("volume")).alias("volume"),
            null_to_zero("tick_count").alias("tick_count"),
            null_to_zero("count").alias("late_count"),
            is_closed.alias("is_closed"),
        )
    )
