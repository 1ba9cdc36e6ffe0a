"""Tick topic consumers that use broker time: the live feed and topic metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators.messages import get_accepted_ticks
from marketspark.operators.ticks import last_arrival_aggregates
from marketspark.sources.table import Table, partition_by_hour
from marketspark.streaming.deliveries import consume_messages
from marketspark.streaming.target import StreamTarget

PUSH_INTERVAL = "2 seconds"


def _merge_updates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "push_time").agg(
        *last_arrival_aggregates("seq", "price", "volume", "event_time", "source"),
        F.sum("tick_count").alias("tick_count"),
        col("push_time").cast("date").alias("push_date"),
    )


LIVE_FEED = Table(
    "live_feed",
    """symbol string, push_time timestamp_ntz, price double, volume bigint,
    event_time timestamp_ntz, source string, tick_count bigint, seq bigint, push_date date""",
    key=("symbol", "push_time"),
    day="push_date",
    slot=partition_by_hour("push_time"),
    combine=_merge_updates,
)


def keep_live_feed(
    messages: DataFrame, target: StreamTarget, interval: str = PUSH_INTERVAL
) -> StreamingQuery:
    """Downsample ticks to one update per symbol and `interval`, keeping the last to arrive."""

    def build_updates(new_messages: DataFrame) -> dict[Table, DataFrame]:
        updates = get_accepted_ticks(new_messages).withColumns(
            {"push_time": window("received_at", interval)["end"], "tick_count": lit(1)}
        )
        return {LIVE_FEED: _merge_updates(updates)}

    return consume_messages(messages, target, LIVE_FEED.name, build_updates)


def _merge_rates(parts: DataFrame) -> DataFrame:
    counter_columns = ("deliveries", "messages", "rejected", "payload_bytes")
    return parts.groupBy("shard", "minute_start").agg(
        *(F.sum(name).alias(name) for name in counter_columns),
        (F.sum("deliveries") - F.sum("messages")).alias("redeliveries"),
        col("minute_start").cast("date").alias("received_date"),
    )


MESSAGE_RATES = Table(
    "message_rates",
    """shard int, minute_start timestamp_ntz, deliveries bigint, messages bigint,
    redeliveries bigint, rejected bigint, payload_bytes bigint, received_date date""",
    key=("shard", "minute_start"),
    day="received_date",
    slot=partition_by_hour("minute_start"),
    combine=_merge_rates,
)


def keep_message_rates(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Count the topic's deliveries, distinct messages, rejects and bytes per shard and minute."""
    is_new = col("is_new")

    def build_updates(delivered_messages: DataFrame) -> dict[Table, DataFrame]:
        counts = delivered_messages.select(
            "shard",
            window("received_at", "1 minute")["start"].alias("minute_start"),
            "deliveries",
            is_new.cast("int").alias("messages"),
            (is_new & isnotnull("reason")).cast("int").alias("rejected"),
            when(is_new, col("payload_bytes")).otherwise(0).alias("payload_bytes"),
        )
        return {MESSAGE_RATES: _merge_rates(counts)}

    return consume_messages(
        messages, target, MESSAGE_RATES.name, build_updates, with_redelivered=True
    )
