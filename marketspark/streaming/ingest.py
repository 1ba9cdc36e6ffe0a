"""Tick topic consumers that build bars."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.times import minute_interval
from marketspark.operators.bars import build_minute_bars, get_latest_bar_dates
from marketspark.operators.messages import get_accepted_ticks, get_rejected_messages
from marketspark.operators.ticks import latest_ticks, price_histories, deduplicate_ticks
from marketspark.sources.feeds import TICKS
from marketspark.sources.online import (
    BARS,
    LATEST_PRICES,
    LATEST_BAR_DATES,
    PRICE_HISTORIES,
    RAW_TICKS,
    REJECTED_MESSAGES,
)
from marketspark.sources.table import Table, partition_by_hour
from marketspark.streaming.deliveries import consume_messages
from marketspark.streaming.target import StreamTarget

CUTOFF_MINUTES = 10

ON_TIME_BARS = replace(BARS, name="on_time_bars")

LATE_TICKS = Table(
    "late_ticks",
    f"{TICKS.columns}, received_at timestamp_ntz",
    key=("seq",),
    slot=partition_by_hour("received_at"),
)


def ingest_ticks(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain raw ticks, latest prices, price histories and bars, and quarantine invalid messages.

    Each batch is read and parsed once for all these tables, which are committed together. Every
    tick is included in its bar, no matter how late it arrives.
    """

    def build_updates(new_messages: DataFrame) -> dict[Table, DataFrame]:
        ticks = get_accepted_ticks(new_messages)
        return {
            RAW_TICKS: deduplicate_ticks(ticks),
            LATEST_PRICES: latest_ticks(ticks),
            PRICE_HISTORIES: price_histories(ticks),
            BARS: build_minute_bars(ticks),
            LATEST_BAR_DATES: get_latest_bar_dates(build_minute_bars(ticks)),
            REJECTED_MESSAGES: get_rejected_messages(new_messages),
        }

    return consume_messages(messages, target, "ingest", build_updates)


def keep_on_time_bars(
    messages: DataFrame, target: StreamTarget, cutoff_minutes: int = CUTOFF_MINUTES
) -> StreamingQuery:
    """Maintain bars from ticks received within `cutoff_minutes`, routing the rest to `LATE_TICKS`.

    Lateness is measured against each message's broker timestamp. Unlike the watermark in
    `keep_watermarked_bars`, it does not depend on batch boundaries or on other producers.
    """
    is_late = col("received_at") > col("event_time") + minute_interval(cutoff_minutes)

    def build_updates(new_messages: DataFrame) -> dict[Table, DataFrame]:
        ticks = get_accepted_ticks(new_messages)
        return {
            ON_TIME_BARS: build_minute_bars(ticks.filter(~is_late)),
            LATE_TICKS: ticks.filter(is_late),
        }

    return consume_messages(messages, target, ON_TIME_BARS.name, build_updates)
