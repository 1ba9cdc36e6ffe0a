"""Tables maintained incrementally from a stream of parsed ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.prices import total, sum_partial_totals
from marketspark.functions.times import tumbling_window_start
from marketspark.operators.ticks import (
    latest_ticks,
    price_histories,
    filter_positive_price,
    nullify_non_finite_price,
)
from marketspark.sources.online import LATEST_PRICES, PRICE_HISTORIES
from marketspark.sources.table import Table, partition_by_hour
from marketspark.streaming.target import StreamTarget

MOVING_WINDOW_MINUTES = 5


def keep_latest_prices(ticks: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each symbol's latest tick. A replayed or delayed lower seq never overwrites it."""
    return target.keep(LATEST_PRICES, ticks.drop("event_date"), latest_ticks)


_TICK_DEDUP_KEY = ("symbol", "event_date", "event_time", "price", "volume", "source")


def _deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(*_TICK_DEDUP_KEY).agg(F.min("first_seq").alias("first_seq"))


TICK_ARCHIVE = Table(
    "tick_archive",
    """first_seq bigint, symbol string, event_date date, event_time timestamp_ntz, price double,
    volume bigint, source string""",
    key=_TICK_DEDUP_KEY,
    day="event_date",
    slot=partition_by_hour("event_time"),
    combine=_deduplicate_ticks,
)


def archive_ticks(ticks: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Archive ticks by the producer's local date, deduplicating resends however late they are."""
    normalized_ticks = nullify_non_finite_price(ticks).withColumnRenamed(
        "seq", "first_seq"
    )
    return target.keep(TICK_ARCHIVE, normalized_ticks, _deduplicate_ticks)


def keep_price_histories(ticks: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each symbol's last 40 prices by arrival, retaining no others between batches."""
    return target.keep(
        PRICE_HISTORIES, ticks.select("symbol", "seq", "price"), price_histories
    )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    sum_columns = ("tick_count", "price_sum", "turnover")
    return parts.groupBy("symbol", "window_end").agg(
        *(total(name).alias(name) for name in sum_columns),
        (F.sum("price_sum") / F.sum("tick_count")).alias("average_price"),
        sum_partial_totals("volume").alias("volume"),
        try_divide(F.sum("turnover"), sum_partial_totals("volume")).alias("vwap"),
        col("window_end").cast("date").alias("utc_date"),
    )


MOVING_INDICATORS = Table(
    "moving_indicators",
    """symbol string, window_end timestamp_ntz, tick_count bigint, average_price double,
    volume bigint, vwap double, price_sum double, turnover double, utc_date date""",
    key=("symbol", "window_end"),
    day="utc_date",
    slot=partition_by_hour("window_end"),
    combine=_merge_window_aggregates,
)


def keep_moving_indicators(
    ticks: DataFrame, target: StreamTarget, span_minutes: int = MOVING_WINDOW_MINUTES
) -> StreamingQuery:
    """Maintain the average price and VWAP over a `span_minutes` window that slides every minute."""
    positive_volume = when(col("volume") > 0, col("volume"))

    def aggregate_windows(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by minute so that the sliding window replicates minute totals, not ticks.
        by_minute = batch_df.groupBy(
            "symbol", tumbling_window_start("event_time", "1 minute").alias("minute")
        )
        minute_totals = by_minute.agg(
            count("*").alias("tick_count"),
            F.sum("price").alias("price_sum"),
            total(positive_volume).alias("volume"),
            F.sum(col("price") * positive_volume).alias("turnover"),
        )
        sliding_window = window("minute", f"{span_minutes} minutes", "1 minute")
        return _merge_window_aggregates(
            minute_totals.withColumn("window_end", sliding_window["end"])
        )

    valid_ticks = filter_positive_price(ticks).select(
        "symbol", "event_time", "price", "volume"
    )
    return target.keep(MOVING_INDICATORS, valid_ticks, aggregate_windows)
