"""Queries that run a streaming job over an entire feed and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from marketspark.queries.bars import BAR_BOOKKEEPING, BARS_OF_USED_TICKS_SQL
from marketspark.queries.board import RECENT_PRICES_SQL
from marketspark.queries.loads import DAILY_CANDLES_SQL
from marketspark.queries.market_data import MarketData
from marketspark.queries.news import SCORED_ARTICLES_SQL, TAGGED_STOCKS_SQL
from marketspark.queries.ticks import (
    ACCEPTED_MESSAGES_SQL,
    FINITE_TICKS_SQL,
    LATEST_TICKS_SQL,
    PARSED_MESSAGES_SQL,
)
from marketspark.sources.feeds import MINUTE_BARS, RAW_NEWS, TICK_MESSAGES, TICKS
from marketspark.sources.online import BARS, LATEST_PRICES, PRICE_HISTORIES
from marketspark.streaming import (
    alerts,
    daily,
    feed,
    ingest,
    outbox,
    prices,
    timed_feed,
    watermark,
)

# Micro-batch boundaries for replaying the tick topic: two in each of its two trading sessions.
DELIVERY_CUTS = tuple(
    datetime(2025, 3, day, hour) for day in (11, 12) for hour in (4, 7)
)


def tick_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into raw ticks, latest prices, bars and quarantine, and return the bars."""
    store = MarketData(spark, data_dir).stream_through(
        TICK_MESSAGES, ingest.ingest_ticks
    )
    return store.read(BARS).drop("tick_count", *BAR_BOOKKEEPING)


TICK_STREAM_INGEST_SQL = f"""
WITH used AS ({ACCEPTED_MESSAGES_SQL})
SELECT * EXCLUDE (tick_count) FROM ({BARS_OF_USED_TICKS_SQL})
"""


def stream_bars_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from ticks at most ten minutes late, routing later ticks to a separate table."""
    store = MarketData(spark, data_dir).stream_through(
        TICK_MESSAGES, ingest.keep_on_time_bars
    )
    return store.read(ingest.ON_TIME_BARS).drop(
        "window_end", "event_date", *BAR_BOOKKEEPING
    )


STREAM_BARS_LATE_CUTOFF_SQL = f"""
WITH used AS ({ACCEPTED_MESSAGES_SQL} AND received_at <= event_time + INTERVAL 10 MINUTE)
SELECT * EXCLUDE (window_end, event_date) FROM ({BARS_OF_USED_TICKS_SQL})
"""


def stream_bars_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars and late-tick counts after five micro-batches with a ten-minute watermark."""
    data = MarketData(spark, data_dir)
    store = data.replay_topic(DELIVERY_CUTS, watermark.keep_watermarked_bars)
    return watermark.read_bars_with_late_counts(store)


# Builds watermarked bars from a tick relation named `delivered`, whose `batch` column is the
# micro-batch in which each tick first arrived.
WATERMARKED_BARS_SQL = f"""
WITH marks AS (
    SELECT batch, max(max(event_time) - INTERVAL 10 MINUTE) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM delivered
    GROUP BY batch
), judged AS MATERIALIZED (
    SELECT *, date_trunc('minute', event_time) AS minute,
        coalesce(minute + INTERVAL 1 MINUTE <= mark, false) AS is_late
    FROM delivered JOIN marks USING (batch)
), used AS (FROM judged WHERE NOT is_late)
SELECT symbol, window_start, open_price, high_price, low_price, close_price,
    coalesce(volume, 0) AS volume, coalesce(tick_count, 0) AS tick_count, late_count,
    window_start + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM judged) AS is_closed
FROM (
    SELECT symbol, minute AS window_start, count(*) FILTER (is_late) AS late_count
    FROM judged
    GROUP BY ALL
) LEFT JOIN ({BARS_OF_USED_TICKS_SQL}) USING (symbol, window_start)
"""

STREAM_BARS_WATERMARK_SQL = f"""
WITH delivered AS MATERIALIZED (
    SELECT *, {" + ".join(f"if(received_at >= '{cutoff}', 1, 0)" for cutoff in DELIVERY_CUTS)} AS batch
    FROM ({ACCEPTED_MESSAGES_SQL})
)
FROM ({WATERMARKED_BARS_SQL})
"""


def stream_timed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pushes sent every two seconds for each listed symbol, run-length encoded."""
    data = MarketData(spark, data_dir)
    store = data.replay_topic(
        DELIVERY_CUTS, timed_feed.keep_timed_feed, data.warehouse_copy()
    )
    return store.read(timed_feed.TIMED_FEED).drop("replaced_at")


STREAM_TIMED_FEED_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT *, time_bucket(INTERVAL 2 SECOND, received_at) + INTERVAL 2 SECOND AS push
    FROM ({PARSED_MESSAGES_SQL})
), offered AS (
    SELECT symbol, push, max(max(seq)) OVER (PARTITION BY symbol ORDER BY push) AS seq
    FROM timed SEMI JOIN dim_stock USING (symbol)
    WHERE reason IS NULL
    GROUP BY symbol, push
), sent AS (
    SELECT symbol, seq, min(push) AS push FROM offered GROUP BY ALL
), starts AS (
    SELECT symbol, (SELECT min(push) FROM timed) AS first_push, 'placeholder' AS status, NULL AS seq
    FROM dim_stock
    UNION ALL SELECT symbol, push, 'fresh', seq FROM sent
    UNION ALL SELECT symbol, push + INTERVAL 2 SECOND, 'stale', seq FROM sent
), runs AS (
    SELECT *, coalesce(
        lead(first_push) OVER (PARTITION BY symbol ORDER BY seq NULLS FIRST, first_push)
            - INTERVAL 2 SECOND,
        (SELECT max(push) FROM timed)) AS last_push
    FROM starts
)
SELECT runs.symbol, first_push, last_push,
    date_diff('second', first_push, last_push) // 2 + 1 AS push_count,
    status, seq, price, volume, event_time, coalesce(source, 'placeholder') AS source
FROM runs LEFT JOIN timed USING (seq)
WHERE first_push <= last_push
"""


def stream_push_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pushes finalized by timers, which excludes the topic's last ten seconds."""
    data = MarketData(spark, data_dir)
    start_time = (
        data[TICK_MESSAGES].agg(F.min("received_at")).first()[0] or DELIVERY_CUTS[0]
    )
    warehouse = data.warehouse_copy()
    store = data.replay_topic(
        DELIVERY_CUTS[2:3], outbox.catch_up_outbox, warehouse, start_time
    )
    return outbox.merge_adjacent_runs(store.read(outbox.OUTBOX))


STREAM_PUSH_OUTBOX_SQL = f"""
WITH clock AS (
    SELECT time_bucket(INTERVAL 2 SECOND, max(received_at) - INTERVAL {outbox.WATERMARK_DELAY_SECONDS} SECOND)
    FROM tick_messages
), sent AS (
    SELECT * REPLACE (least(last_push, (FROM clock)) AS last_push) FROM ({STREAM_TIMED_FEED_SQL})
)
SELECT * REPLACE (date_diff('second', first_push, last_push) // 2 + 1 AS push_count)
FROM sent
WHERE first_push <= last_push
"""


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live client feed, throttled to one update per symbol every two seconds."""
    store = MarketData(spark, data_dir).stream_through(
        TICK_MESSAGES, feed.keep_live_feed
    )
    return store.read(feed.LIVE_FEED).drop("seq", "push_date")


STREAM_LIVE_FEED_SQL = f"""
SELECT symbol, push_time, price, volume, event_time, source, count(*) OVER slot AS tick_count
FROM (
    SELECT *, time_bucket(INTERVAL 2 SECOND, received_at) + INTERVAL 2 SECOND AS push_time
    FROM ({ACCEPTED_MESSAGES_SQL})
)
WINDOW slot AS (PARTITION BY symbol, push_time)
QUALIFY seq = max(seq) OVER slot
"""


def stream_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's deliveries, redeliveries, rejects and bytes per shard and minute."""
    store = MarketData(spark, data_dir).stream_through(
        TICK_MESSAGES, feed.keep_message_rates
    )
    return store.read(feed.MESSAGE_RATES).drop("received_date")


STREAM_MESSAGE_RATE_SQL = f"""
SELECT shard, date_trunc('minute', received_at) AS minute_start,
    CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS messages,
    deliveries - messages AS redeliveries, count(reason) AS rejected,
    CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes
FROM ({PARSED_MESSAGES_SQL})
JOIN (SELECT seq, count(*) AS copies FROM tick_messages GROUP BY seq) USING (seq)
GROUP BY shard, minute_start
"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest-price table from the tick stream and return it."""
    store = MarketData(spark, data_dir).stream_through(TICKS, prices.keep_latest_prices)
    return store.read(LATEST_PRICES)


STREAM_LATEST_PRICE_SQL = LATEST_TICKS_SQL


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tick stream, deduplicating resent ticks and keeping the first `seq` of each."""
    store = MarketData(spark, data_dir).stream_through(TICKS, prices.archive_ticks)
    return store.read(prices.TICK_ARCHIVE)


STREAM_TICK_ARCHIVE_SQL = f"""
SELECT min(seq) AS first_seq, * EXCLUDE (seq) FROM ({FINITE_TICKS_SQL}) GROUP BY ALL
"""


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last 40 prices, updated incrementally from the tick stream."""
    store = MarketData(spark, data_dir).stream_through(
        TICKS, prices.keep_price_histories
    )
    return store.read(PRICE_HISTORIES).select(
        "symbol",
        col("recent.price").alias("history"),
        array_max("recent.seq").alias("last_seq"),
        "prices_seen",
    )


STREAM_PRICE_HISTORY_SQL = RECENT_PRICES_SQL


def stream_moving_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean price and VWAP over a five-minute window sliding every minute."""
    store = MarketData(spark, data_dir).stream_through(
        TICKS, prices.keep_moving_indicators
    )
    return store.read(prices.MOVING_INDICATORS).drop(
        "price_sum", "turnover", "utc_date"
    )


STREAM_MOVING_INDICATORS_SQL = """
SELECT symbol, window_end, count(*) AS tick_count, avg(price) AS average_price,
    CAST(coalesce(sum(shares), 0) AS BIGINT) AS volume, sum(price * shares) / sum(shares) AS vwap
FROM (
    SELECT symbol, price, CASE WHEN volume > 0 THEN volume END AS shares,
        date_trunc('minute', event_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM ticks
    WHERE isfinite(price) AND price > 0
)
GROUP BY symbol, window_end
"""


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candles for listed stocks, updated from bars that may arrive out of order."""
    data = MarketData(spark, data_dir)
    store = data.stream_through(
        MINUTE_BARS, daily.keep_daily_prices, data.warehouse_copy()
    )
    return store.read(daily.RUNNING_DAILY_PRICES).drop("first_bar", "last_bar")


STREAM_DAILY_PRICES_SQL = DAILY_CANDLES_SQL


def stream_price_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts for ticks over 7% above or below the stock's latest warehouse close."""
    data = MarketData(spark, data_dir)
    store = data.stream_through(TICKS, alerts.watch_price_limits, data.warehouse_copy())
    return store.read(alerts.PRICE_LIMIT_ALERTS)


STREAM_PRICE_LIMIT_ALERTS_SQL = """
WITH closes AS (
    SELECT symbol, arg_max(close_price, date_id) AS ref_price
    FROM fact_daily_prices JOIN dim_stock USING (stock_id)
    WHERE close_price > 0
    GROUP BY symbol
), sided AS (
    SELECT *, CASE WHEN price > CAST(ref_price AS DOUBLE) * 1.07 THEN 'ceiling'
        WHEN price < CAST(ref_price AS DOUBLE) * 0.93 THEN 'floor' END AS side
    FROM ticks JOIN closes USING (symbol)
    WHERE isfinite(price)
)
SELECT symbol, event_date, side, ref_price, count(*) AS breach_count, min(seq) AS first_seq,
    CASE side WHEN 'ceiling' THEN max(price) ELSE min(price) END AS extreme_price
FROM sided
WHERE side IS NOT NULL
GROUP BY symbol, event_date, side, ref_price
"""


def stream_news_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one sentiment-scored alert per listed stock and article, when it is first crawled."""
    data = MarketData(spark, data_dir)
    store = data.stream_through(
        RAW_NEWS, alerts.raise_news_alerts, data.warehouse_copy()
    )
    return store.read(alerts.NEWS_ALERTS)


STREAM_NEWS_ALERTS_SQL = f"""
SELECT symbol, url, seq, source, published_at, title, sentiment_score
FROM ({SCORED_ARTICLES_SQL}) JOIN ({TAGGED_STOCKS_SQL}) USING (seq)
WHERE url IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, url)
"""
