"""Queries on tick messages and parsed ticks."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import board, sketches, ticks
from marketspark.operators.messages import parse_distinct_ticks
from marketspark.plans import backfill
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import TICK_MESSAGES, TICKS
from marketspark.sources.online import RAW_TICKS, REJECTED_MESSAGES

PARSED_MESSAGES_SQL = r"""
WITH objects AS (
    SELECT DISTINCT seq, shard, received_at, payload,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM tick_messages
), texts AS (
    SELECT *, object ->> '$.symbol' AS symbol_text, object ->> '$.price' AS price_text,
        object ->> '$.volume' AS volume_text,
        regexp_extract(
            object ->> '$.event_time',
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d)(?:(\.\d{1,6})\d*)?'
                || '(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS written
    FROM objects
), typed AS (
    SELECT *, TRY_CAST(written.clock || written.fraction AS TIMESTAMP) AS sender_time,
        coalesce(TRY_CAST(written.sign || written.hours AS INT) * 60
            + TRY_CAST(written.sign || written.minutes AS INT), 0) AS utc_offset,
        TRY_CAST(price_text AS DOUBLE) AS price,
        TRY_CAST(trunc(TRY_CAST(coalesce(volume_text, '0') AS DECIMAL(38, 15))) AS BIGINT) AS volume
    FROM texts
)
SELECT seq, shard, received_at, payload, upper(symbol_text) AS symbol,
    sender_time - to_minutes(utc_offset) AS event_time, CAST(sender_time AS DATE) AS event_date,
    price, volume, coalesce(object ->> '$.source', 'unknown') AS source,
    CASE WHEN object IS NULL THEN 'bad_json'
        WHEN coalesce(trim(symbol_text, ' '), '') = '' THEN 'bad_symbol'
        WHEN sender_time IS NULL THEN 'bad_time'
        WHEN NOT coalesce(isfinite(price), false) THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume' END AS reason
FROM typed
"""

ACCEPTED_MESSAGES_SQL = f"SELECT * FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL"

FINITE_TICKS_SQL = (
    "SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM ticks"
)

LATEST_TICKS_SQL = f"""
SELECT symbol, seq, price, volume, event_time, source
FROM ({FINITE_TICKS_SQL})
QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
"""


def tick_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid tick messages into typed, deduplicated ticks with UTC timestamps."""
    return parse_distinct_ticks(MarketData(spark, data_dir)[TICK_MESSAGES])


TICK_NORMALIZE_SQL = f"""
SELECT seq, symbol, event_time, event_date, price, volume, source FROM ({ACCEPTED_MESSAGES_SQL})
"""


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each with the first validation rule it fails."""
    data = MarketData(spark, data_dir)
    store = data.empty_store()
    backfill.quarantine_messages(store, data[TICK_MESSAGES])
    return store.read(REJECTED_MESSAGES).select("seq", "reason", "payload")


TICK_REJECTS_SQL = f"""
SELECT seq, reason, payload FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""


def raw_ticks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return raw ticks, keeping the last arrival per symbol, date and millisecond."""
    data = MarketData(spark, data_dir)
    store = data.empty_store()
    backfill.compact_ticks(store, data[TICKS])
    return store.read(RAW_TICKS)


RAW_TICKS_DEDUP_SQL = f"""
SELECT symbol, event_date, millisecond AS event_time, seq, price, volume, source
FROM (SELECT *, date_trunc('millisecond', event_time) AS millisecond FROM ({FINITE_TICKS_SQL}))
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, event_date, millisecond)
"""


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last-arriving tick, flagged stale if another has a later event time."""
    return ticks.compare_arrival_and_event_order(MarketData(spark, data_dir)[TICKS])


LATEST_PRICE_SQL = f"""
SELECT symbol, latest.price, latest.volume, latest.event_time, latest.source,
    newest.event_time AS newest_event_time, newest.price AS newest_price,
    latest.event_time < newest.event_time AS is_stale
FROM ({LATEST_TICKS_SQL}) latest
JOIN (
    SELECT * FROM ({FINITE_TICKS_SQL})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, seq DESC) = 1
) newest USING (symbol)
"""


def latest_price_list(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the first `length` latest prices by symbol (default 200, max 500) for polling."""
    latest_df = ticks.latest_ticks(MarketData(spark, data_dir)[TICKS])
    return board.get_latest_prices_page(latest_df.drop("seq"), length)


LATEST_PRICE_LIST_SQL = f"""
SELECT * EXCLUDE (seq), CAST(row_number() OVER (ORDER BY symbol) AS INT) AS position
FROM ({LATEST_TICKS_SQL})
QUALIFY position <= 200
"""


def session_tick_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ticks within local market hours, per symbol and local date."""
    return ticks.compute_session_shares(MarketData(spark, data_dir)[TICKS])


# A fixed offset is safe: the local market's time zone has been UTC+7 since 1975.
IN_SESSION_SQL = """
isodow(local_time) <= 5
    AND CAST(local_time AS TIME) >= TIME '09:30' AND CAST(local_time AS TIME) < TIME '15:01'
"""

SESSION_TICK_SHARE_SQL = f"""
SELECT symbol, CAST(local_time AS DATE) AS local_date, count(*) AS tick_count,
    count(*) FILTER (inside) AS session_ticks, session_ticks / tick_count AS session_share,
    CAST(coalesce(sum(volume) FILTER (inside), 0) AS BIGINT) AS session_volume,
    CAST(coalesce(sum(volume) FILTER (NOT inside), 0) AS BIGINT) AS off_session_volume
FROM (SELECT *, event_time + INTERVAL 7 HOUR AS local_time, {IN_SESSION_SQL} AS inside FROM ticks)
GROUP BY symbol, local_date
"""


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and VWAP per symbol and event date (in the producer's time zone)."""
    return ticks.compute_daily_turnover(MarketData(spark, data_dir)[TICKS])


DAILY_VWAP_SQL = """
SELECT symbol, event_date, count(*) AS tick_count, CAST(sum(t.volume) AS BIGINT) AS volume,
    sum(price * t.volume) AS turnover, turnover / sum(t.volume) AS vwap
FROM ticks t
WHERE isfinite(price) AND price > 0 AND t.volume > 0
GROUP BY symbol, event_date
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily price range using quantiles, which are robust to outliers."""
    return sketches.compute_price_quantiles(MarketData(spark, data_dir)[TICKS])


def approx_live_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols with ticks in each UTC hour and day."""
    return sketches.count_live_symbols(MarketData(spark, data_dir)[TICKS])


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequent symbols (heavy hitters), with approximate tick counts."""
    return sketches.find_hot_symbols(MarketData(spark, data_dir)[TICKS])


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case lag from event time to arrival, per feed and hour."""
    messages_df = MarketData(spark, data_dir)[TICK_MESSAGES]
    return sketches.compute_ingest_lags(
        parse_distinct_ticks(messages_df, "received_at")
    )
