"""Queries that build, resample, serve and chart one-minute bars."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import bars, charts, history
from marketspark.operators.ticks import latest_ticks
from marketspark.plans import backfill
from marketspark.queries.market_data import MarketData
from marketspark.queries.ticks import IN_SESSION_SQL, LATEST_TICKS_SQL
from marketspark.sources.feeds import MINUTE_BARS, TICKS
from marketspark.sources.online import BARS

# Internal columns of the bar table that are only used to merge rows.
BAR_BOOKKEEPING = ("first_seq", "last_seq")

# Aggregates a tick relation named `used` into one-minute bars.
BARS_OF_USED_TICKS_SQL = """
SELECT symbol, date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end, arg_min(event_date, seq) AS event_date,
    arg_min(price, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, seq) AS close_price, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
    count(*) AS tick_count
FROM used
GROUP BY symbol, window_start
"""

FINITE_BARS_SQL = """
SELECT symbol, event_date, window_start, window_end,
    CASE WHEN isfinite(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END, volume
FROM minute_bars
"""


def ohlcv_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bar table from stored ticks and return it."""
    data = MarketData(spark, data_dir)
    store = data.empty_store()
    backfill.rebuild_bars(store, data[TICKS])
    return store.read(BARS).drop(*BAR_BOOKKEEPING)


OHLCV_MINUTE_BARS_SQL = f"""
WITH used AS (SELECT * FROM ticks WHERE isfinite(price)) {BARS_OF_USED_TICKS_SQL}
"""


def ohlcv_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars to 5-minute, 15-minute and hourly bars."""
    return bars.resample(MarketData(spark, data_dir)[MINUTE_BARS])


OHLCV_RESAMPLE_SQL = f"""
SELECT length_minutes, symbol,
    time_bucket(to_minutes(length_minutes), window_start) AS period_start,
    first(open_price ORDER BY window_start, event_date) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY window_start, event_date) AS close_price,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60]) AS length_minutes FROM ({FINITE_BARS_SQL}))
GROUP BY length_minutes, symbol, period_start
"""


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of five minutes or more in a symbol's bars during a trading session."""
    return bars.find_session_gaps(MarketData(spark, data_dir)[MINUTE_BARS])


BAR_GAP_REPORT_SQL = f"""
SELECT symbol,
    lag(window_start) OVER (PARTITION BY symbol, CAST(local_time AS DATE) ORDER BY window_start)
        + INTERVAL 1 MINUTE AS gap_start,
    window_start AS gap_end, CAST(date_diff('minute', gap_start, gap_end) AS INT) AS missing_minutes
FROM (
    SELECT DISTINCT symbol, window_start, window_start + INTERVAL 7 HOUR AS local_time
    FROM minute_bars
)
WHERE {IN_SESSION_SQL}
QUALIFY missing_minutes >= 5
"""


def intraday_latest_bars(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the latest `length` bars per symbol and day (default 120, maximum 500)."""
    return history.get_latest_bars(MarketData(spark, data_dir)[MINUTE_BARS], length)


INTRADAY_LATEST_BARS_SQL = f"""
SELECT symbol, event_date, window_start,
    CAST(row_number() OVER (PARTITION BY symbol, event_date ORDER BY window_start DESC) AS INT)
        AS position,
    window_end, open_price, high_price, low_price, close_price, volume
FROM ({FINITE_BARS_SQL})
QUALIFY position <= 120
"""


def _build_charts(data: MarketData) -> DataFrame:
    return charts.build_chart_series(data[MINUTE_BARS], latest_ticks(data[TICKS]))


def intraday_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's intraday chart, plus a live bar if the price moved since the last bar."""
    return charts.explode_chart_points(_build_charts(MarketData(spark, data_dir)))


INTRADAY_WITH_LIVE_SQL = f"""
WITH newest_day AS (
    SELECT * FROM minute_bars WHERE isfinite(COLUMNS('.*_price'))
    QUALIFY event_date = max(event_date) OVER (PARTITION BY symbol)
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS age
    FROM newest_day
    QUALIFY age <= 80
), chart AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS INT) AS position
    FROM newest
)
SELECT symbol, position, window_start, open_price, high_price, low_price, close_price, volume,
    false AS is_live
FROM chart
UNION ALL
SELECT symbol, position + 1, event_time, close_price, greatest(high_price, price),
    least(low_price, price), price, chart.volume, true
FROM chart JOIN ({LATEST_TICKS_SQL}) USING (symbol)
WHERE age = 1 AND abs(price - close_price) > 0.001
"""


def intraday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and trend of each symbol's intraday chart, including the live price."""
    return charts.compute_chart_trends(_build_charts(MarketData(spark, data_dir)))


INTRADAY_TREND_SQL = f"""
SELECT symbol, CAST(count(*) AS INT) AS point_count,
    arg_min(close_price, position) AS first_close, arg_max(close_price, position) AS last_close,
    min(close_price) AS min_close, max(close_price) AS max_close,
    coalesce(nullif(max_close - min_close, 0), 1) AS span,
    CASE WHEN last_close >= first_close THEN 'UP' ELSE 'DOWN' END AS trend
FROM ({INTRADAY_WITH_LIVE_SQL})
GROUP BY symbol
"""
