"""Audit queries that report rows skipped by loads and invalid or stale warehouse data."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import coverage
from marketspark.plans.upkeep import check_warehouse
from marketspark.queries.daily import PRICE_DATE_SQL
from marketspark.queries.loads import DAILY_CANDLES_SQL
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import MINUTE_BARS, RAW_NEWS, TICKS
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES, QUALITY_REPORT


def price_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars and symbols that a price load would ingest, insert, update and skip per day."""
    data = MarketData(spark, data_dir)
    return coverage.preview_price_load(
        data[MINUTE_BARS], data[DIM_STOCK], data[FACT_DAILY_PRICES]
    )


PRICE_LOAD_TOTALS_SQL = f"""
SELECT event_date, count(DISTINCT stock_id) AS loaded_symbols, count(stock_id) AS intraday_rows,
    count(DISTINCT stock_id) FILTER (id IS NOT NULL) AS daily_updated,
    loaded_symbols - daily_updated AS daily_inserted,
    count(DISTINCT symbol) FILTER (stock_id IS NULL) AS unknown_symbols,
    count(*) FILTER (stock_id IS NULL) AS skipped_bars,
    (SELECT count(*) FROM dim_stock) - count(DISTINCT stock_id) AS stocks_without_bars
FROM minute_bars
LEFT JOIN dim_stock USING (symbol)
LEFT JOIN (SELECT id, stock_id, {PRICE_DATE_SQL} AS event_date FROM fact_daily_prices)
    USING (stock_id, event_date)
GROUP BY event_date
"""


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols in ticks, bars and news tags that are unlisted and so never loaded."""
    data = MarketData(spark, data_dir)
    return coverage.find_unlisted_symbols(
        data[TICKS], data[MINUTE_BARS], data[RAW_NEWS], data[DIM_STOCK]
    )


UNKNOWN_SYMBOLS_SQL = """
SELECT origin, symbol, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'ticks' AS origin, symbol, event_date AS day FROM ticks
    UNION ALL SELECT 'bars', symbol, event_date FROM minute_bars
    UNION ALL SELECT 'news', tag, crawl_date
        FROM (SELECT DISTINCT seq, crawl_date, upper(unnest(symbols)) AS tag FROM raw_news)
        WHERE tag IS NOT NULL
) ANTI JOIN dim_stock USING (symbol)
GROUP BY origin, symbol
"""


def stocks_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks whose forecast is missing or based on stale closes, with the reason."""
    data = MarketData(spark, data_dir)
    return coverage.find_stale_stocks(data[DIM_STOCK], data[FACT_DAILY_PRICES])


STOCKS_WITHOUT_PRICES_SQL = f"""
WITH daily AS (SELECT *, {PRICE_DATE_SQL} AS day FROM fact_daily_prices),
stocks AS (
    SELECT symbol, count(id) AS row_count,
        max(day) FILTER (close_price IS NOT NULL) AS last_close_date,
        (SELECT max(day) FROM daily) AS newest_date
    FROM dim_stock LEFT JOIN daily USING (stock_id)
    GROUP BY symbol
)
SELECT symbol,
    CASE WHEN row_count = 0 THEN 'no_rows' WHEN last_close_date IS NULL THEN 'no_closes'
        ELSE 'outdated' END AS status,
    last_close_date, CAST(newest_date - last_close_date AS INT) AS days_behind
FROM stocks
WHERE last_close_date IS NULL OR last_close_date < newest_date
"""


def daily_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse's daily prices with the online bars for each stock and day."""
    data = MarketData(spark, data_dir)
    return coverage.reconcile_daily(
        data[MINUTE_BARS], data[DIM_STOCK], data[FACT_DAILY_PRICES]
    )


DAILY_FACT_RECONCILE_SQL = f"""
SELECT symbol, {PRICE_DATE_SQL} AS price_date, candles.close_price AS bar_close,
    candles.volume AS bar_volume, stored.close_price AS stored_close,
    stored.volume AS stored_volume,
    CASE WHEN id IS NULL THEN 'not_loaded' WHEN bar_count IS NULL THEN 'no_bars'
        WHEN bar_close IS NOT DISTINCT FROM stored_close AND bar_volume = stored_volume THEN 'equal'
        ELSE 'different' END AS status
FROM ({DAILY_CANDLES_SQL}) candles
FULL JOIN fact_daily_prices stored USING (stock_id, date_id)
JOIN dim_stock USING (stock_id)
WHERE price_date IN (SELECT event_date FROM minute_bars)
"""


def warehouse_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quality report, which counts the failing rows per table and rule."""
    store = MarketData(spark, data_dir).warehouse_copy()
    check_warehouse(store)
    return store.read(QUALITY_REPORT)


WAREHOUSE_QUALITY_CHECK_SQL = """
WITH findings AS (
    SELECT 'fact_daily_prices' AS table_name, count(*) AS checked_rows, MAP {
        'null_price': count_if(open_price + high_price + low_price + close_price IS NULL),
        'high_below_low': count_if(high_price < low_price),
        'outside_range': count_if(open_price > high_price OR close_price > high_price
            OR open_price < low_price OR close_price < low_price),
        'negative_volume': count_if(volume < 0),
        'unknown_stock': count_if(stock_id NOT IN (SELECT stock_id FROM dim_stock)),
        'duplicate_key': count_if(sharing > 1)} AS failures
    FROM (
        SELECT *, count(*) OVER (PARTITION BY stock_id, date_id) AS sharing FROM fact_daily_prices
    )
    UNION ALL
    SELECT 'fact_news', count(*), MAP {
        'null_key': count_if(stock_id IS NULL OR date_id IS NULL OR url IS NULL),
        'score_range': count_if(abs(sentiment_score) > 1),
        'unknown_stock':
            count(stock_id) - count(*) FILTER (stock_id IN (SELECT stock_id FROM dim_stock)),
        'duplicate_key': count_if(sharing > 1 AND stock_id IS NOT NULL AND url IS NOT NULL)}
    FROM (SELECT *, count(*) OVER (PARTITION BY stock_id, url) AS sharing FROM fact_news)
    UNION ALL
    SELECT 'fact_predictions', count(*), MAP {
        'confidence_range': count_if(confidence < 0.5 OR confidence > 0.95),
        'unknown_stock': count_if(stock_id NOT IN (SELECT stock_id FROM dim_stock))}
    FROM fact_predictions
    UNION ALL
    SELECT 'dim_stock', count(*), MAP {
        'no_company': count_if(company_name IS NULL), 'long_symbol': count_if(length(symbol) > 20)}
    FROM dim_stock LEFT JOIN dim_company USING (company_id)
    UNION ALL
    SELECT 'dim_company', count(*), MAP {
        'duplicate_key': count_if(sharing > 1 AND exchange IS NOT NULL)}
    FROM (SELECT *, count(*) OVER (PARTITION BY company_name, exchange) AS sharing FROM dim_company)
)
SELECT table_name, unnest(map_keys(failures)) AS rule, checked_rows,
    CAST(coalesce(unnest(map_values(failures)), 0) AS BIGINT) AS failed_rows
FROM findings
"""
