"""Dashboard queries: the stock list, the live price board and market summaries."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import board, listings
from marketspark.operators.ticks import (
    get_latest_quotes,
    latest_ticks,
    collect_recent_prices,
)
from marketspark.queries.market_data import MarketData
from marketspark.queries.ticks import LATEST_TICKS_SQL
from marketspark.sources.feeds import RAW_COMPANY_INFO, TICKS
from marketspark.sources.warehouse import DIM_STOCK, FACT_NEWS, FACT_PREDICTIONS

PROFILES_SQL = """
SELECT stock_id, symbol, company_name AS name, exchange, sector_name AS sector, industry,
    exchange IS DISTINCT FROM 'HOSE' AS is_abroad
FROM dim_stock LEFT JOIN dim_company USING (company_id) LEFT JOIN dim_sector USING (sector_id)
"""

RECENT_PRICES_SQL = """
SELECT symbol, list(price ORDER BY seq)[-40:] AS history, max(seq) AS last_seq,
    count(*) AS prices_seen
FROM ticks
WHERE isfinite(price)
GROUP BY symbol
"""


def stock_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's company details with its alphabetical and board display positions."""
    return listings.rank_profiles(MarketData(spark, data_dir).profiles())


STOCK_PROFILES_SQL = f"""
SELECT symbol, name, exchange, sector, industry,
    row_number() OVER (ORDER BY symbol) AS list_position,
    row_number() OVER (ORDER BY is_abroad, symbol) AS display_position
FROM ({PROFILES_SQL})
"""


def sector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's sector filters in display order, flagging the first six as UI chips."""
    return listings.get_active_sectors(MarketData(spark, data_dir).profiles())


SECTOR_LIST_SQL = f"""
SELECT sector, CAST(row_number() OVER (ORDER BY min(display_position)) AS INT) AS position,
    arg_min(symbol, display_position) AS first_symbol, position <= 6 AS is_chip,
    count(*) AS stock_count
FROM ({STOCK_PROFILES_SQL})
WHERE sector <> ''
GROUP BY sector
"""


def live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest price, with range, change and limits from its last 40 prices."""
    data = MarketData(spark, data_dir)
    return board.price_board(
        data.named_stocks().select("symbol", "name", "exchange"), data[TICKS]
    )


LIVE_BOARD_SQL = f"""
SELECT symbol, name, exchange, price, volume, price IS NOT NULL AS has_live,
    history[1] AS ref_price, list_max(history) AS high_price, list_min(history) AS low_price,
    price - ref_price AS price_change, price_change / nullif(ref_price, 0) * 100 AS change_percent,
    ref_price * 1.07 AS ceiling_price, ref_price * 0.93 AS floor_price
FROM ({PROFILES_SQL})
LEFT JOIN ({LATEST_TICKS_SQL}) USING (symbol)
LEFT JOIN ({RECENT_PRICES_SQL}) USING (symbol)
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and unpriced stocks, overall and per sector."""
    data = MarketData(spark, data_dir)
    return board.breadth(board.price_board(data.profiles(), data[TICKS]))


MARKET_BREADTH_SQL = f"""
WITH board AS (
    SELECT sector, has_live, change_percent
    FROM ({LIVE_BOARD_SQL}) JOIN ({PROFILES_SQL}) USING (symbol)
), filtered AS (
    SELECT * REPLACE ('All Sectors' AS sector) FROM board
    UNION ALL
    SELECT * FROM board WHERE sector NOT IN ('', 'All Sectors')
)
SELECT sector, count(*) AS tracked, count(*) FILTER (has_live) AS live, tracked - live AS waiting,
    count(*) FILTER (change_percent > 0) AS bullish,
    count(*) FILTER (change_percent < 0) AS bearish,
    avg(coalesce(change_percent, 0)) FILTER (has_live) AS average_change,
    CAST(round(100 * bullish / greatest(live, 1)) AS INT) AS bullish_share,
    CAST(round(100 * bearish / greatest(live, 1)) AS INT) AS bearish_share,
    CAST(round(100 * waiting / tracked) AS INT) AS waiting_share
FROM filtered
GROUP BY sector
"""


def price_history_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's last 40 prices and their percent change for the price widget."""
    data = MarketData(spark, data_dir)
    return board.build_widget_histories(
        data[DIM_STOCK], collect_recent_prices(data[TICKS])
    )


PRICE_HISTORY_CHANGE_SQL = f"""
SELECT symbol, coalesce(recent.history, []) AS history,
    coalesce((recent.history[-1] - recent.history[1]) / nullif(recent.history[1], 0) * 100, 0)
        AS change_percent,
    change_percent >= 0 AS is_positive
FROM dim_stock LEFT JOIN ({RECENT_PRICES_SQL}) recent USING (symbol)
"""


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with listed and live symbol counts, mean latest price and latest volume."""
    data = MarketData(spark, data_dir)
    return board.summary(data[DIM_STOCK], get_latest_quotes(data[TICKS]))


MARKET_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM dim_stock) AS tracked_symbols, count(*) AS live_symbols,
    round(avg(price), 2) AS average_price, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM ({LATEST_TICKS_SQL})
"""


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight priced stocks by latest tick volume, with volume-share bar widths."""
    data = MarketData(spark, data_dir)
    return board.get_live_volume_leaders(
        data.named_stocks(), get_latest_quotes(data[TICKS])
    )


VOLUME_LEADERS_SQL = f"""
WITH latest AS (SELECT symbol, price, coalesce(volume, 0) AS volume FROM ({LATEST_TICKS_SQL}))
SELECT symbol,
    CAST(row_number() OVER (ORDER BY volume DESC, is_abroad, symbol) AS INT) AS position, volume,
    least(100, volume / (SELECT greatest(sum(volume), 1) FROM latest) * 500) AS bar_share
FROM latest JOIN ({PROFILES_SQL}) USING (symbol)
WHERE price IS NOT NULL
QUALIFY position <= 8
"""


def latest_with_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled symbol's name and latest price, or a placeholder if it has no ticks."""
    data = MarketData(spark, data_dir)
    return board.lookup_quotes(
        data[RAW_COMPANY_INFO], data.named_stocks(), latest_ticks(data[TICKS])
    )


LATEST_WITH_PLACEHOLDER_SQL = f"""
SELECT symbol, name, exchange, price, volume, event_time,
    CASE WHEN seq IS NULL THEN 'placeholder' ELSE latest.source END AS source,
    seq IS NULL AS is_placeholder
FROM (SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol FROM raw_company_info)
LEFT JOIN ({PROFILES_SQL}) USING (symbol)
LEFT JOIN ({LATEST_TICKS_SQL}) latest USING (symbol)
WHERE symbol <> ''
"""


def stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's company name and latest price, forecast and headline for its panel."""
    data = MarketData(spark, data_dir)
    quotes = get_latest_quotes(data[TICKS])
    return board.build_stock_overviews(
        data.named_stocks(), quotes, data[FACT_PREDICTIONS], data[FACT_NEWS]
    )


STOCK_OVERVIEW_SQL = f"""
SELECT symbol, name, price, target_date, predicted_close, confidence,
    (predicted_close - price) / nullif(price, 0) * 100 AS expected_percent, title AS headline
FROM ({PROFILES_SQL})
LEFT JOIN ({LATEST_TICKS_SQL}) USING (symbol)
LEFT JOIN (
    SELECT DISTINCT ON (stock_id) * FROM fact_predictions
    ORDER BY prediction_date DESC, target_date DESC, created_at DESC NULLS FIRST, id DESC
) USING (stock_id)
LEFT JOIN (
    SELECT DISTINCT ON (stock_id) * FROM fact_news
    ORDER BY published_at DESC NULLS LAST, created_at DESC NULLS FIRST, id DESC
) USING (stock_id)
"""
