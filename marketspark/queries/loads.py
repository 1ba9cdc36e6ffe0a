"""Price and dimension loads, each run against a copy of the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketspark.plans import chains, dimension_load, price_load
from marketspark.queries.bars import BARS_OF_USED_TICKS_SQL
from marketspark.queries.board import PROFILES_SQL
from marketspark.queries.daily import CHANGE_PERCENT_SQL, PRICE_DATE_SQL
from marketspark.queries.market_data import MarketData
from marketspark.queries.ticks import ACCEPTED_MESSAGES_SQL
from marketspark.sources.feeds import (
    MINUTE_BARS,
    RAW_COMPANY_INFO,
    RAW_NEWS,
    TICK_MESSAGES,
)
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_DATE,
    DIM_SECTOR,
    DIM_STOCK,
    FACT_INTRADAY_PRICES,
)

# A fixed run time makes the built-in price load reproducible.
PRICE_LOAD_TIME = datetime(2025, 3, 6)

# Bars for listed stocks. Expects a relation named `bars`. Prices round from their string form.
LOADABLE_BARS_SQL = """
SELECT stock_id, symbol, event_date, CAST(strftime(event_date, '%Y%m%d') AS INT) AS date_id,
    window_start, TRY_CAST(CAST(COLUMNS('.*_price') AS VARCHAR) AS DECIMAL(18, 4)), volume
FROM bars JOIN dim_stock USING (symbol)
"""

CANDLES_OF_BARS_SQL = f"""
SELECT stock_id, date_id, first(open_price ORDER BY window_start) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY window_start) AS close_price,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bar_count
FROM ({LOADABLE_BARS_SQL})
GROUP BY stock_id, date_id
"""

DAILY_CANDLES_SQL = f"WITH bars AS (FROM minute_bars) {CANDLES_OF_BARS_SQL}"


def price_warehouse_load(
    spark: SparkSession, data_dir: str, run_time: datetime = PRICE_LOAD_TIME
) -> DataFrame:
    """Load all bars into the price fact tables and return the daily rows with upsert actions."""
    data = MarketData(spark, data_dir)
    result = price_load.load_prices(
        data.warehouse_copy(), data[MINUTE_BARS], run_time=run_time
    )
    return result.daily.drop("id")


PRICE_WAREHOUSE_LOAD_SQL = f"""
WITH candles AS (SELECT * EXCLUDE (bar_count) FROM ({DAILY_CANDLES_SQL}))
SELECT candles.*,
    CASE WHEN id IS NULL THEN TIMESTAMP '{PRICE_LOAD_TIME}' ELSE created_at END AS created_at,
    CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM candles LEFT JOIN fact_daily_prices USING (stock_id, date_id)
UNION ALL
SELECT * EXCLUDE (id), 'kept' FROM fact_daily_prices ANTI JOIN candles USING (stock_id, date_id)
"""


def intraday_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars into the intraday fact table and return one row per listed stock and minute."""
    data = MarketData(spark, data_dir)
    store = data.warehouse_copy()
    price_load.load_intraday_prices(store, data[MINUTE_BARS])
    return store.read(FACT_INTRADAY_PRICES).drop("id", "created_at", "utc_date")


INTRADAY_FACT_UPSERT_SQL = f"""
WITH bars AS (FROM minute_bars)
SELECT stock_id, window_start AS event_time, open_price, high_price, low_price, close_price, volume,
    min(event_date) OVER same_minute AS first_load_date
FROM ({LOADABLE_BARS_SQL})
WINDOW same_minute AS (PARTITION BY stock_id, window_start)
QUALIFY event_date = max(event_date) OVER same_minute
"""


def ticks_to_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tick messages to bars and daily prices, then return the latest day's top movers."""
    data = MarketData(spark, data_dir)
    return chains.run_top_movers_pipeline(data.warehouse_copy(), data[TICK_MESSAGES])


TICKS_TO_TOP_MOVERS_SQL = f"""
WITH used AS ({ACCEPTED_MESSAGES_SQL}),
bars AS ({BARS_OF_USED_TICKS_SQL}),
candles AS ({CANDLES_OF_BARS_SQL}),
daily AS (
    SELECT * FROM candles
    UNION ALL BY NAME
    SELECT * FROM fact_daily_prices ANTI JOIN candles USING (stock_id, date_id)
), newest_day AS (
    SELECT unnest(['gainers', 'losers']) AS side, symbol, name, open_price, close_price, volume,
        {CHANGE_PERCENT_SQL} AS change_percent
    FROM daily JOIN ({PROFILES_SQL}) USING (stock_id)
    WHERE date_id = (SELECT max(date_id) FROM daily)
)
SELECT side,
    CAST(row_number() OVER (
        PARTITION BY side
        ORDER BY CASE side WHEN 'gainers' THEN -change_percent ELSE change_percent END NULLS LAST,
            symbol) AS INT) AS position,
    * EXCLUDE (side)
FROM newest_day
QUALIFY position <= 5
"""


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension for every date referenced by prices or news."""
    data = MarketData(spark, data_dir)
    store = data.warehouse_copy()
    dimension_load.extend_dates(store, data[MINUTE_BARS], data[RAW_NEWS])
    return store.read(DIM_DATE)


DIM_DATE_BUILD_SQL = f"""
SELECT CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_id, full_date,
    CAST(day(full_date) AS INT) AS day, CAST(month(full_date) AS INT) AS month,
    CAST(quarter(full_date) AS INT) AS quarter, CAST(year(full_date) AS INT) AS year,
    CAST(isodow(full_date) AS INT) AS day_of_week
FROM (
    SELECT {PRICE_DATE_SQL} AS full_date FROM fact_daily_prices
    UNION SELECT event_date FROM minute_bars
    UNION SELECT coalesce(CAST(published_at AS DATE), crawl_date) FROM raw_news
)
"""


def news_source_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new outlets into the news source dimension and return it with article counts."""
    data = MarketData(spark, data_dir)
    return dimension_load.extend_outlets(data.warehouse_copy(), data[RAW_NEWS])


def star_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimensions from the crawled company list. Return all stocks, flagging new ones."""
    data = MarketData(spark, data_dir)
    store = data.warehouse_copy()
    existing_stocks = store.read(DIM_STOCK)
    dimension_load.seed_dimensions(store, data[RAW_COMPANY_INFO])
    sector = col("sector_name").alias("sector")
    return (
        dimension_load.flag_new_rows(
            existing_stocks, store.read_last_written(DIM_STOCK)
        )
        .join(store.read(DIM_COMPANY), "company_id", "left")
        .join(store.read(DIM_SECTOR), "sector_id", "left")
        .select(
            "symbol",
            "stock_id",
            "company_name",
            "exchange",
            "industry",
            sector,
            "is_new",
        )
    )


def company_info_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest crawled records into the company dimension and flag changed rows."""
    data = MarketData(spark, data_dir)
    return dimension_load.refresh_companies(
        data.warehouse_copy(), data[RAW_COMPANY_INFO]
    )


COMPANY_INFO_MERGE_SQL = """
WITH crawled AS (
    SELECT DISTINCT ON (company_id) company_id, raw.*
    FROM raw_company_info raw JOIN dim_stock ON dim_stock.symbol = upper(trim(raw.symbol, ' '))
    ORDER BY updated_at DESC NULLS LAST, seq DESC
), stored AS (
    SELECT company_id, company_name, exchange, industry, sector_name AS sector
    FROM dim_company LEFT JOIN dim_sector USING (sector_id)
), merged AS (
    SELECT company_id, coalesce(crawled.company_name, stored.company_name) AS company_name,
        coalesce(crawled.exchange, stored.exchange) AS exchange,
        coalesce(crawled.industry, stored.industry) AS industry,
        coalesce(crawled.sector, stored.sector) AS sector
    FROM stored LEFT JOIN crawled USING (company_id)
)
SELECT *, company_id IN (SELECT company_id FROM (FROM merged EXCEPT FROM stored)) AS is_changed
FROM merged
"""
