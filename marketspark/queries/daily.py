"""Rankings, histories and roll-ups of the warehouse's daily prices."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import history, rankings
from marketspark.queries.board import PROFILES_SQL
from marketspark.queries.market_data import MarketData
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES

PRICE_DATE_SQL = "make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)"

# DuckDB divides decimals as doubles, so use scaled integer division to keep five exact places.
CHANGE_PERCENT_SQL = """
CAST(round(CAST(
    CAST(CAST(close_price - open_price AS DECIMAL(28, 4)) * 10000 AS HUGEINT) * 10000000
        // nullif(CAST(CAST(open_price AS DECIMAL(28, 4)) * 10000 AS HUGEINT), 0)
    AS DECIMAL(30, 0)) * 0.00001, 4) AS DECIMAL(28, 4))
"""

NEWEST_DAY_SQL = f"""
SELECT symbol, name, open_price, close_price, volume, {CHANGE_PERCENT_SQL} AS change_percent
FROM fact_daily_prices JOIN ({PROFILES_SQL}) USING (stock_id)
WHERE date_id = (SELECT max(date_id) FROM fact_daily_prices)
"""


def top_gainers(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the top `length` gainers on the latest trading day (default 5, max 20)."""
    data = MarketData(spark, data_dir)
    return rankings.rank_latest_day(
        data[FACT_DAILY_PRICES], data.named_stocks(), "gainers", length
    )


TOP_GAINERS_SQL = f"""
SELECT symbol,
    CAST(row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol) AS INT) AS position,
    * EXCLUDE (symbol)
FROM ({NEWEST_DAY_SQL})
QUALIFY position <= 5
"""


def top_losers(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the top `length` losers on the latest trading day (default 5, max 20)."""
    data = MarketData(spark, data_dir)
    return rankings.rank_latest_day(
        data[FACT_DAILY_PRICES], data.named_stocks(), "losers", length
    )


TOP_LOSERS_SQL = f"""
SELECT symbol,
    CAST(row_number() OVER (ORDER BY change_percent NULLS LAST, symbol) AS INT) AS position,
    * EXCLUDE (symbol)
FROM ({NEWEST_DAY_SQL})
QUALIFY position <= 5
"""


def high_volume(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the top `length` stocks by volume on the latest trading day (default 5, max 20)."""
    data = MarketData(spark, data_dir)
    leaders = rankings.rank_latest_day(
        data[FACT_DAILY_PRICES], data.named_stocks(), "volume", length
    )
    return leaders.drop("open_price", "change_percent")


HIGH_VOLUME_SQL = f"""
SELECT symbol, CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, symbol) AS INT) AS position,
    name, close_price, volume
FROM ({NEWEST_DAY_SQL})
QUALIFY position <= 5
"""


def daily_movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers, losers and volume leaders for each trading day."""
    data = MarketData(spark, data_dir)
    return rankings.rank_by_day(data[FACT_DAILY_PRICES], data[DIM_STOCK])


DAILY_MOVERS_HISTORY_SQL = f"""
SELECT price_date, board,
    CAST(row_number() OVER (
        PARTITION BY price_date, board
        ORDER BY CASE board WHEN 'gainers' THEN -change_percent WHEN 'losers' THEN change_percent
            ELSE -volume END NULLS LAST, symbol) AS INT) AS position,
    symbol, change_percent, volume
FROM (
    SELECT {PRICE_DATE_SQL} AS price_date, unnest(['gainers', 'losers', 'volume']) AS board, symbol,
        {CHANGE_PERCENT_SQL} AS change_percent, volume
    FROM fact_daily_prices JOIN dim_stock USING (stock_id)
)
QUALIFY position <= 5
"""


def daily_history(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the latest `length` daily prices for each stock (default 30, max 365)."""
    data = MarketData(spark, data_dir)
    return history.get_latest_daily_prices(
        data[FACT_DAILY_PRICES], data[DIM_STOCK], length
    )


DAILY_HISTORY_SQL = f"""
SELECT symbol, {PRICE_DATE_SQL} AS price_date,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY date_id DESC) AS INT) AS position,
    open_price, high_price, low_price, close_price, volume
FROM fact_daily_prices JOIN dim_stock USING (stock_id)
QUALIFY position <= 30
"""


def period_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, quarterly and yearly OHLCV candles for each stock."""
    data = MarketData(spark, data_dir)
    return rankings.build_period_candles(data[FACT_DAILY_PRICES], data[DIM_STOCK])


PERIOD_OHLCV_SQL = f"""
SELECT symbol, grain, CAST(date_trunc(grain, {PRICE_DATE_SQL}) AS DATE) AS period_start,
    arg_min(open_price, date_id) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, date_id) AS close_price,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS trading_days
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_daily_prices)
JOIN dim_stock USING (stock_id)
GROUP BY symbol, grain, period_start
"""


def sector_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advancer and decliner counts, average change and total volume per sector and day."""
    data = MarketData(spark, data_dir)
    return rankings.compute_sector_performance(data[FACT_DAILY_PRICES], data.profiles())


SECTOR_DAILY_PERFORMANCE_SQL = f"""
SELECT sector, price_date, count(*) AS stock_count, count(*) FILTER (change > 0) AS advancers,
    count(*) FILTER (change < 0) AS decliners, avg(change) AS average_change,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM (
    SELECT coalesce(nullif(sector, ''), 'Unknown') AS sector, {PRICE_DATE_SQL} AS price_date,
        {CHANGE_PERCENT_SQL} AS change, volume
    FROM fact_daily_prices LEFT JOIN ({PROFILES_SQL}) USING (stock_id)
)
GROUP BY sector, price_date
"""
