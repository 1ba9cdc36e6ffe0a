"""Technical indicators computed from daily closes and one-minute bars."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import indicators
from marketspark.plans.upkeep import refresh_indicators
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import MINUTE_BARS
from marketspark.sources.warehouse import FACT_DAILY_PRICES, FACT_TECHNICAL_INDICATORS


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the indicator fact table: five-day SMA, volatility and daily return."""
    store = MarketData(spark, data_dir).warehouse_copy()
    refresh_indicators(store)
    return store.read(FACT_TECHNICAL_INDICATORS).drop("id", "created_at", "month_id")


TECHNICAL_INDICATORS_SQL = """
WITH recent AS (
    SELECT stock_id, date_id,
        list(close_price) OVER (PARTITION BY stock_id ORDER BY date_id ROWS 4 PRECEDING) AS closes
    FROM fact_daily_prices
    WHERE close_price IS NOT NULL
), wide AS (
    SELECT stock_id, date_id, CASE WHEN len(closes) = 5 THEN list_avg(closes) END AS sma_5,
        list_stddev_pop(closes) / nullif(sma_5, 0) AS volatility_5,
        closes[-1] / nullif(closes[-2], 0) - 1 AS day_return
    FROM recent
)
SELECT * FROM wide UNPIVOT (indicator_value FOR indicator_name IN (sma_5, volatility_5, day_return))
"""


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's 12-day and 26-day EMAs, MACD line and 9-day signal line."""
    return indicators.compute_macd(MarketData(spark, data_dir)[FACT_DAILY_PRICES])


MACD_INDICATOR_SQL = """
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT stock_id, date_id, CAST(close_price AS DOUBLE) AS price,
        row_number() OVER (PARTITION BY stock_id ORDER BY date_id) AS step
    FROM fact_daily_prices
    WHERE close_price IS NOT NULL
), averages (stock_id, step, date_id, ema_12, ema_26, macd_signal) AS (
    SELECT stock_id, step, date_id, price, price, CAST(0 AS DOUBLE) FROM closes WHERE step = 1
    UNION ALL
    SELECT closes.stock_id, closes.step, closes.date_id, ema_12 + 2 / 13 * (price - ema_12) AS fast,
        ema_26 + 2 / 27 * (price - ema_26) AS slow,
        macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages
    JOIN closes ON closes.stock_id = averages.stock_id AND closes.step = averages.step + 1
)
SELECT stock_id, date_id, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages
"""


def rsi_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-period Wilder-smoothed RSI over each symbol's one-minute bars."""
    return indicators.compute_rsi(MarketData(spark, data_dir)[MINUTE_BARS])


RSI_INDICATOR_SQL = """
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, window_start, row_number() OVER history AS step,
        price - lag(price) OVER history AS change
    FROM (
        SELECT symbol, window_start, arg_max(close_price, event_date) AS price
        FROM minute_bars
        WHERE isfinite(close_price)
        GROUP BY symbol, window_start
    )
    WINDOW history AS (PARTITION BY symbol ORDER BY window_start)
), averages (symbol, step, window_start, gain, loss) AS (
    SELECT symbol, max(step), max(window_start), avg(greatest(change, 0)), avg(greatest(-change, 0))
    FROM moves
    WHERE step BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.step, moves.window_start, (13 * gain + greatest(change, 0)) / 14,
        (13 * loss + greatest(-change, 0)) / 14
    FROM averages JOIN moves ON moves.symbol = averages.symbol AND moves.step = averages.step + 1
)
SELECT symbol, window_start, coalesce(100 * gain / nullif(gain + loss, 0), 50) AS rsi FROM averages
"""
