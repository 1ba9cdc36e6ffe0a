"""Queries that generate, serve and evaluate the moving-average forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketspark.operators import forecasts, history
from marketspark.plans.chains import run_end_of_day
from marketspark.plans.prediction import run_predictions
from marketspark.queries.daily import PRICE_DATE_SQL
from marketspark.queries.loads import PRICE_WAREHOUSE_LOAD_SQL
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import MINUTE_BARS
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES, FACT_PREDICTIONS

# Mean of the `closes` list column, exact to five decimal places and then rounded to four.
ROUNDED_MEAN_SQL = """
CAST(round(CAST(CAST(list_sum(closes) * 100000 AS HUGEINT) // len(closes) AS DECIMAL(30, 0))
    * 0.00001, 4) AS DECIMAL(18, 4))
"""

# Moving-average forecasts. Expects a relation of daily prices named `daily`.
FORECASTS_OF_DAILY_SQL = f"""
SELECT stock_id, symbol, run_date AS prediction_date, run_date + 1 AS target_date,
    CAST(len(closes) AS INT) AS closes_used, {ROUNDED_MEAN_SQL} AS predicted_close,
    CAST(round(CAST(
        CASE WHEN len(closes) = 1 THEN 0.55 WHEN list_sum(closes) = 0 THEN 0.5
            ELSE greatest(0.5, least(0.95, 0.9 - list_stddev_pop(closes) / list_avg(closes))) END
        AS DECIMAL(14, 13)), 4) AS DOUBLE) AS confidence
FROM (
    SELECT stock_id, list(close_price ORDER BY date_id DESC)[:5] AS closes,
        (SELECT max({PRICE_DATE_SQL}) FROM daily) AS run_date
    FROM daily
    WHERE close_price IS NOT NULL
    GROUP BY stock_id
) JOIN dim_stock USING (stock_id)
"""


def prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert next-close forecasts into a copy of the prediction fact table and return the table."""
    store = MarketData(spark, data_dir).warehouse_copy()
    run_predictions(store)
    return store.read(FACT_PREDICTIONS).select(
        *FACT_PREDICTIONS.key,
        "predicted_close",
        col("confidence").cast("double"),
        "created_at",
    )


PREDICTION_RUN_SQL = f"""
WITH daily AS (FROM fact_daily_prices), made AS (
    SELECT stock_id, prediction_date, target_date, 'moving_average_baseline' AS model_name,
        'v1' AS model_version, predicted_close, confidence,
        prediction_date + INTERVAL 23 HOUR AS created_at
    FROM ({FORECASTS_OF_DAILY_SQL})
)
SELECT * FROM made
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM fact_predictions
ANTI JOIN made USING (stock_id, prediction_date, target_date, model_name, model_version)
"""


def bars_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-of-day pipeline on a copy of the warehouse and return the new forecasts."""
    data = MarketData(spark, data_dir)
    return run_end_of_day(data.warehouse_copy(), data[MINUTE_BARS]).select(
        "symbol",
        "prediction_date",
        "target_date",
        "closes_used",
        "predicted_close",
        col("confidence").cast("double"),
    )


BARS_TO_PREDICTIONS_SQL = f"""
WITH daily AS ({PRICE_WAREHOUSE_LOAD_SQL})
SELECT * EXCLUDE (stock_id) FROM ({FORECASTS_OF_DAILY_SQL})
"""


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closes used for each stock's moving-average forecast, latest first."""
    return forecasts.get_latest_closes(MarketData(spark, data_dir)[FACT_DAILY_PRICES])


RECENT_CLOSES_SQL = """
SELECT stock_id, date_id, close_price,
    CAST(row_number() OVER (PARTITION BY stock_id ORDER BY date_id DESC) AS INT) AS position
FROM fact_daily_prices
WHERE close_price IS NOT NULL
QUALIFY position <= 5
"""


def prediction_history(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return the latest `length` stored forecasts for each stock (default 10, max 100)."""
    data = MarketData(spark, data_dir)
    return history.get_latest_predictions(
        data[FACT_PREDICTIONS], data[DIM_STOCK], length
    )


PREDICTION_HISTORY_SQL = """
SELECT symbol,
    CAST(row_number() OVER (
        PARTITION BY symbol
        ORDER BY prediction_date DESC, target_date DESC, stored.created_at DESC NULLS FIRST, id DESC
    ) AS INT) AS position,
    prediction_date, target_date, predicted_close, confidence, model_name, model_version,
    stored.created_at
FROM fact_predictions stored JOIN dim_stock USING (stock_id)
QUALIFY position <= 10
"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 1-, 3-, 5-, 10- and 20-day moving averages and return error metrics per stock."""
    return forecasts.backtest(MarketData(spark, data_dir)[FACT_DAILY_PRICES])


BASELINE_BACKTEST_SQL = f"""
WITH earlier AS (
    SELECT stock_id, window_days, close_price,
        list(close_price) OVER (
            PARTITION BY stock_id, window_days ORDER BY date_id
            ROWS BETWEEN window_days PRECEDING AND 1 PRECEDING) AS closes
    FROM (SELECT *, unnest([1, 3, 5, 10, 20]) AS window_days FROM fact_daily_prices)
    WHERE close_price IS NOT NULL
), errors AS (
    SELECT *, CAST({ROUNDED_MEAN_SQL} - close_price AS DOUBLE) AS error
    FROM earlier
    WHERE len(closes) > 0
)
SELECT stock_id, window_days, count(*) AS forecasts, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(abs(error / nullif(close_price, 0)) * 100) AS mape
FROM errors
GROUP BY stock_id, window_days
"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against actual closes by model, prediction date and horizon."""
    data = MarketData(spark, data_dir)
    return forecasts.evaluate_stored_forecasts(
        data[FACT_PREDICTIONS], data[FACT_DAILY_PRICES]
    )


PREDICTION_ACCURACY_SQL = f"""
WITH errors AS (
    SELECT *, CAST(predicted_close - close_price AS DOUBLE) AS error
    FROM fact_predictions
    LEFT JOIN (
        SELECT stock_id, {PRICE_DATE_SQL} AS target_date, close_price
        FROM fact_daily_prices
        WHERE close_price > 0
    ) USING (stock_id, target_date)
)
SELECT model_name, model_version, prediction_date,
    CAST(target_date - prediction_date AS INT) AS horizon_days, count(*) AS forecasts,
    count(error) AS scored, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(abs(error) / close_price * 100) AS mape,
    avg(confidence) FILTER (error IS NOT NULL) AS average_confidence
FROM errors
GROUP BY model_name, model_version, prediction_date, horizon_days
"""
