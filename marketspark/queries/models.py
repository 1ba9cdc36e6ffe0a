"""Queries that train next-close models, each saved to a new path in the shared directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketspark.models import features, linear, trees
from marketspark.models.registry import save_model
from marketspark.plans import training
from marketspark.plans.prediction import score_with_saved_model
from marketspark.queries.market_data import MarketData
from marketspark.session import new_run_dir
from marketspark.sources.warehouse import (
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
)

_SAMPLE_KEY = ("stock_id", "date_id")
_OUTCOME = ("next_date_id", "actual_close", "predicted_close")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, split chronologically into training and holdout sets."""
    store = MarketData(spark, data_dir).warehouse_copy()
    training.build_feature_table(store)
    return store.read(training.PRICE_FEATURE_TABLE)


PRICE_FEATURES_SQL = """
SELECT stock_id, date_id, close_price,
    close_price / lag(close_price, 1) OVER history - 1 AS return_1,
    close_price / lag(close_price, 2) OVER history - 1 AS return_2,
    close_price / lag(close_price, 5) OVER history - 1 AS return_5,
    avg(close_price) OVER recent / close_price - 1 AS ma_gap,
    stddev_pop(close_price) OVER recent / avg(close_price) OVER recent AS volatility,
    lead(date_id) OVER history AS next_date_id,
    lead(close_price) OVER history / close_price - 1 AS next_return,
    CASE WHEN next_date_id IS NULL THEN 'score' WHEN next_date_id < 20250201 THEN 'train'
        ELSE 'test' END AS split
FROM fact_daily_prices
WHERE close_price > 0
WINDOW history AS (PARTITION BY stock_id ORDER BY date_id),
    recent AS (PARTITION BY stock_id ORDER BY date_id ROWS 4 PRECEDING)
QUALIFY return_5 IS NOT NULL
"""


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_price_samples(MarketData(spark, data_dir)[FACT_DAILY_PRICES])


def _forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    fit: training.Fit,
    with_news: bool = False,
) -> DataFrame:
    data = MarketData(spark, data_dir)
    model_path = new_run_dir(spark, "model")
    news = data[FACT_NEWS] if with_news else None
    return training.train_and_forecast(data[FACT_DAILY_PRICES], fit, model_path, news)


def linear_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with a single linear regression trained on all stocks."""
    return _forecast_holdout(spark, data_dir, linear.fit_linear).select(
        *_SAMPLE_KEY, *_OUTCOME
    )


def forest_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with a random forest trained on all stocks."""
    return _forecast_holdout(spark, data_dir, trees.fit_forest).select(
        *_SAMPLE_KEY, *_OUTCOME
    )


def boosted_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with gradient-boosted trees trained on all stocks."""
    return _forecast_holdout(spark, data_dir, trees.fit_boosted).select(
        *_SAMPLE_KEY, *_OUTCOME
    )


def sentiment_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with a linear regression that includes daily news sentiment."""
    fit = partial(linear.fit_linear, features=features.SENTIMENT_FEATURES)
    forecasts = _forecast_holdout(spark, data_dir, fit, with_news=True)
    return forecasts.select(*_SAMPLE_KEY, "sentiment", *_OUTCOME)


def sequence_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with an RNN trained on returns and news sentiment."""
    forecasts = _forecast_holdout(
        spark, data_dir, training.TRAINERS["recurrent"], with_news=True
    )
    return forecasts.select(*_SAMPLE_KEY, *_OUTCOME)


def gated_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with a GRU trained on prices and news sentiment."""
    forecasts = _forecast_holdout(
        spark, data_dir, training.TRAINERS["gated"], with_news=True
    )
    return forecasts.select(*_SAMPLE_KEY, *_OUTCOME)


def attention_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast holdout closes with a transformer and include its per-day attention weights."""
    forecasts = _forecast_holdout(
        spark, data_dir, training.TRAINERS["attention"], with_news=True
    )
    return forecasts.select(*_SAMPLE_KEY, *_OUTCOME, "attention")


def second_order_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees, write their holdout forecasts and error, and return all tree nodes."""
    store = MarketData(spark, data_dir).warehouse_copy([FACT_DAILY_PRICES])
    training.train_and_publish(store, "boosted", new_run_dir(spark, "model"))
    return store.read(training.BOOSTED_NODES)


def per_stock_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each stock's returns. Return coefficients and next-close forecasts."""
    store = MarketData(spark, data_dir).warehouse_copy()
    training.fit_stock_models(store)
    return store.read(training.STOCK_COEFFICIENTS)


PER_STOCK_LINEAR_MODELS_SQL = """
WITH moves AS (
    SELECT stock_id, date_id, close_price,
        close_price / lag(close_price) OVER history - 1 AS this_return,
        lead(close_price) OVER history / close_price - 1 AS next_return
    FROM fact_daily_prices
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY stock_id ORDER BY date_id)
)
SELECT stock_id, count(this_return + next_return) AS pair_count,
    regr_intercept(next_return, this_return) AS intercept,
    regr_slope(next_return, this_return) AS slope,
    arg_max(close_price, date_id) * (1 + intercept + slope * arg_max(this_return, date_id))
        AS predicted_close
FROM moves
GROUP BY stock_id
HAVING pair_count >= 10 AND count(DISTINCT this_return) FILTER (next_return IS NOT NULL) > 1
"""


def best_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the baseline, linear, forest and boosted models, and save the best."""
    daily_prices = MarketData(spark, data_dir)[FACT_DAILY_PRICES]
    return training.train_best_model(daily_prices, new_run_dir(spark, "model"))


def model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model on all history, then score every stock and store the results."""
    model_path = new_run_dir(spark, "model")
    labeled_samples = features.filter_splits(
        _load_samples(spark, data_dir), "train", "test"
    )
    save_model(spark, linear.fit_linear(labeled_samples), model_path)
    tables = DIM_STOCK, FACT_DAILY_PRICES, FACT_PREDICTIONS
    forecasts = score_with_saved_model(
        MarketData(spark, data_dir).warehouse_copy(tables), model_path
    )
    return forecasts.select(*FACT_PREDICTIONS.key, "predicted_close")


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly walk-forward errors for a retrained linear model and the baseline."""
    return linear.evaluate_walk_forward(_load_samples(spark, data_dir))
