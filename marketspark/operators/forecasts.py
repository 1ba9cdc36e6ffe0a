"""Moving-average forecasts of the next close, backtesting and forecast evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from marketspark.functions.prices import UNITS_PER_PRICE, WAREHOUSE_PRICE_TYPE, clamp
from marketspark.functions.times import to_date_key
from marketspark.operators.indicators import stock_history_window, add_close_units
from marketspark.operators.keyed import top_n_per_key

BASELINE_NAME = "moving_average_baseline"
FORECAST_CLOSES = 5
BACKTEST_CLOSES = (1, 3, 5, 10, 20)

# Forecast confidence at zero volatility and for a single close, then its lower and upper bounds.
ZERO_VOLATILITY_CONFIDENCE = 0.9
ONE_CLOSE_CONFIDENCE = 0.55
MIN_CONFIDENCE = 0.5
MAX_CONFIDENCE = 0.95


def get_latest_closes(daily: DataFrame, n: int = FORECAST_CLOSES) -> DataFrame:
    """Return each stock's latest `n` non-null closes, regardless of age. `n` is floored at 1."""
    closes = daily.filter(isnotnull("close_price")).select(
        "stock_id", "date_id", "close_price"
    )
    return top_n_per_key(closes, ["stock_id"], [desc("date_id")], max(1, n))


def compute_moving_average_forecasts(
    daily: DataFrame, window_size: int = FORECAST_CLOSES
) -> DataFrame:
    """Forecast each stock's next close as the mean of its latest closes, with a confidence score.

    Confidence is reduced by the coefficient of variation (standard deviation / mean) of the closes.
    Stocks without a close are omitted.
    """
    closes_used = count("*")
    mean = avg("close_price")
    volatility = stddev_pop("close_price") / (
        F.sum("close_price").cast("double") / closes_used
    )
    confidence = (
        when(closes_used == 1, ONE_CLOSE_CONFIDENCE)
        .when(mean == 0, MIN_CONFIDENCE)
        .otherwise(
            clamp(
                ZERO_VOLATILITY_CONFIDENCE - volatility, MIN_CONFIDENCE, MAX_CONFIDENCE
            )
        )
    )
    return (
        get_latest_closes(daily, window_size)
        .groupBy("stock_id")
        .agg(
            closes_used.cast("int").alias("closes_used"),
            mean.cast(WAREHOUSE_PRICE_TYPE).alias("predicted_close"),
            # The first cast removes floating-point error, which would otherwise break rounding ties.
            confidence.cast("decimal(14,13)").cast("decimal(5,4)").alias("confidence"),
        )
    )


def backtest(
    daily: DataFrame, window_sizes: Sequence[int] = BACKTEST_CLOSES
) -> DataFrame:
    """Backtest the moving-average forecast over each stock's history, for each window size."""

    def forecast_error(window_size: int) -> Column:
        mean = avg("close").over(stock_history_window().rowsBetween(-window_size, -1))
        forecast = signum(mean) * floor(F.abs(mean) + 0.5)
        return (forecast - col("close")) / UNITS_PER_PRICE

    def build_metrics(window_size: int) -> Column:
        errors = col(f"error_{window_size}")
        return struct(
            lit(window_size).alias("window_days"),
            count(errors).alias("forecasts"),
            *_error_metrics(errors, col("close") / UNITS_PER_PRICE),
        )

    return (
        add_close_units(daily)
        .withColumns({f"error_{size}": forecast_error(size) for size in window_sizes})
        .groupBy("stock_id")
        .agg(array(*map(build_metrics, window_sizes)).alias("by_length"))
        .select("stock_id", inline("by_length"))
        .filter(col("forecasts") > 0)
    )


def evaluate_stored_forecasts(predictions: DataFrame, daily: DataFrame) -> DataFrame:
    """Score stored forecasts against target-date closes, per model, prediction date and horizon."""
    min_target_date_id = predictions.agg(to_date_key(F.min("target_date"))).scalar()
    closes = daily.filter(
        (col("close_price") > 0) & (col("date_id") >= min_target_date_id)
    )
    horizon = datediff("target_date", "prediction_date").alias("horizon_days")
    error = col("error")
    scored_confidence = when(error.isNotNull(), col("confidence").cast("double"))
    return (
        predictions.withColumn("date_id", to_date_key("target_date"))
        .join(closes, ["stock_id", "date_id"], "left")
        .withColumn(
            "error", (col("predicted_close") - col("close_price")).cast("double")
        )
        .groupBy("model_name", "model_version", "prediction_date", horizon)
        .agg(
            count("*").alias("forecasts"),
            count(error).alias("scored"),
            avg(error).alias("bias"),
            *_error_metrics(error, col("close_price").cast("double")),
            avg(scored_confidence).alias("average_confidence"),
        )
    )


def _error_metrics(error: Column, actual: Column) -> list[Column]:
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(try_divide(error, actual)) * 100).alias("mape"),
    ]
