"""Features for next-close models: one sample per stock and day, labeled with the next return."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    stddev_pop,
    when,
)

from marketspark.functions.prices import null_to_zero
from marketspark.functions.times import date_key_value
from marketspark.operators.forecasts import get_latest_closes
from marketspark.operators.indicators import stock_history_window, add_close_units
from marketspark.operators.news_impact import aggregate_daily_sentiment

# Returns that end before this date are used for training; the rest are held out.
SPLIT_DATE = date(2025, 2, 1)

RETURN_DAYS = (1, 2, 5)
MOVING_AVERAGE_DAYS = 5

PRICE_FEATURES = (*(f"return_{days}" for days in RETURN_DAYS), "ma_gap", "volatility")
SENTIMENT_FEATURES = ("sentiment", *PRICE_FEATURES)

# Sequence length: the number of recent samples whose SENTIMENT_FEATURES make up a sequence.
SEQUENCE_DAYS = 8

# Maximum number of closes that any feature depends on, including the sample's own close.
LOOKBACK_CLOSES = max(RETURN_DAYS) + SEQUENCE_DAYS


def filter_positive_closes(daily: DataFrame) -> DataFrame:
    """Keep rows with a positive close, for which returns are defined, and add close units."""
    return add_close_units(daily.filter(col("close_price") > 0))


def select_scoring_closes(daily: DataFrame) -> DataFrame:
    """Select only the daily rows needed to build each stock's latest sample."""
    return get_latest_closes(
        daily.filter(col("close_price") > 0), LOOKBACK_CLOSES
    ).drop("position")


def split_closes(daily: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    """Return the daily rows needed for the 'train' samples and those needed for the 'test' samples.

    The test rows start LOOKBACK_CLOSES closes before the split. They are selected with the same
    window ordering as the features, so both steps share one shuffle and one sort.
    """
    split_key = date_key_value(split_date)
    closes = daily.filter((col("close_price") > 0) & isnotnull("date_id"))
    is_too_old = (
        lead("date_id", LOOKBACK_CLOSES).over(stock_history_window()) < split_key
    )
    test_df = closes.withColumn("is_needed", ~is_too_old.eqNullSafe(True)).filter(
        "is_needed"
    )
    train_df = daily.filter(col("date_id") < split_key)
    return train_df, test_df.select("stock_id", "date_id", "close_price")


def build_price_samples(daily: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Build a sample (PRICE_FEATURES, next close and `split`) for each close with enough history.

    The split is based on the date the target becomes known, so held-out closes cannot leak into
    training. A stock's latest close has no target yet and is assigned to the 'score' split.
    """
    window = stock_history_window()
    close = col("close")
    ma_window = window.rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    moving_avg = avg(close).over(ma_window)
    returns = {days: close / lag(close, days).over(window) - 1 for days in RETURN_DAYS}
    split = (
        when(isnull("next_date_id"), "score")
        .when(col("next_date_id") < date_key_value(split_date), "train")
        .otherwise("test")
    )
    return (
        filter_positive_closes(daily)
        .select(
            "stock_id",
            "date_id",
            "close_price",
            *(value.alias(f"return_{days}") for days, value in returns.items()),
            (moving_avg / close - 1).alias("ma_gap"),
            (stddev_pop(close).over(ma_window) / moving_avg).alias("volatility"),
            lead("date_id").over(window).alias("next_date_id"),
            (lead(close).over(window) / close - 1).alias("next_return"),
            lead("close_price").over(window).alias("actual_close"),
        )
        .filter(isnotnull(f"return_{max(RETURN_DAYS)}"))
        .withColumn("split", split)
    )


def with_news_sentiment(samples: DataFrame, news: DataFrame) -> DataFrame:
    """Add `sentiment`: the mean score of the stock's same-day news, or 0 if there is none."""
    return samples.join(
        aggregate_daily_sentiment(news), ["stock_id", "date_id"], "left"
    ).select(*samples.columns, null_to_zero("average_sentiment").alias("sentiment"))


def add_feature_sequences(samples: DataFrame) -> DataFrame:
    """Add `sequence`: the flattened features of the stock's most recent samples, oldest first.

    The sequence ends with the current sample and is shorter at the start of a stock's history.
    """
    window = stock_history_window().rowsBetween(1 - SEQUENCE_DAYS, 0)
    feature_vectors = collect_list(array(*SENTIMENT_FEATURES)).over(window)
    return samples.withColumn("sequence", flatten(feature_vectors))


def build_all_features(
    daily: DataFrame, news: DataFrame | None, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Build samples with all available features. Spark prunes the columns a model does not read."""
    samples = build_price_samples(daily, split_date)
    return (
        samples
        if news is None
        else add_feature_sequences(with_news_sentiment(samples, news))
    )


def filter_splits(samples: DataFrame, *splits: str) -> DataFrame:
    """Keep the samples in the given `splits` ('train', 'test' or 'score')."""
    return samples.filter(col("split").isin(*splits))
