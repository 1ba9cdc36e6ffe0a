"""Queries for the latest rows per stock, as listed on the detail pages.

Each function processes all the stocks or bars it is given; filter the input to query one symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_first, desc_nulls_last

from marketspark.functions.prices import PRICE_COLUMNS
from marketspark.functions.times import from_date_key
from marketspark.operators import limits
from marketspark.operators.bars import nullify_non_finite_prices
from marketspark.operators.keyed import top_n_per_key


def latest_predictions_order() -> list[Column]:
    """Return the sort order for a stock's stored forecasts, latest first."""
    date_order = [desc("prediction_date"), desc("target_date")]
    return [*date_order, desc_nulls_first("created_at"), desc("id")]


def latest_news_order() -> list[Column]:
    """Return the sort order for a stock's articles: latest first, undated last."""
    return [desc_nulls_last("published_at"), desc_nulls_first("created_at"), desc("id")]


def get_latest_daily_prices(
    daily: DataFrame, stocks: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the latest daily prices for each stock."""
    row_limit = limits.DAILY_PRICES_LIMIT.clamp(limit)
    latest = top_n_per_key(daily, ["stock_id"], [desc("date_id")], row_limit)
    price_date = from_date_key(col("date_id")).alias("price_date")
    return latest.join(stocks, "stock_id").select(
        "symbol", price_date, "position", *PRICE_COLUMNS, "volume"
    )


def get_latest_bars(bars: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the latest one-minute bars for each symbol and event date."""
    row_limit = limits.INTRADAY_BARS_LIMIT.clamp(limit)
    latest = top_n_per_key(
        bars, ["symbol", "event_date"], [desc("window_start")], row_limit
    )
    return nullify_non_finite_prices(latest).select(
        "symbol",
        "event_date",
        "window_start",
        "position",
        "window_end",
        *PRICE_COLUMNS,
        "volume"
    )


def get_latest_predictions(
    predictions: DataFrame, stocks: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the latest stored forecasts for each stock, across all models."""
    row_limit = limits.PREDICTIONS_LIMIT.clamp(limit)
    latest = top_n_per_key(
        predictions, ["stock_id"], latest_predictions_order(), row_limit
    )
    return latest.join(stocks.select("stock_id", "symbol"), "stock_id").select(
        "symbol",
        "position",
        "prediction_date",
        "target_date",
        "predicted_close",
        "confidence",
        "model_name",
        "model_version",
        "created_at",
    )


def get_latest_news(
    news: DataFrame, stocks: DataFrame, sources: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the latest articles for each stock, with their source name."""
    latest = top_n_per_key(
        news, ["stock_id"], latest_news_order(), limits.NEWS_LIMIT.clamp(limit)
    )
    return (
        latest.join(stocks, "stock_id")
        .join(sources, "source_id", "left")
        .select(
            "symbol",
            "position",
            col("source_name").alias("source"),
            "published_at",
            "title",
            "content",
            "url",
            "sentiment_score",
        )
    )
