"""Load previews, reconciliation, and coverage and freshness reports for the warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from marketspark.functions.prices import null_to_zero, total
from marketspark.functions.symbols import extract_tag_symbols
from marketspark.functions.times import to_date_key, from_date_key
from marketspark.operators.merge import find_new_rows
from marketspark.operators.price_facts import daily_candles, listed

# Maximum number of articles that the dashboard shows per stock.
SHOWN_ARTICLES = 8


def summarize_symbol_workload(
    symbols: Sequence[str], stocks: DataFrame, bars: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return the stock id, bar count and close count of each configured symbol."""
    indexed_symbols = posexplode(lit(list(symbols)).cast("array<string>")).alias(
        "index", "symbol"
    )
    universe = stocks.sparkSession.range(1).select(indexed_symbols)
    is_configured = col("symbol").isin(list(symbols))
    configured_stocks = stocks.filter(is_configured).select("symbol", "stock_id")
    bar_counts = (
        bars.filter(is_configured).groupBy("symbol").agg(count("*").alias("bars"))
    )
    close_counts = (
        daily.join(configured_stocks, "stock_id")
        .groupBy("symbol")
        .agg(count("close_price").alias("closes"))
    )
    return (
        universe.join(configured_stocks, "symbol", "left")
        .join(bar_counts, "symbol", "left")
        .join(close_counts, "symbol", "left")
        .select(
            "symbol",
            (col("index") + 1).alias("position"),
            "stock_id",
            null_to_zero("bars").alias("bar_count"),
            null_to_zero("closes").alias("close_count"),
        )
    )


def preview_price_load(
    bars: DataFrame, stocks: DataFrame, daily: DataFrame
) -> DataFrame:
    """Count the rows that loading `bars` would insert, update and skip, per event date."""
    stored_keys = _filter_to_bar_dates(bars, daily).select(
        "stock_id", "date_id", lit(True).alias("stored")
    )
    is_listed = isnotnull("stock_id")
    is_stored = isnotnull("stored")
    stock_count = stocks.agg(count("*")).scalar()
    return (
        daily_candles(bars, stocks)
        .join(stored_keys, ["stock_id", "date_id"], "left")
        .groupBy("event_date")
        .agg(
            count_if(is_listed).alias("loaded_symbols"),
            total(when(is_listed, col("bar_count"))).alias("intraday_rows"),
            count_if(is_stored).alias("daily_updated"),
            count_if(is_listed & ~is_stored).alias("daily_inserted"),
            count_if(~is_listed).alias("unknown_symbols"),
            total(when(~is_listed, col("bar_count"))).alias("skipped_bars"),
        )
        .withColumn("stocks_without_bars", stock_count - col("loaded_symbols"))
    )


def reconcile_daily(bars: DataFrame, stocks: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare listed stocks' close and volume between `bars` and `daily`, on dates with bars."""
    bar_values = listed(daily_candles(bars, stocks)).select(
        "symbol", "date_id", struct("close_price", "volume").alias("bars")
    )
    stored_values = (
        _filter_to_bar_dates(bars, daily)
        .join(stocks, "stock_id")
        .select("symbol", "date_id", struct("close_price", "volume").alias("stored"))
    )
    status = (
        when(isnull("stored"), "not_loaded")
        .when(isnull("bars"), "no_bars")
        .when(col("bars") == col("stored"), "equal")
        .otherwise("different")
    )
    return bar_values.join(stored_values, ["symbol", "date_id"], "full").select(
        "symbol",
        from_date_key(col("date_id")).alias("price_date"),
        col("bars.close_price").alias("bar_close"),
        col("bars.volume").alias("bar_volume"),
        col("stored.close_price").alias("stored_close"),
        col("stored.volume").alias("stored_volume"),
        status.alias("status"),
    )


def _filter_to_bar_dates(bars: DataFrame, daily: DataFrame) -> DataFrame:
    dates = (
        bars.select("event_date")
        .distinct()
        .select(to_date_key("event_date").alias("date_id"))
    )
    # Safe to broadcast: one key per calendar day is only kilobytes for a century of bars.
    return daily.join(broadcast(dates), "date_id", "left_semi")


def find_unlisted_symbols(
    ticks: DataFrame, bars: DataFrame, articles: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Find each feed's symbols missing from the stock dimension, with row count and date range."""
    tags = articles.select(
        "seq", "crawl_date", explode(extract_tag_symbols()).alias("symbol")
    ).distinct()
    feeds = {
        "ticks": (ticks, "event_date"),
        "bars": (bars, "event_date"),
        "news": (tags, "crawl_date"),
    }
    usage_by_feed = [
        df.groupBy(lit(feed_name).alias("origin"), "symbol").agg(
            count("*").alias("row_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
        for feed_name, (df, date_column) in feeds.items()
    ]
    symbol_usage = reduce(DataFrame.unionByName, usage_by_feed)
    return find_new_rows(symbol_usage, stocks, ["symbol"]).select(*symbol_usage.columns)


def find_stale_stocks(stocks: DataFrame, daily: DataFrame) -> DataFrame:
    """Find stocks with no close on the fact table's latest date, with their lag in days."""
    last_close_date_id = F.max(when(isnotnull("close_price"), col("date_id")))
    last_close_dates = daily.groupBy("stock_id").agg(
        from_date_key(last_close_date_id).alias("last_close_date"),
        lit(True).alias("has_rows"),
    )
    latest_date = daily.agg(from_date_key(F.max("date_id"))).scalar()
    status = (
        when(isnull("has_rows"), "no_rows")
        .when(isnull("last_close_date"), "no_closes")
        .otherwise("outdated")
    )
    return (
        stocks.join(last_close_dates, "stock_id", "left")
        .select("symbol", status.alias("status"), "last_close_date")
        .withColumn("days_behind", datediff(latest_date, "last_close_date"))
        .filter(~col("days_behind").eqNullSafe(0))
    )


def summarize_news_coverage(news: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each stock's article count, source count and latest publication time."""
    counts = news.groupBy("stock_id").agg(
        count("*").alias("articles"),
        count_distinct("source_id").alias("outlets"),
        F.max("published_at").alias("last_published_at"),
    )
    return stocks.join(counts, "stock_id", "left").select(
        "symbol",
        null_to_zero("articles").alias("article_count"),
        least(null_to_zero("articles"), lit(SHOWN_ARTICLES))
        .cast("int")
        .alias("shown_count"),
        null_to_zero("outlets").alias("source_count"),
        "last_published_at",
    )
