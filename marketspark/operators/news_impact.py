"""As-of joins between news and the surrounding prices.

Each join unions the query rows with the price rows and computes running values over a sorted
window, so the cost scales with the sum of articles and prices rather than their product.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from marketspark.functions.prices import null_to_zero, percent_change
from marketspark.functions.times import minute_interval, tumbling_window_start
from marketspark.operators.news import explode_tagged_symbols
from marketspark.operators.ticks import filter_positive_price
from marketspark.session import broadcast_if_small, checkpoint_to_shared_dir

REACTION_MINUTES = 30


def aggregate_daily_sentiment(news: DataFrame) -> DataFrame:
    """Return the article count and mean stored sentiment score per stock and day."""
    score = col("sentiment_score")
    return (
        news.dropna(subset=["stock_id", "date_id"])
        .groupBy("stock_id", "date_id")
        .agg(
            count("*").alias("article_count"),
            try_divide(F.sum(score).cast("double"), count(score)).alias(
                "average_sentiment"
            ),
        )
    )


def join_sentiment_to_next_move(news: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Join daily sentiment to the return from the last close as of that day to the next close."""
    closes = daily_prices.filter(col("close_price") > 0).select(
        "stock_id", "date_id", "close_price"
    )
    timeline = aggregate_daily_sentiment(news).unionByName(
        closes, allowMissingColumns=True
    )

    # Each stock has at most two rows per calendar day: the close, then the sentiment row.
    stock_window = Window.partitionBy("stock_id").orderBy(
        "date_id", isnull("close_price")
    )
    offset_exprs = {
        "base_close": "lag(close_price)",
        "next_date_id": "lead(nvl2(close_price, date_id, NULL))",
        "next_close": "lead(close_price)",
    }
    next_return = (
        col("next_close").cast("double") / col("base_close").cast("double") - 1
    )
    return (
        timeline.withColumns(
            {
                name: F.expr(f"{expr} IGNORE NULLS").over(stock_window)
                for name, expr in offset_exprs.items()
            }
        )
        .filter(isnotnull("article_count"))
        .drop("close_price")
        .withColumn("next_return", next_return)
    )


def compute_price_reactions(
    articles: DataFrame,
    ticks: DataFrame,
    stocks: DataFrame,
    span_minutes: int = REACTION_MINUTES,
) -> DataFrame:
    """Summarize trading in the `span_minutes` after publication, per article and tagged stock.

    Articles without a publication time are skipped.
    """
    mentions = checkpoint_to_shared_dir(
        explode_tagged_symbols(articles.filter(isnotnull("published_at")))
        .select("seq", "symbol", "published_at")
        .distinct()
        .join(stocks, "symbol", "left_semi")
    )
    start = col("published_at")
    boundaries = posexplode(array(start, start + minute_interval(span_minutes)))
    queries = mentions.select("seq", "symbol", boundaries.alias("is_end", "event_time"))

    def value_at(is_end: int, name: str) -> Column:
        return F.max(when(col("is_end") == is_end, col(name)))

    tick_count = value_at(1, "tick_count") - value_at(0, "tick_count")
    return (
        join_trading_totals_as_of(queries, filter_positive_price(ticks))
        .groupBy("seq", "symbol")
        .agg(
            value_at(0, "price").alias("price_before"),
            when(tick_count > 0, value_at(1, "price")).alias("price_after"),
            tick_count.alias("tick_count"),
            (value_at(1, "volume") - value_at(0, "volume"))
            .try_cast("bigint")
            .alias("volume"),
        )
        .withColumn(
            "change_percent", percent_change(col("price_before"), col("price_after"))
        )
    )


def join_trading_totals_as_of(queries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the last `price` and cumulative `tick_count` and `volume` as of each (symbol, event_time).

    Minutes before a query are pre-aggregated to one row each, so a symbol's window partition is
    bounded by the time range, regardless of tick and query counts. Individual timestamps are only
    resolved within a query's own minute, and each such minute is a separate window partition.
    """
    minute = tumbling_window_start("event_time", "1 minute")
    bucketed_queries = queries.withColumn("minute", minute)
    bucketed_ticks = ticks.withColumn("minute", minute)
    minute_key = ["symbol", "minute"]
    timestamp_key = ["symbol", "minute", "event_time"]
    query_minutes = bucketed_queries.groupBy(*minute_key).agg(
        F.max("event_time").alias("last_asked")
    )

    def tick_aggregates(order: Column) -> list[Column]:
        return [
            max_by("price", order).alias("price"),
            count("*").alias("tick_count"),
            # Cumulative volume can overflow 64 bits even if no half-hour window does.
            F.sum(col("volume").cast("decimal(19,0)")).alias("volume"),
        ]

    prior_totals = _add_running_totals(
        query_minutes.select(*minute_key),
        bucketed_ticks.groupBy(*minute_key).agg(
            *tick_aggregates(struct("event_time", "seq"))
        ),
        Window.partitionBy("symbol").orderBy("minute", isnotnull("tick_count")),
    )
    in_minute_totals = _add_running_totals(
        bucketed_queries.select(*timestamp_key).distinct(),
        bucketed_ticks.join(broadcast_if_small(query_minutes), minute_key)
        .filter(col("event_time") <= col("last_asked"))
        .groupBy(*timestamp_key)
        .agg(*tick_aggregates(col("seq"))),
        Window.partitionBy(*minute_key).orderBy("event_time", isnull("tick_count")),
    )
    return (
        bucketed_queries.join(prior_totals.toDF(*minute_key, "before"), minute_key)
        .join(in_minute_totals.toDF(*timestamp_key, "in_minute"), timestamp_key)
        .select(
            *queries.columns,
            coalesce("in_minute.price", "before.price").alias("price"),
            (col("before.tick_count") + col("in_minute.tick_count")).alias(
                "tick_count"
            ),
            (col("before.volume") + col("in_minute.volume")).alias("volume"),
        )
    )


def _add_running_totals(
    queries: DataFrame, totals: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add a `running` struct that accumulates the `totals` preceding each query row in `window`."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = struct(
        last("price", ignorenulls=True).over(running_window).alias("price"),
        null_to_zero(F.sum("tick_count").over(running_window)).alias("tick_count"),
        null_to_zero(F.sum("volume").over(running_window)).alias("volume"),
    )
    return (
        queries.unionByName(totals, allowMissingColumns=True)
        .withColumn("running", running_totals)
        .filter(isnull("tick_count"))
        .select(*queries.columns, "running")
    )
