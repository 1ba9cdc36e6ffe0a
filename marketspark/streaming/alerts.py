"""Streaming alerts for daily price limit breaches and new articles about listed stocks."""

from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.prices import CEILING_FACTOR, FLOOR_FACTOR
from marketspark.functions.text import MARKET_LEXICON, Lexicon
from marketspark.operators.keyed import first_per_key
from marketspark.operators.news import explode_tagged_symbols, add_sentiment
from marketspark.operators.skew import lookup_join
from marketspark.operators.ticks import filter_finite_price
from marketspark.session import checkpoint_to_shared_dir
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table, partition_by_hash
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES
from marketspark.streaming.target import StreamTarget

_BREACH_KEY = ("symbol", "event_date", "side")


def _merge_breaches(parts: DataFrame) -> DataFrame:
    is_ceiling = col("side") == "ceiling"
    extreme_price = when(is_ceiling, F.max("extreme_price")).otherwise(
        F.min("extreme_price")
    )
    return parts.groupBy(*_BREACH_KEY).agg(
        min_by("ref_price", "first_seq").alias("ref_price"),
        F.sum("breach_count").alias("breach_count"),
        F.min("first_seq").alias("first_seq"),
        extreme_price.alias("extreme_price"),
    )


PRICE_LIMIT_ALERTS = Table(
    "price_limit_alerts",
    """symbol string, event_date date, side string, ref_price decimal(18,4), breach_count bigint,
    first_seq bigint, extreme_price double""",
    key=_BREACH_KEY,
    day="event_date",
    combine=_merge_breaches,
)


def watch_price_limits(
    ticks: DataFrame, target: StreamTarget, warehouse: TableStore
) -> StreamingQuery:
    """Upsert one price limit breach alert per symbol, producer-local date and side.

    Limits are derived from each stock's latest positive close. These reference prices are cached
    and recomputed on the first batch after the stock dimension or the daily prices change.
    """

    @lru_cache(maxsize=1)
    def load_ref_prices(cache_key: tuple[str, ...]) -> DataFrame:
        return checkpoint_to_shared_dir(
            warehouse.read(FACT_DAILY_PRICES)
            .filter(col("close_price") > 0)
            .groupBy("stock_id")
            .agg(max_by("close_price", "date_id").alias("ref_price"))
            .join(warehouse.read(DIM_STOCK), "stock_id")
            .select("symbol", "ref_price")
        )

    price = col("price")
    ref_price = col("ref_price").cast("double")
    is_above = price > ref_price * CEILING_FACTOR
    is_below = price < ref_price * FLOOR_FACTOR

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        warehouse.refresh()
        ref_prices = load_ref_prices(
            warehouse.folders(DIM_STOCK) + warehouse.folders(FACT_DAILY_PRICES)
        )
        breaches = lookup_join(batch_df, ref_prices, "symbol", "seq").filter(
            is_above | is_below
        )
        alert_columns = {
            "side": when(is_above, "ceiling").otherwise("floor"),
            "breach_count": lit(1),
            "first_seq": col("seq"),
            "extreme_price": price,
        }
        return _merge_breaches(breaches.withColumns(alert_columns))

    valid_ticks = filter_finite_price(ticks).select(
        "symbol", "event_date", "seq", "price"
    )
    return target.keep(PRICE_LIMIT_ALERTS, valid_ticks, build_alerts)


_NEWS_ALERT_KEY = ("symbol", "url")

NEWS_ALERTS = Table(
    "news_alerts",
    """symbol string, url string, seq bigint, source string, published_at timestamp_ntz,
    title string, sentiment_score decimal(4,3)""",
    key=_NEWS_ALERT_KEY,
    slot=partition_by_hash("url", 16),
    combine=partial(first_per_key, key=_NEWS_ALERT_KEY),
)


def raise_news_alerts(
    articles: DataFrame,
    target: StreamTarget,
    warehouse: TableStore,
    lexicon: Lexicon = MARKET_LEXICON,
) -> StreamingQuery:
    """Write one sentiment-scored alert per listed symbol and URL, from the pair's first crawl.

    Later crawls of the same pair are ignored. The stock dimension is reloaded for each batch.
    """
    scored_articles = add_sentiment(articles.filter(isnotnull("url")), lexicon)
    mentions = explode_tagged_symbols(scored_articles).select(*NEWS_ALERTS.schema.names)

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        warehouse.refresh()
        first_mentions = first_per_key(batch_df, _NEWS_ALERT_KEY)
        return lookup_join(
            first_mentions, warehouse.read(DIM_STOCK), "symbol", "url", "left_semi"
        )

    return target.keep(NEWS_ALERTS, mentions, build_alerts)
