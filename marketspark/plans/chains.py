"""Multi-step pipelines. Every step is idempotent, so an interrupted pipeline can be rerun."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketspark.functions.symbols import optional_isin
from marketspark.functions.times import from_date_key
from marketspark.operators.bars import build_minute_bars
from marketspark.operators.indicators import INDICATOR_NAMES
from marketspark.operators.listings import join_company_details
from marketspark.operators.messages import (
    get_accepted_ticks,
    deduplicate_messages,
    get_rejected_messages,
)
from marketspark.operators.news import enrich_articles
from marketspark.operators.quality import WAREHOUSE_RULES, add_failed_rules
from marketspark.operators.rankings import rank_latest_day
from marketspark.plans.backfill import plan_bar_overwrite
from marketspark.plans.dimension_load import seed_dimensions, flag_new_rows
from marketspark.plans.news_load import NewsLoad, load_news, store_articles
from marketspark.plans.prediction import run_predictions
from marketspark.plans.price_load import PriceLoad, load_prices
from marketspark.plans.upkeep import check_warehouse, refresh_indicators
from marketspark.session import cached
from marketspark.sources.online import ARTICLES, BARS, REJECTED_MESSAGES
from marketspark.sources.store import TableStore, get_partition_values
from marketspark.sources.upserts import upserting
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_TECHNICAL_INDICATORS,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NewsChain:
    """Result of a news pipeline run."""

    stored_articles: int
    load: NewsLoad


@dataclass(frozen=True)
class StarRefresh:
    """Result of a star schema refresh. `rows` holds the loaded rows with indicators and failed rules."""

    listed_stocks: int
    load: PriceLoad
    rows: DataFrame = field(repr=False)


def run_news_pipeline(
    store: TableStore,
    online_store: TableStore,
    crawled_articles: DataFrame,
    crawl_dates: Collection[date] | None = None,
    run_time: datetime | None = None,
) -> NewsChain:
    """Clean and tag crawled articles, write them to `online_store`, and load from there into `store`.

    Without `crawl_dates`, all stored articles are loaded, which also backfills older articles for
    newly listed stocks. The scheduled news load only processes dates that have changed.
    """
    crawled_articles = crawled_articles.filter(optional_isin("crawl_date", crawl_dates))
    stored_count = store_articles(
        online_store, enrich_articles(crawled_articles, store.read(DIM_STOCK))
    )
    store.refresh()
    articles = online_store.read(ARTICLES, crawl_dates)
    return NewsChain(stored_count, load_news(store, articles, run_time=run_time))


def refresh_star_schema(
    store: TableStore,
    company_records: DataFrame,
    bars: DataFrame,
    dates: Collection[date] | None = None,
    run_time: datetime | None = None,
) -> StarRefresh:
    """Insert newly crawled stocks, load daily prices, refresh indicators and run quality checks."""
    existing_stocks = store.read(DIM_STOCK)
    seed_dimensions(store, company_records, run_time)
    new_stocks = store.read_last_written(DIM_STOCK)
    stocks = flag_new_rows(existing_stocks, new_stocks).withColumnRenamed(
        "is_new", "is_new_stock"
    )

    load_result = load_prices(
        store, bars, dates, run_time=run_time, with_intraday=False
    )
    loaded_rows = load_result.daily.filter(col("action") != "kept")
    min_date_id, min_date = loaded_rows.agg(
        F.min("date_id"), from_date_key(F.min("date_id"))
    ).first()
    if not store.holds(FACT_TECHNICAL_INDICATORS):
        refresh_indicators(store, run_time=run_time)
    elif min_date:
        refresh_indicators(store, min_date, run_time)
    check_warehouse(store)

    indicators = (
        store.read(FACT_TECHNICAL_INDICATORS)
        .filter(col("date_id") >= min_date_id)
        .groupBy(*FACT_DAILY_PRICES.key)
        .pivot("indicator_name", list(INDICATOR_NAMES))
        .max("indicator_value")
    )
    rows = (
        add_failed_rules(loaded_rows, WAREHOUSE_RULES[FACT_DAILY_PRICES.name])
        .join(indicators, list(FACT_DAILY_PRICES.key), "left")
        .join(stocks.select("stock_id", "symbol", "is_new_stock"), "stock_id")
    )
    result = StarRefresh(new_stocks.count(), load_result, rows)
    log.info("%s", result)
    return result


def run_end_of_day(
    store: TableStore, bars: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Load `bars` into the daily fact table, run quality checks, and forecast from the new closes.

    A failed load raises before any forecast is written. Quality check failures are reported but
    do not block the run. Returns the forecasts.
    """
    load_prices(store, bars, run_time=run_time, with_intraday=False)
    check_warehouse(store, [FACT_DAILY_PRICES.name])
    return run_predictions(store, run_time=run_time)


def run_top_movers_pipeline(
    store: TableStore,
    messages: DataFrame,
    top_n: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate tick messages into bars and daily prices, and rank the latest day's top movers.

    `messages` must be complete for every minute they cover, because those bars are rebuilt.
    """
    stocks = store.read(DIM_STOCK)
    with cached(deduplicate_messages(messages)) as parsed:
        ticks = get_accepted_ticks(parsed)
        bars = build_minute_bars(ticks).join(stocks, "symbol", "left_semi")
        quarantine_upsert = upserting(
            store, REJECTED_MESSAGES, get_rejected_messages(parsed)
        )
        store.publish(quarantine_upsert, *plan_bar_overwrite(store, bars))
        dates = get_partition_values(ticks, "event_date")

    load_prices(
        store, store.read_days(BARS, dates), run_time=run_time, with_intraday=False
    )

    daily_prices = store.read(FACT_DAILY_PRICES)
    stock_details = join_company_details(stocks, store.read(DIM_COMPANY))
    gainers, losers = (
        rank_latest_day(daily_prices, stock_details, side, top_n).withColumn(
            "side", lit(side)
        )
        for side in ("gainers", "losers")
    )
    detail_cols = [name for name in gainers.columns if name not in ("side", "position")]
    return gainers.unionByName(losers).select("side", "position", *detail_cols)
