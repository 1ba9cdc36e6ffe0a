"""Seed, refresh and extend the warehouse dimensions. Existing surrogate keys never change."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, isnull, lit

from marketspark.functions.times import from_date_key, utc_timestamp_lit
from marketspark.operators import dimensions
from marketspark.operators.news import publication_date
from marketspark.plans.facts import adding_dates
from marketspark.session import checkpoint_to_shared_dir
from marketspark.sources.store import Append, Replace, TableStore
from marketspark.sources.table import Table
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_NEWS_SOURCE,
    DIM_SECTOR,
    DIM_STOCK,
    FACT_DAILY_PRICES,
)

log = logging.getLogger(__name__)

# Records rejected by the most recent `seed_dimensions` run.
SKIPPED_COMPANY_RECORDS = Table(
    "skipped_company_records", "seq bigint, symbol string, reason string", key=("seq",)
)


def seed_dimensions(
    store: TableStore, company_records: DataFrame, run_time: datetime | None = None
) -> int:
    """Atomically insert the missing sectors, companies and stocks from `company_records`.

    Returns the number of skipped symbols; the reasons are written to SKIPPED_COMPANY_RECORDS.
    """
    records = checkpoint_to_shared_dir(dimensions.seed_records(company_records))
    skipped = records.filter(isnotnull("reason"))
    new_rows = dimensions.new_listings(
        records.filter(isnull("reason")),
        store.read(DIM_SECTOR),
        store.read(DIM_COMPANY),
        store.read(DIM_STOCK),
        created_at=utc_timestamp_lit(run_time),
    )
    store.publish(
        Append(DIM_SECTOR, new_rows.sectors),
        Append(DIM_COMPANY, new_rows.companies),
        Append(DIM_STOCK, new_rows.stocks),
        Replace(SKIPPED_COMPANY_RECORDS, skipped),
    )
    skipped_count = skipped.count()
    log.info("seeded the dimensions, skipping %d records", skipped_count)
    return skipped_count


def refresh_companies(store: TableStore, company_records: DataFrame) -> DataFrame:
    """Overwrite each company's attributes with its latest crawled values and insert missing sectors.

    Returns the current state of every company, with an `is_changed` flag.
    """
    existing_companies = store.read(DIM_COMPANY)
    sectors = store.read(DIM_SECTOR)
    records = checkpoint_to_shared_dir(
        dimensions.newest_company_records(company_records, store.read(DIM_STOCK))
    )
    added_sectors = dimensions.new_sectors(records, sectors)
    refreshed = dimensions.refreshed_companies(
        existing_companies, records, sectors.unionByName(added_sectors)
    )
    store.publish(Append(DIM_SECTOR, added_sectors), Replace(DIM_COMPANY, refreshed))
    return dimensions.company_changes(
        existing_companies, store.read(DIM_COMPANY), store.read(DIM_SECTOR)
    )


def extend_outlets(store: TableStore, articles: DataFrame) -> DataFrame:
    """Insert the outlets in `articles` that are missing from the news source dimension.

    Returns the full dimension with an `is_new` flag and each outlet's `article_count`.
    """
    article_counts = checkpoint_to_shared_dir(
        articles.groupBy("source").agg(count_distinct("seq").alias("articles"))
    )
    existing_outlets = store.read(DIM_NEWS_SOURCE)
    store.publish(
        Append(
            DIM_NEWS_SOURCE, dimensions.new_outlets(article_counts, existing_outlets)
        )
    )
    outlets = flag_new_rows(existing_outlets, store.read_last_written(DIM_NEWS_SOURCE))
    return outlets.join(
        article_counts, col("source_name") == col("source"), "left"
    ).select(
        "source_name",
        "source_id",
        "source_url",
        "is_new",
        coalesce("articles", lit(0)).alias("article_count"),
    )


def extend_dates(store: TableStore, bars: DataFrame, articles: DataFrame) -> None:
    """Extend the date dimension with the dates in the daily fact table, `bars` and `articles`."""
    date_ids = store.read(FACT_DAILY_PRICES).select("date_id").distinct()
    dates = (
        date_ids.select(from_date_key(col("date_id")))
        .union(bars.select("event_date"))
        .union(articles.select(publication_date()))
    )
    store.publish(adding_dates(store, dates))


def flag_new_rows(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union a dimension's existing and newly inserted rows, adding an `is_new` flag."""
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )
