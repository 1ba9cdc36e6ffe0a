"""Tests that single-symbol lookups match a full scan while reading only a fraction of the data."""

from dataclasses import replace
from datetime import date
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame

from marketspark.operators.ticks import latest_ticks
from marketspark.plans import symbol_pages
from marketspark.plans.backfill import rebuild_bars
from marketspark.plans.prediction import run_predictions
from marketspark.plans.price_load import load_prices
from marketspark.plans.symbol_pages import (
    PageRefresh,
    SymbolPages,
    publish_pages,
    refresh_pages,
)
from marketspark.sources.feeds import MINUTE_BARS, RAW_NEWS, TICKS
from marketspark.sources.layout import PAGE_ROWS
from marketspark.sources.online import BARS, LATEST_PRICES
from marketspark.sources.store import Append, Replace, TableStore
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES
from tests.support import (
    assert_same_rows,
    insert_stock,
    count_written_rows,
    count_scanned_rows,
    values,
)

DAY = date(2025, 3, 7)


def make_hour_of_bars(spark, num_symbols: int) -> DataFrame:
    """Return 60 one-minute bars per symbol, ordered by time."""
    return spark.range(60 * num_symbols).selectExpr(
        f"concat('S', id % {num_symbols}) AS symbol",
        f"timestampadd(MINUTE, id div {num_symbols}, TIMESTAMP_NTZ '{DAY} 03:00') AS window_start",
        "window_start + INTERVAL 1 MINUTE AS window_end",
        f"DATE '{DAY}' AS event_date",
        *(f"id AS {name}" for name in BARS.schema.names[4:]),
    )


def test_refresh_writes_only_changed_days_and_stocks(spark, store, tmp_path):
    def write_prices(date_ids: range, close: int) -> None:
        prices_df = spark.range(date_ids.start * 11, date_ids.stop * 11).selectExpr(
            "id",
            "id % 11 AS stock_id",
            "int(id div 11) AS date_id",
            f"{close} AS close_price",
        )
        store.publish(Replace(FACT_DAILY_PRICES, prices_df.coalesce(1)))

    def refresh_and_count_writes() -> tuple[PageRefresh, int]:
        count_before = count_written_rows(page_store, daily_table)
        return (
            refresh_pages(page_store, store, store),
            count_written_rows(page_store, daily_table) - count_before,
        )

    page_store = TableStore(spark, str(tmp_path / "pages"))
    daily_table = symbol_pages.PageTables.in_buckets(1).daily
    stocks_df = spark.range(10).selectExpr(
        "id AS stock_id", "concat('S', id) AS symbol"
    )
    store.publish(Append(DIM_STOCK, stocks_df))
    write_prices(range(20250101, 20250121), close=1)
    assert refresh_and_count_writes() == (PageRefresh(is_whole=True), 200)

    for close in (2, 3):
        write_prices(range(20250121, 20250122), close)
        assert refresh_and_count_writes() == (
            PageRefresh(False, 0, {"fact_daily_prices": ["20250121"]}),
            10,
        )
    insert_stock(store, 10, "LATE")
    assert refresh_and_count_writes() == (PageRefresh(False, new_stocks=1), 21)
    closes = values(SymbolPages(page_store).all_pages(DAY, days=3), "daily_closes")
    assert closes == [([3, 1, 1],)] * 11

    store.publish(Replace(DIM_STOCK, stocks_df))
    assert refresh_and_count_writes() == (PageRefresh(is_whole=True), 210)


def test_correcting_recent_day_does_not_rewrite_published_history(
    spark, store, tmp_path
):
    def write_prices_and_refresh(date_ids: range, close: int) -> None:
        prices_df = spark.range(
            date_ids.start, date_ids.stop, numPartitions=1
        ).selectExpr(
            "id", "0L AS stock_id", "int(id) AS date_id", f"{close} AS close_price"
        )
        store.publish(Replace(FACT_DAILY_PRICES, prices_df))
        refresh_pages(page_store, store, store)

    page_store = TableStore(spark, str(tmp_path / "pages"))
    insert_stock(store, 0, "S0")
    store.publish(Append(BARS, make_hour_of_bars(spark, 1)))
    write_prices_and_refresh(range(20250301, 20250308), close=1)
    write_prices_and_refresh(range(20250307, 20250308), close=2)
    pages = SymbolPages(page_store)
    assert count_written_rows(page_store, pages.tables.daily) == 7 + 1
    assert pages.page("S0", DAY).first().daily_closes == [2, 1, 1, 1, 1, 1, 1]


def test_page_lookup_skips_most_row_groups_within_bucket_and_date(spark, store):
    bars_df = make_hour_of_bars(spark, 1000)
    publish_pages(store, store, store.read(LATEST_PRICES), bars_df)
    pages = SymbolPages(store)
    lookup_df = pages.rows(pages.tables.bars, "s77", DAY)
    assert count_scanned_rows(lookup_df) <= symbol_pages.ROW_GROUP_ROWS
    assert_same_rows(lookup_df, bars_df.filter("symbol = 'S77'").to(MINUTE_BARS.schema))


def test_clustering_online_bars_enables_data_skipping_by_symbol(spark, store):
    unclustered_table = replace(BARS, name="unclustered", cluster=())
    store.publish(
        *(
            Append(table, make_hour_of_bars(spark, 2000))
            for table in (BARS, unclustered_table)
        )
    )
    lookup_df, full_scan_df = (
        store.read(table).filter("symbol = 'S1500'")
        for table in (BARS, unclustered_table)
    )
    assert (
        count_scanned_rows(lookup_df) <= 2 * PAGE_ROWS
        and count_scanned_rows(full_scan_df) == 120_000
    )
    assert_same_rows(lookup_df, full_scan_df)


def test_bloom_filter_excludes_absent_symbol_within_file_min_max_range(spark, store):
    ticks_df = spark.range(0, 10_000, 2, numPartitions=1).selectExpr(
        "concat('S', id) AS symbol"
    )
    store.publish(Append(LATEST_PRICES, ticks_df))
    latest_df = store.read(LATEST_PRICES)
    assert count_scanned_rows(latest_df.filter("symbol = 'S5001'")) == 0
    assert latest_df.filter("symbol = 'S5002'").count() == 1
    probe_sql = f"parquet_bloom_probe('{urlparse(latest_df.inputFiles()[0]).path}', 'symbol', 'S5001')"
    assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe_sql}").fetchall() == [
        (True,)
    ]


def test_raises_if_pages_are_not_published(store):
    with pytest.raises(FileNotFoundError):
        SymbolPages(store)
