"""Serving tables that return a single symbol's page without a full scan or a join.

Every table includes the symbol column, is bucketed by its checksum, and is clustered by it in small
row groups. A request opens one partition per table and reads one or two row groups from each file
in it. A hot symbol increases the number of files in its bucket, not their size.
"""

import math
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from marketspark.functions.symbols import optional_isin
from marketspark.functions.times import to_date_key, date_key_value
from marketspark.operators import limits
from marketspark.operators.bars import nullify_non_finite_prices
from marketspark.operators.board import PLACEHOLDER_SOURCE
from marketspark.operators.history import latest_news_order, latest_predictions_order
from marketspark.operators.keyed import top_n, top_n_per_key
from marketspark.operators.listings import join_company_details
from marketspark.session import (
    ObservedMetrics,
    broadcast_if_small,
    checkpoint_to_shared_dir,
    run_in_parallel,
    create_small_df,
)
from marketspark.sources.feeds import MINUTE_BARS
from marketspark.sources.online import BARS, LATEST_PRICES
from marketspark.sources.store import Append, Change, Replace, TableStore
from marketspark.sources.table import Table
from marketspark.sources.upserts import build_copy_on_write_append, files_of
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
)

SYMBOLS_PER_BUCKET = 128
MAX_BUCKETS = 1000
ROW_GROUP_ROWS = 2048

# Number of most recent dates with bars that are still expected to receive late ticks.
OPEN_DATES = 7

PAGE_FACTS = (FACT_DAILY_PRICES, FACT_PREDICTIONS, FACT_NEWS)

PAGE_LAYOUT = Table(
    "page_layout",
    "buckets int, warehouse string, online string, warehouse_version bigint, online_version bigint",
)
PAGE_STOCKS = Table("page_stocks", "stock_id bigint, symbol string")

_QUOTE_SCHEMA = (
    "name string, price double, volume bigint, event_time timestamp_ntz, source string"
)


class PageTables(NamedTuple):
    """The serving tables. Bars are partitioned by date as well as by bucket."""

    quotes: Table
    bars: Table
    daily: Table
    predictions: Table
    news: Table

    @classmethod
    def in_buckets(cls, num_buckets: int) -> Self:
        def bucket_key() -> Column:
            return crc32(col("symbol").cast("binary")) % num_buckets

        def date_bucket_key() -> Column:
            return to_date_key("event_date").cast("bigint") * MAX_BUCKETS + bucket_key()

        def build_table(
            name: str, schema: str, *sort_columns: str, day: str | None = None
        ) -> Table:
            layout = {
                "cluster": ("symbol", *sort_columns),
                "group_rows": ROW_GROUP_ROWS,
            }
            return Table(
                name,
                schema,
                day=day,
                slot=date_bucket_key if day else bucket_key,
                **layout,
            )

        return cls(
            build_table("page_quotes", f"symbol string, {_QUOTE_SCHEMA}"),
            build_table(
                "page_bars", MINUTE_BARS.columns, "window_start", day="event_date"
            ),
            build_table(
                "page_daily", f"symbol string, {FACT_DAILY_PRICES.columns}", "date_id"
            ),
            build_table(
                "page_predictions", f"symbol string, {FACT_PREDICTIONS.columns}"
            ),
            build_table(
                "page_news", f"symbol string, {FACT_NEWS.columns}", "published_at"
            ),
        )

    @property
    def of_facts(self) -> dict[Table, Table]:
        """Mapping from each fact table in PAGE_FACTS to its serving table."""
        return dict(zip(PAGE_FACTS, (self.daily, self.predictions, self.news)))


class SourceVersions(NamedTuple):
    """Paths and versions of the source stores that the serving tables were last built from."""

    warehouse: str | None = None
    online: str | None = None
    warehouse_version: int = 0
    online_version: int = 0


@dataclass(frozen=True)
class PageRefresh:
    """Scope of a refresh: a full rebuild, or the `new_stocks` count and changed `days` per table."""

    is_whole: bool
    new_stocks: int = 0
    days: dict[str, list[str]] = field(default_factory=dict)


def publish_pages(
    pages: TableStore,
    warehouse: TableStore,
    latest_prices: DataFrame,
    bars: DataFrame,
    dates: Collection[date] | None = None,
    sources: SourceVersions = SourceVersions(),
    open_dates: Collection[date] = (),
) -> None:
    """Write the serving tables for all symbols to `pages` and publish them atomically.

    If `dates` is given, only the bars for those event dates are overwritten. Otherwise, the bucket
    count is recomputed from the number of symbols. If `sources` is given, the next refresh resumes
    from those versions. Daily prices for `open_dates` are written to separate files so that
    correcting them does not rewrite the full history.
    """
    quotes, num_buckets = _build_quotes(warehouse, latest_prices)
    if dates is not None and pages.holds(PAGE_LAYOUT):
        num_buckets = pages.read(PAGE_LAYOUT).first().buckets
    tables = PageTables.in_buckets(num_buckets)
    stocks = broadcast_if_small(warehouse.read(DIM_STOCK).to(PAGE_STOCKS.schema))
    fact_changes = (
        _plan_fact_overwrite(
            pages, table, warehouse.read(fact).join(stocks, "stock_id"), isolated_dates
        )
        for (fact, table), isolated_dates in zip(
            tables.of_facts.items(), (open_dates, (), ())
        )
    )
    pages.publish(
        *fact_changes,
        _plan_bars_overwrite(
            pages, tables, bars.filter(optional_isin("event_date", dates)), dates
        ),
        *_plan_lookup_overwrites(pages, num_buckets, quotes, stocks, sources),
    )


def refresh_pages(
    pages: TableStore, warehouse: TableStore, online: TableStore
) -> PageRefresh:
    """Incrementally refresh the serving tables from the warehouse and online stores.

    New days of a fact table are appended, and a corrected day rewrites only the files containing
    it. Bars are overwritten per changed date, and quotes in full. All changes are published
    atomically with the source versions, so an interrupted refresh is safe to rerun.

    Falls back to a full rebuild if the pages were built from different stores, if a stock's symbol
    was changed or removed, or if the symbols now need more than twice as many buckets.
    """
    for store in (pages, warehouse, online):
        store.refresh()
    current = SourceVersions(
        warehouse.root, online.root, warehouse.version, online.version
    )
    latest_prices = online.read(LATEST_PRICES)
    listed_stocks = warehouse.read(DIM_STOCK).to(PAGE_STOCKS.schema)

    def rebuild_all() -> PageRefresh:
        open_dates = list(
            map(date.fromisoformat, online.days_changed_since(0, BARS)[-OPEN_DATES:])
        )
        publish_pages(
            pages,
            warehouse,
            latest_prices,
            online.read(BARS),
            sources=current,
            open_dates=open_dates,
        )
        return PageRefresh(is_whole=True)

    num_buckets, *sources = pages.read(PAGE_LAYOUT).first() or [0]
    previous = SourceVersions(*sources)
    published_stocks = pages.read(PAGE_STOCKS)
    if (previous.warehouse, previous.online) != (current.warehouse, current.online):
        return rebuild_all()
    quotes, required_buckets = _build_quotes(warehouse, latest_prices)
    if (
        required_buckets > 2 * num_buckets
        or not published_stocks.subtract(listed_stocks).isEmpty()
    ):
        return rebuild_all()

    tables = PageTables.in_buckets(num_buckets)
    stocks = broadcast_if_small(listed_stocks)
    new_stocks = broadcast_if_small(listed_stocks.subtract(published_stocks))
    num_new_stocks, min_new_id = new_stocks.agg(count("*"), F.min("stock_id")).first()
    changed_days = {
        fact: warehouse.days_changed_since(previous.warehouse_version, fact)
        for fact in PAGE_FACTS
    }
    changed_days[BARS] = online.days_changed_since(previous.online_version, BARS)

    def plan_fact_update(fact: Table, table: Table) -> Change:
        if not pages.holds(table):
            return build_copy_on_write_append(
                pages, table, warehouse.read(fact).join(stocks, "stock_id")
            )
        is_changed = optional_isin(fact.day, changed_days[fact])
        is_unchanged = isnull(fact.day) | ~is_changed
        updates_df = warehouse.read(fact, changed_days[fact]).join(stocks, "stock_id")
        if num_new_stocks:
            # Facts may predate their stock's listing. New IDs are high, so this filter prunes files.
            backfill_df = warehouse.read(fact).filter(
                is_unchanged & (col("stock_id") >= min_new_id)
            )
            updates_df = updates_df.unionByName(
                backfill_df.join(new_stocks, "stock_id")
            )
        existing_df = pages.read_pieces(
            table, pages.pieces_of(table, pages.pieces(table))
        )
        stale_files = files_of(existing_df.filter(is_changed))
        return build_copy_on_write_append(
            pages, table, updates_df, stale_files, lambda df: df.filter(is_unchanged)
        )

    tasks = [
        partial(plan_fact_update, fact, table)
        for fact, table in tables.of_facts.items()
        if changed_days[fact] or num_new_stocks or not pages.holds(table)
    ]
    bar_dates = list(map(date.fromisoformat, changed_days[BARS]))
    pages.publish(
        *run_in_parallel(pages.spark, tasks),
        _plan_bars_overwrite(
            pages, tables, online.read_days(BARS, bar_dates), bar_dates
        ),
        *_plan_lookup_overwrites(pages, num_buckets, quotes, stocks, current),
    )
    return PageRefresh(
        False,
        num_new_stocks,
        {table.name: days for table, days in changed_days.items() if days},
    )


def _build_quotes(
    warehouse: TableStore, latest_prices: DataFrame
) -> tuple[DataFrame, int]:
    """Return one quote per symbol that is listed or has ticks, and the required bucket count."""
    listings = join_company_details(
        warehouse.read(DIM_STOCK), warehouse.read(DIM_COMPANY)
    )
    source = when(isnull("seq"), PLACEHOLDER_SOURCE).otherwise(col("source"))
    quotes = listings.join(latest_prices, "symbol", "full").withColumn("source", source)
    metrics = ObservedMetrics()
    quotes = checkpoint_to_shared_dir(metrics.taken_from(quotes, n=count("*")))
    return quotes, min(math.ceil(metrics["n"] / SYMBOLS_PER_BUCKET) or 1, MAX_BUCKETS)


def _plan_fact_overwrite(
    pages: TableStore, table: Table, df: DataFrame, isolated_dates: Collection[date]
) -> Change:
    """Plan a full overwrite of `table` with `df`, writing `isolated_dates` to separate files."""
    if not isolated_dates:
        return Replace(table, df, list(pages.pieces(table)))
    is_isolated = optional_isin("date_id", list(map(date_key_value, isolated_dates)))
    # Spark would write both parts from the same tasks if they were shuffled by the same key.
    isolated_df = df.filter(is_isolated).repartition(table.slot().cast("string"))
    cleared_partitions = {partition: [] for partition in pages.pieces(table)}
    return Append(
        table,
        df.filter(isnull("date_id") | ~is_isolated),
        cleared_partitions,
        isolated_df,
    )


def _plan_bars_overwrite(
    pages: TableStore,
    tables: PageTables,
    bars: DataFrame,
    dates: Collection[date] | None,
) -> Replace:
    """Plan an overwrite of the bars for the given event `dates`, or for all dates if None."""
    partitions = list(pages.pieces(tables.bars))
    if dates is not None:
        date_keys = set(map(date_key_value, dates))
        partitions = [
            partition
            for partition in partitions
            if int(partition) // MAX_BUCKETS in date_keys
        ]
    return Replace(tables.bars, nullify_non_finite_prices(bars), partitions)


def _plan_lookup_overwrites(
    pages: TableStore,
    num_buckets: int,
    quotes: DataFrame,
    stocks: DataFrame,
    sources: SourceVersions,
) -> list[Replace]:
    """Plan overwrites of the lookup tables, which have at most one row per symbol."""
    quotes_table = PageTables.in_buckets(num_buckets).quotes
    return [
        Replace(quotes_table, quotes, list(pages.pieces(quotes_table))),
        Replace(PAGE_STOCKS, stocks),
        Replace(
            PAGE_LAYOUT,
            create_small_df(
                pages.spark, [(num_buckets, *sources)], PAGE_LAYOUT.columns
            ),
        ),
    ]


class SymbolPages:
    """Serves page requests from a snapshot of the serving tables taken at construction time."""

    def __init__(self, pages: TableStore) -> None:
        self._store = TableStore(pages.spark, pages.root)
        if not self._store.holds(PAGE_LAYOUT):
            raise FileNotFoundError(f"no pages have been published at {pages.root}")
        self._buckets = self._store.read(PAGE_LAYOUT).first().buckets
        self.tables = PageTables.in_buckets(self._buckets)

    def rows(self, table: Table, symbol: str, day: date) -> DataFrame:
        """Return a serving table's rows for `symbol` (case-insensitive). `day` only filters bars."""
        partition = zlib.crc32(symbol.upper().encode()) % self._buckets
        if table.day:
            partition += date_key_value(day) * MAX_BUCKETS
        return self._store.read(table, [partition]).filter(
            col("symbol") == symbol.upper()
        )

    def page(
        self,
        symbol: str,
        day: date,
        bars: int | None = None,
        days: int | None = None,
        forecasts: int | None = None,
        headlines: int | None = None,
    ) -> DataFrame:
        """Return a symbol's page as one row: company, latest price and four lists, newest first.

        List lengths are clamped to their limits. A symbol without ticks gets a placeholder quote,
        and an unknown symbol also gets empty lists.
        """
        subqueries = [
            self.rows(self.tables.quotes, symbol, day).select(struct("*")).scalar()
        ]
        for table, order_by, length, agg_expr in self._lists(
            bars, days, forecasts, headlines
        ):
            subqueries.append(
                top_n(self.rows(table, symbol, day), order_by, length)
                .agg(agg_expr)
                .scalar()
            )
        single_row_df = self._store.spark.range(1, numPartitions=1)
        return _assemble_pages(
            single_row_df.select(lit(symbol.upper()), *subqueries), day
        )

    def all_pages(
        self,
        day: date,
        bars: int | None = None,
        days: int | None = None,
        forecasts: int | None = None,
        headlines: int | None = None,
    ) -> DataFrame:
        """Return the `page` of every symbol that is listed or has ticks, e.g. to warm a cache."""
        sections_df = self._store.read(self.tables.quotes).select("symbol", struct("*"))
        for table, order_by, length, agg_expr in self._lists(
            bars, days, forecasts, headlines
        ):
            df = (
                self._store.read_days(table, [day])
                if table.day
                else self._store.read(table)
            )
            lists_df = (
                top_n_per_key(df, ["symbol"], order_by, length)
                .groupBy("symbol")
                .agg(agg_expr)
            )
            sections_df = sections_df.join(lists_df, "symbol", "left")
        return _assemble_pages(sections_df, day)

    def _lists(
        self, *lengths: int | None
    ) -> Iterator[tuple[Table, list[Column], int, Column]]:
        """Yield the table, sort order, length and aggregate expression for each list on a page."""
        list_specs = (
            (
                [desc("window_start")],
                limits.INTRADAY_BARS_LIMIT,
                ["window_start", "close_price"],
            ),
            ([desc("date_id")], limits.DAILY_PRICES_LIMIT, ["close_price"]),
            (latest_predictions_order(), limits.PREDICTIONS_LIMIT, ["predicted_close"]),
            (latest_news_order(), limits.NEWS_LIMIT, ["title"]),
        )
        for table, length, (order_by, limit, columns) in zip(
            self.tables[1:], lengths, list_specs
        ):
            agg_expr = sort_array(collect_list(struct("position", *columns)))
            yield table, order_by, limit.clamp(length), agg_expr.alias(table.name)


def _assemble_pages(sections_df: DataFrame, day: date) -> DataFrame:
    """Build pages from rows containing a symbol, its quote and its four lists."""
    list_columns = {
        "bar_starts": "bars.window_start",
        "bar_closes": "bars.close_price",
        "daily_closes": "days.close_price",
        "predicted_closes": "forecasts.predicted_close",
        "headlines": "news.title",
    }
    source = when(isnull("quote"), PLACEHOLDER_SOURCE).otherwise(col("quote.source"))
    return sections_df.toDF(
        "symbol", "quote", "bars", "days", "forecasts", "news"
    ).select(
        "symbol",
        lit(day).alias("event_date"),
        *("quote.name", "quote.price", "quote.volume", "quote.event_time"),
        source.alias("source"),
        *(
            coalesce(field_path, array()).alias(name)
            for name, field_path in list_columns.items()
        ),
    )
