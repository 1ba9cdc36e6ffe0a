"""Serving layer for the dashboard and its clients, backed by the stores the jobs maintain."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, sequence

from marketspark import monitoring
from marketspark.functions.symbols import optional_symbol_filter
from marketspark.functions.times import utc_time
from marketspark.operators import board, charts, history, listings, rankings
from marketspark.operators.listings import ALL_SECTORS, SearchRequest
from marketspark.session import broadcast_if_small, create_small_df
from marketspark.sources.online import (
    BARS,
    LATEST_PRICES,
    LATEST_BAR_DATES,
    PRICE_HISTORIES,
)
from marketspark.sources.store import TableStore, get_partition_values
from marketspark.sources.table import Table
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_NEWS_SOURCE,
    DIM_SECTOR,
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
)
from marketspark.streaming.timed_feed import read_pushes_since


@dataclass(frozen=True)
class MarketViews:
    """Views over a warehouse and an online store, which may be the same store.

    Symbols are case-insensitive. `length` is clamped to each view's row limits.
    """

    warehouse: TableStore
    online: TableStore

    def stocks(self, search_text: str = "", sector: str = ALL_SECTORS) -> DataFrame:
        """Return the stock profiles matching the search (all by default), in display order."""
        matched_df = self._profiles().filter(
            SearchRequest(search_text, sector).matches()
        )
        return matched_df.drop("stock_id").orderBy(*listings.display_order())

    def profile(self, symbol: str) -> DataFrame:
        """Return a stock's company details, which are null if the symbol is not listed."""
        request_df = create_small_df(
            self.warehouse.spark, [(symbol.strip().upper(),)], "symbol string"
        )
        profile_df = (
            self._profiles().filter(optional_symbol_filter([symbol])).drop("stock_id")
        )
        return request_df.join(profile_df, "symbol", "left")

    def quote(self, symbol: str) -> DataFrame:
        """Return a symbol's latest price, or a placeholder if it has no ticks."""
        request_df = create_small_df(self.online.spark, [(symbol,)], "symbol string")
        latest_df = self.online.read(LATEST_PRICES).filter(
            optional_symbol_filter([symbol])
        )
        return board.lookup_quotes(request_df, self.profile(symbol), latest_df)

    def quotes(self, length: int | None = None) -> DataFrame:
        """Return the first page of latest prices, ranked by symbol."""
        return board.get_latest_prices_page(
            self.online.read(LATEST_PRICES).drop("seq"), length
        )

    def summary(self) -> DataFrame:
        """Return a single-row market summary."""
        return board.summary(
            self.warehouse.read(DIM_STOCK), self.online.read(LATEST_PRICES)
        )

    def price_board(
        self, search_text: str = "", sector: str = ALL_SECTORS
    ) -> DataFrame:
        """Return the price board for matching stocks, regardless of the age of their last tick."""
        return self._board_of(self.stocks(search_text, sector)).orderBy(
            *listings.display_order()
        )

    def breadth(self) -> DataFrame:
        """Count advancing, declining and not-yet-quoted stocks, overall and per sector."""
        return board.breadth(self._board_of(self._profiles()))

    def leaders(self) -> DataFrame:
        """Return the top live stocks by latest volume."""
        return board.get_live_volume_leaders(
            self._profiles(), self.online.read(LATEST_PRICES)
        )

    def histories(self, search_text: str = "", sector: str = ALL_SECTORS) -> DataFrame:
        """Return the recent prices of matching stocks, for the dashboard widgets."""
        return board.build_widget_histories(
            self.stocks(search_text, sector), self.online.read(PRICE_HISTORIES)
        )

    def charts(self, symbol: str | None = None) -> DataFrame:
        """Return chart series for one or all symbols: the latest day's bars, then any live bar."""
        symbol_filter = optional_symbol_filter(symbol and [symbol])
        date_col = explode(sequence("event_date", "last_date")).alias("event_date")
        dates_df = (
            self.online.read(LATEST_BAR_DATES)
            .filter(symbol_filter)
            .select("symbol", date_col)
        )
        bars_df = self.online.read_days(
            BARS, get_partition_values(dates_df, "event_date")
        ).filter(symbol_filter)
        latest_bars_df = bars_df.join(
            broadcast_if_small(dates_df), dates_df.columns, "left_semi"
        )
        return charts.build_chart_series(
            latest_bars_df, self.online.read(LATEST_PRICES).filter(symbol_filter)
        )

    def pushes(self, after: datetime, symbol: str | None = None) -> DataFrame:
        """Return the timed feed's pushes after the given time, for one or all symbols."""
        return read_pushes_since(self.online, utc_time(after), symbol).orderBy(
            "symbol", "first_push"
        )

    def run_totals(self) -> DataFrame:
        """Return the totals for each scheduled job run."""
        return self._of_all_jobs(monitoring.run_totals)

    def attempts(self) -> DataFrame:
        """Return the duration and outcome of each scheduled job attempt, newest first."""
        return self._of_all_jobs(monitoring.attempts).orderBy(desc("started_at"))

    def intraday(self, symbol: str, day: date, length: int | None = None) -> DataFrame:
        """Return a symbol's latest one-minute bars for the given day."""
        bars_df = self.online.read_days(BARS, [day]).filter(
            optional_symbol_filter([symbol])
        )
        return history.get_latest_bars(bars_df, length).orderBy("position")

    def daily(self, symbol: str, length: int | None = None) -> DataFrame:
        """Return a stock's latest daily prices."""
        prices_df = history.get_latest_daily_prices(
            *self._of_stock(FACT_DAILY_PRICES, symbol), length
        )
        return prices_df.orderBy("position")

    def predictions(self, symbol: str, length: int | None = None) -> DataFrame:
        """Return a stock's latest predictions."""
        predictions_df = history.get_latest_predictions(
            *self._of_stock(FACT_PREDICTIONS, symbol), length
        )
        return predictions_df.orderBy("position")

    def news(self, symbol: str, length: int | None = None) -> DataFrame:
        """Return a stock's latest articles."""
        sources_df = self.warehouse.read(DIM_NEWS_SOURCE)
        news_df = history.get_latest_news(
            *self._of_stock(FACT_NEWS, symbol), sources_df, length
        )
        return news_df.orderBy("position")

    def ranking(self, by: rankings.Board, length: int | None = None) -> DataFrame:
        """Return the latest day's top 'gainers', 'losers' or 'volume' leaders."""
        prices_df = self.warehouse.read(FACT_DAILY_PRICES)
        return rankings.rank_latest_day(
            prices_df, self._profiles(), by, length
        ).orderBy("position")

    def _of_all_jobs(
        self, build_report: Callable[[TableStore, monitoring.Job], DataFrame]
    ) -> DataFrame:
        online_jobs = [
            (self.online, job)
            for job in (monitoring.TICK_INGEST, monitoring.NEWS_STORE)
        ]
        warehouse_jobs = [
            (self.warehouse, job)
            for job in (monitoring.PRICE_LOAD, monitoring.NEWS_LOAD)
        ]
        return reduce(
            DataFrame.union,
            (build_report(*args) for args in online_jobs + warehouse_jobs),
        )

    def _board_of(self, stocks_df: DataFrame) -> DataFrame:
        latest_df, histories_df = map(
            self.online.read, (LATEST_PRICES, PRICE_HISTORIES)
        )
        return board.build_price_board_from_state(stocks_df, latest_df, histories_df)

    def _profiles(self) -> DataFrame:
        return listings.profiles(
            *map(self.warehouse.read, (DIM_STOCK, DIM_COMPANY, DIM_SECTOR))
        )

    def _of_stock(self, fact_table: Table, symbol: str) -> tuple[DataFrame, DataFrame]:
        """Return a stock's fact rows, filtered with predicate pushdown, and its dimension row."""
        stock_df = self.warehouse.read(DIM_STOCK).filter(
            optional_symbol_filter([symbol])
        )
        stock_filter = col("stock_id") == stock_df.select("stock_id").scalar()
        return self.warehouse.read(fact_table).filter(stock_filter), stock_df
