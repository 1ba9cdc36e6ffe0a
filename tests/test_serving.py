"""Tests that each serving view matches the reference SQL of the equivalent all-stocks query."""

import re
from datetime import date

import pytest

from marketspark.operators.ticks import latest_ticks, price_histories
from marketspark.plans import backfill
from marketspark.queries import bars, board, daily, forecasts, news, ticks
from marketspark.queries.market_data import MarketData
from marketspark.serving import MarketViews
from marketspark.sources.feeds import TICKS
from marketspark.sources.online import LATEST_PRICES, PRICE_HISTORIES
from marketspark.sources.store import Append
from tests.support import assert_same_rows, parse_ts, create_table_df, run_sql, values

DAY = date(2025, 3, 7)


@pytest.fixture(scope="module")
def views(spark, awkward_market) -> MarketViews:
    data = MarketData(spark, awkward_market)
    online_store = data.empty_store()
    backfill.compact_ticks(online_store, data[TICKS])
    backfill.rebuild_bars(online_store, data[TICKS])
    online_store.publish(Append(LATEST_PRICES, latest_ticks(data[TICKS])))
    online_store.publish(Append(PRICE_HISTORIES, price_histories(data[TICKS])))
    return MarketViews(data.warehouse_copy(), online_store)


@pytest.mark.parametrize(
    "view, arguments, statement, condition",
    [
        (
            "daily",
            ["aaa", 7],
            daily.DAILY_HISTORY_SQL,
            "symbol = 'AAA' AND position <= 7",
        ),
        ("daily", ["nope"], daily.DAILY_HISTORY_SQL, "false"),
        ("predictions", ["Ccc"], forecasts.PREDICTION_HISTORY_SQL, "symbol = 'CCC'"),
        (
            "news",
            ["AAA", 0],
            news.NEWS_BY_SYMBOL_SQL,
            "symbol = 'AAA' AND position = 1",
        ),
        ("ranking", ["losers", 3], daily.TOP_LOSERS_SQL, "position <= 3"),
        ("quotes", [4], ticks.LATEST_PRICE_LIST_SQL, "position <= 4"),
        ("summary", [], board.MARKET_SUMMARY_SQL, "true"),
        ("breadth", [], board.MARKET_BREADTH_SQL, "true"),
        ("leaders", [], board.VOLUME_LEADERS_SQL, "true"),
        ("histories", [], board.PRICE_HISTORY_CHANGE_SQL, "true"),
    ],
    ids=lambda value: value if isinstance(value, str) and value.isidentifier() else "",
)
def test_view_matches_reference_sql(
    views, awkward_market, view, arguments, statement, condition
):
    expected = run_sql(awkward_market, f"FROM ({statement}) WHERE {condition}")
    assert_same_rows(getattr(views, view)(*arguments), expected)


def test_quote_returns_placeholder_for_symbol_without_ticks(views):
    columns = "symbol name is_placeholder"
    assert values(views.quote("aaa"), columns) == [("AAA", "Company 1", False)]
    assert values(views.quote("quiet"), columns) == [("QUIET", "Company 1", True)]
    assert values(views.quote("what"), f"{columns} source") == [
        ("WHAT", None, True, "placeholder")
    ]


def test_intraday_bars_are_sorted_newest_first(views, awkward_market):
    latest_bars_sql = f"""SELECT window_start, close_price FROM ({bars.OHLCV_MINUTE_BARS_SQL})
        WHERE symbol = 'AAA' AND event_date = '{DAY}' ORDER BY window_start DESC LIMIT 5"""
    rows = views.intraday("aaa", DAY, 5).select("window_start", "close_price").collect()
    assert [row.asDict() for row in rows] == run_sql(
        awkward_market, latest_bars_sql
    ).to_pylist()


def test_filtered_price_board_preserves_display_order(views):
    rows = views.price_board("company", "Power").collect()
    assert [row.symbol for row in rows] == ["AAB", "BBB2", "AAA", "L" * 21, "QUIET"]
    assert [row.ref_price is None for row in rows] == [False] * 4 + [True]


def test_price_board_retains_prices_of_inactive_stocks(views, awkward_market):
    expected = run_sql(awkward_market, board.LIVE_BOARD_SQL)
    assert_same_rows(views.price_board().drop("sector", "industry"), expected)


def test_profile_returns_placeholder_for_unknown_symbol(views):
    assert values(views.profile("nope")) == [("NOPE", None, None, None, None)]


def test_charts_read_only_latest_partitions_even_after_rebuild(spark, store):
    def make_ticks(*symbol_days):
        symbol_times = [
            (symbol, parse_ts(f"2024-01-0{day} 03:00")) for symbol, day in symbol_days
        ]
        rows = [
            (time.day, symbol, time.date(), time, float(time.day))
            for symbol, time in symbol_times
        ]
        return create_table_df(
            spark, TICKS, "seq symbol event_date event_time price", rows
        )

    def get_charts_and_scanned_days(symbol=None):
        charts_df = MarketViews(store, store).charts(symbol)
        scanned_days = re.findall(
            "event_date=2024-01-(..)", str(charts_df.inputFiles())
        )
        return values(charts_df, "symbol series.close_price"), set(
            map(int, scanned_days)
        )

    backfill.rebuild_bars(store, make_ticks("A1", "A2", "A3", "A4", "B1", "B2", "C4"))
    assert get_charts_and_scanned_days() == (
        [("A", [4.0]), ("B", [2.0]), ("C", [4.0])],
        {2, 4},
    )
    assert get_charts_and_scanned_days("b") == ([("B", [2.0])], {2})
    backfill.rebuild_bars(store, make_ticks("B4"), [date(2024, 1, 4)])
    assert get_charts_and_scanned_days() == ([("A", [3.0]), ("B", [4.0])], {3, 4})
