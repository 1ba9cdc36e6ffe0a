"""Test operators on small inputs with hand-computed expected values."""

from decimal import Decimal

import pytest

from marketspark.functions.symbols import parse_names, parse_symbols
from marketspark.operators import (
    bars,
    board,
    charts,
    coverage,
    forecasts,
    history,
    limits,
    listings,
    news,
    quality,
    rankings,
    ticks,
)
from marketspark.operators.listings import SearchRequest
from marketspark.session import create_small_df
from marketspark.sources.feeds import MINUTE_BARS, RAW_NEWS, TICKS
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES
from tests.support import parse_ts, create_table_df, values

OHLCV = "open_price high_price low_price close_price volume"


def daily_closes(spark, closes_by_stock):
    rows = [
        (stock_id, 20240131 - days_ago, None if close is None else Decimal(close))
        for stock_id, closes in closes_by_stock.items()
        for days_ago, close in enumerate(closes)
    ]
    return create_table_df(
        spark, FACT_DAILY_PRICES, "stock_id date_id close_price", rows
    )


def test_arrival_order_determines_open_and_close(spark):
    rows = [
        (1, "A", parse_ts("03:00:30"), 5, 1),
        (2, "A", parse_ts("03:00:10"), 9, 2),
        (3, "A", parse_ts("03:00:00"), 3, 4),
    ]
    bars_df = bars.build_minute_bars(
        create_table_df(spark, TICKS, "seq symbol event_time price volume", rows)
    )
    assert values(bars_df, f"window_end {OHLCV}") == [
        (parse_ts("03:01"), 5, 9, 3, 3, 7)
    ]


def test_overflowed_volume_stays_null_after_merge(spark):
    def make_bar(*seq_and_volume):
        rows = [
            (seq, "A", parse_ts("03:00"), 5, volume) for seq, volume in seq_and_volume
        ]
        return bars.build_minute_bars(
            create_table_df(spark, TICKS, "seq symbol event_time price volume", rows)
        )

    merged = bars.merge_bars(
        make_bar((1, 2**63 - 1), (2, 2**63 - 1)).union(make_bar((3, 1)))
    )
    assert values(merged, "volume tick_count") == [(None, 3)]


@pytest.mark.parametrize(
    "utc_time, inside",
    [
        ("02:29:59", 0),
        ("02:30", 1),
        ("08:00:59.999999", 1),
        ("08:01", 0),
        ("2024-01-06 03:00", 0),
    ],
)
def test_home_trading_session_boundaries(spark, utc_time, inside):
    shares = ticks.compute_session_shares(
        create_table_df(spark, TICKS, "event_time", [(parse_ts(utc_time),)])
    )
    assert values(shares, "session_ticks") == [(inside,)]


def test_price_board_with_and_without_live_ticks(spark):
    prices = [(1, "A", 70), (2, "A", 100), (3, "A", None), (4, "A", 110), (5, "A", 95)]
    stocks = create_small_df(spark, [("A",), ("B",)], "symbol string")
    board_df = board.price_board(
        stocks, create_table_df(spark, TICKS, "seq symbol price", prices), 3
    )
    columns = "has_live ref_price high_price low_price change_percent ceiling_price floor_price"
    assert values(board_df, columns) == [
        (False, *[None] * 6),
        (True, 100, 110, 95, -5, 107, 93),
    ]


def test_live_bar_requires_minimum_price_change(spark):
    rows = [
        (symbol, parse_ts("03:00").date(), parse_ts("03:00"), 10, 10.2, 9, 10, 7)
        for symbol in "AB"
    ]
    stored_bars = create_table_df(
        spark, MINUTE_BARS, f"symbol event_date window_start {OHLCV}", rows
    )
    latest_ticks = create_table_df(
        spark, TICKS, "symbol price", [("A", 10.0005), ("B", 10.5)]
    )
    points = charts.explode_chart_points(
        charts.build_chart_series(stored_bars, latest_ticks)
    ).filter("is_live")
    assert values(points, f"symbol position {OHLCV}") == [
        ("B", 2, 10, 10.5, 9, 10.5, 7)
    ]


@pytest.mark.parametrize(
    "side, length, expected",
    [
        ("gainers", 99, "EABC"),
        ("losers", None, "BAEC"),
        ("volume", 4, "CEAB"),
        ("gainers", 0, "E"),
    ],
)
def test_rankings_put_nulls_last_and_ignore_older_days(spark, side, length, expected):
    rows = [
        (0, 20240105, 100, 110, 5),
        (1, 20240105, 100, 90, None),
        (2, 20240105, 0, 5, 9),
        (3, 20240104, 1, 9, 99),
        (4, 20240105, 3, 4, 7),
    ]
    daily = create_table_df(
        spark, FACT_DAILY_PRICES, "stock_id date_id open_price close_price volume", rows
    )
    stock_rows = [(stock_id, symbol, None) for stock_id, symbol in enumerate("ABCDE")]
    stocks = create_small_df(
        spark, stock_rows, "stock_id bigint, symbol string, name string"
    )
    ranked = values(
        rankings.rank_latest_day(daily, stocks, side, length), "position symbol"
    )
    assert "".join(symbol for _, symbol in ranked) == expected


@pytest.mark.parametrize(
    "length, default, maximum",
    [
        (limits.RANKING_LIMIT, 5, 20),
        (limits.LATEST_PRICES_LIMIT, 200, 500),
        (limits.INTRADAY_BARS_LIMIT, 120, 500),
        (limits.DAILY_PRICES_LIMIT, 30, 365),
        (limits.PREDICTIONS_LIMIT, 10, 100),
        (limits.NEWS_LIMIT, 50, 200),
    ],
)
def test_requested_limits_are_clamped(length, default, maximum):
    assert [length.clamp(requested) for requested in (None, -3, 2, 10**6)] == [
        default,
        1,
        2,
        maximum,
    ]


def test_latest_prices_limit_is_applied_before_shuffle(spark, capsys):
    stocks = create_table_df(spark, DIM_STOCK, "stock_id symbol", [(1, "A")])
    latest_prices = history.get_latest_daily_prices(
        daily_closes(spark, {1: [3, None, 1]}), stocks, 2
    )
    assert values(latest_prices, "position close_price") == [(1, 3), (2, None)]
    latest_prices.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_moving_average_forecasts(spark):
    closes = {
        1: [14, 13, 12, 11, 10, 99],
        2: [100],
        3: [0, 0],
        4: [5, None, 5, 5],
        5: [None],
        6: [-1, -3],
        7: ["2.0001", "1.9999"],
    }
    assert values(
        forecasts.compute_moving_average_forecasts(daily_closes(spark, closes))
    ) == [
        (1, 5, 12, Decimal("0.7821")),
        (2, 1, 100, Decimal("0.55")),
        (3, 2, 0, Decimal("0.5")),
        (4, 3, 5, Decimal("0.9")),
        (6, 2, -2, Decimal("0.95")),
        (7, 2, 2, Decimal("0.9")),
    ]


def test_clean_articles_strips_html_and_normalizes_whitespace(spark):
    # Synthetic markup, including a long run of unclosed tags.
    unclosed_tags = "<a" * 200_000
    expected_by_input = {
        "<p>a</p>&nbsp;\xa0b\r\n": "a b",
        "1 < 2 > 0 <b": "1 < 2 > 0 <b",
        "&amp;amp; &amp;lt; &lt;b&gt; &copy;": "&amp; &lt; <b> &copy;",
        " <br/> ": None,
        f"📈<b>{unclosed_tags}": f"📈 {unclosed_tags}",
    }
    articles = news.clean_articles(
        create_table_df(spark, RAW_NEWS, "seq content", enumerate(expected_by_input))
    )
    assert [text for _, text in values(articles, "seq content")] == list(
        expected_by_input.values()
    )


def test_enrich_articles_tags_symbols_mentioned_in_cleaned_text(spark):
    # Synthetic articles.
    rows = [
        (1, "$AA and <a href=CC>BB</a>, not aa or AAX", ["bb"]),
        (2, None, None),
    ] * 2
    stocks = create_table_df(spark, DIM_STOCK, "symbol", zip(["AA", "BB", "CC"]))
    enriched = news.enrich_articles(
        create_table_df(spark, RAW_NEWS, "seq content symbols", rows), stocks
    )
    assert values(enriched, "seq content symbols") == [
        (1, "$AA and BB , not aa or AAX", ["bb", "AA"]),
        (2, None, []),
    ]


def test_search_matches_literally_and_flags_top_hits_for_widget(spark):
    profiles = [
        (f"S{n}", "50% Café", "HOSE" if n > 4 else None, "Power", None)
        for n in range(7)
    ]
    profiles = create_small_df(
        spark,
        [*profiles, ("BARE", None, None, None, None)],
        "symbol string, name string, exchange string, sector string, industry string",
    )
    searches = [
        SearchRequest(" % CAFÉ "),
        SearchRequest("cafe"),
        SearchRequest("s_"),
        SearchRequest("", "power"),
        SearchRequest(),
    ]
    hits = listings.search_profiles(profiles, searches)
    assert values(hits.groupBy("search_no").count()) == [(1, 7), (5, 8)]
    widget_symbols = values(hits.filter("search_no = 1 AND is_widget"), "symbol")
    assert widget_symbols == [("S0",), ("S1",), ("S2",), ("S5",), ("S6",)]


def test_configured_symbols_are_parsed_and_summarized(spark):
    assert parse_names("Wire, wire,,") == ["Wire", "wire"]
    workload = coverage.summarize_symbol_workload(
        parse_symbols(" bb, ,Aa ,,BB,cc"),
        create_table_df(spark, DIM_STOCK, "stock_id symbol", [(1, "AA"), (2, "ZZ")]),
        create_table_df(
            spark, MINUTE_BARS, "symbol", [("BB",), ("BB",), ("bb",), ("ZZ",)]
        ),
        daily_closes(spark, {1: [0, None], 2: [1]}),
    )
    assert values(workload) == [
        ("AA", 2, 1, 0, 1),
        ("BB", 1, None, 2, 0),
        ("CC", 3, None, 0, 0),
    ]


def test_quality_rules_count_all_duplicates_and_report_on_empty_tables(spark):
    rules = {"fact_daily_prices": quality.WAREHOUSE_RULES["fact_daily_prices"]}
    prices_df = daily_closes(spark, {1: [5]})

    def count_failures_by_rule(daily_df):
        tables = {
            "fact_daily_prices": daily_df,
            "dim_stock": create_table_df(spark, DIM_STOCK, "", []),
        }
        return dict(values(quality.check_tables(tables, rules), "rule failed_rows"))

    assert list(count_failures_by_rule(prices_df.limit(0)).values()) == [0] * 6
    failures = {
        rule: count
        for rule, count in count_failures_by_rule(prices_df.union(prices_df)).items()
        if count
    }
    assert failures == {"null_price": 2, "duplicate_key": 2, "unknown_stock": 2}
