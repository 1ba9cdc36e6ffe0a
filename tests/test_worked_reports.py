"""Test report queries on small datasets with hand-computed expected values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from marketspark.queries import bars, board, daily, forecasts, loads, models, news
from marketspark.sources import feeds
from marketspark.sources.warehouse import IMPORTED_TABLES
from tests.support import parse_ts, values, write_file

TABLES = (
    *IMPORTED_TABLES,
    feeds.TICKS,
    feeds.MINUTE_BARS,
    feeds.RAW_NEWS,
    feeds.RAW_COMPANY_INFO,
)
STOCKS = [
    "stock_id symbol company_id",
    (1, "A", 1),
    (2, "B", 2),
    (3, "C", 2),
    (4, "D", None),
]
COMPANIES = [
    "company_id company_name exchange sector_id",
    (1, "One", "FAR", 2),
    (2, "Two", "HOSE", 1),
]
SECTORS = ["sector_id sector_name", (1, "Power"), (2, "")]
FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
MONDAY = date(2024, 1, 8)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and compares its sorted result to the expected rows.

    Each input table is given as a string of column names followed by its rows.
    """

    def assert_query_result(query, expected, **input_tables):
        input_tables = {
            "dim_stock": STOCKS,
            "dim_company": COMPANIES,
            "dim_sector": SECTORS,
        } | input_tables
        for table in TABLES:
            columns, *rows = input_tables.get(table.name, [""])
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            decimal_columns = {
                f.name for f in table.schema if f.dataType.typeName() == "decimal"
            }
            for record in records:
                non_null_columns = (
                    name for name in decimal_columns if record.get(name) is not None
                )
                record |= {
                    name: Decimal(str(record[name])) for name in non_null_columns
                }
            write_file(table, records, tmp_path / f"{table.name}.parquet")
        expected_approx = [
            tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
        assert values(query(spark, str(tmp_path))) == expected_approx

    return assert_query_result


def closes(*prices, stock=1):
    return [(stock, 20240101 + day, price) for day, price in enumerate(prices)]


def test_news_price_reaction(check):
    ticks = [
        "seq symbol event_time price volume",
        (2, "A", parse_ts("03:00"), 10.0, 1),
        (1, "A", parse_ts("03:00"), 9.0, 1),
        (3, "A", parse_ts("03:10"), 0.0, 500),
        (4, "A", parse_ts("03:20"), 11.0, None),
        (5, "A", parse_ts("03:30"), 12.0, 7),
        (6, "A", parse_ts("03:30:01"), 99.0, 1),
    ]
    articles = [
        "seq published_at symbols",
        (1, parse_ts("03:00"), ["a", "A", "B", " C"]),
    ]
    articles += [(2, None, ["A"])]
    expected = [(1, "A", 10.0, 12.0, 2, 7, 20.0), (1, "B", None, None, 0, 0, None)]
    check(news.news_price_reaction, expected, ticks=ticks, raw_news=articles)


def test_weekend_news_return_uses_friday_close_and_next_positive_close(check):
    articles = [
        (1, 20240106, 0.2),
        (1, 20240106, None),
        (1, 20240106, 0.6),
        (2, 20240106, None),
    ]
    prices = [(1, 20240105, 10), (1, 20240108, 0), (1, 20240109, 11)]
    check(
        news.daily_news_sentiment,
        [(1, 20240106, 3, 0.4, 10, 20240109, 11, 0.1), (2, 20240106, 1, *[None] * 5)],
        fact_news=["stock_id date_id sentiment_score", *articles, (None, 20240106, 1)],
        fact_daily_prices=["stock_id date_id close_price", *prices],
    )


def test_movers_round_half_away_from_zero_and_put_nulls_last(check):
    prices = [
        (1, 20240105, 0, 5, 7),
        (2, 20240105, 200, 199.9999, 7),
        (3, 20240105, 3, 4, None),
    ]
    a = ("A", None, 7)
    b = ("B", Decimal("-0.0001"), 7)
    c = ("C", Decimal("33.3333"), None)
    rankings = {"gainers": (c, b, a), "losers": (b, c, a), "volume": (a, b, c)}
    check(
        daily.daily_movers_history,
        [
            (FRIDAY, name, n, *row)
            for name, rows in rankings.items()
            for n, row in enumerate(rows, 1)
        ],
        fact_daily_prices=["stock_id date_id open_price close_price volume", *prices],
    )


def test_resampling_orders_by_minute_then_date(check):
    minute_bars = [
        "symbol event_date window_start open_price high_price low_price close_price volume",
        ("A", SATURDAY, parse_ts("03:04"), 2.0, math.nan, 1.0, 3.0, None),
        ("A", FRIDAY, parse_ts("03:04"), None, 5.0, 2.0, 4.0, 10),
        ("A", FRIDAY, parse_ts("03:05"), 6.0, 7.0, 6.0, math.inf, 1),
    ]
    combined_bar = ("A", parse_ts("03:00"), None, 7.0, 1.0, None, 11, 3)
    first_bar = (None, 5.0, 1.0, 3.0, 10, 2)
    second_bar = (6.0, 7.0, 6.0, None, 1, 1)
    expected = [
        (5, "A", parse_ts("03:00"), *first_bar),
        (5, "A", parse_ts("03:05"), *second_bar),
    ]
    check(
        bars.ohlcv_resample,
        [*expected, (15, *combined_bar), (60, *combined_bar)],
        minute_bars=minute_bars,
    )


def test_gaps_require_five_missing_minutes_within_one_session(check):
    # The trading session runs from 02:30 to 08:00 UTC.
    window_starts = [
        "02:00",
        "02:30",
        "02:35",
        "02:41",
        "08:00",
        "08:30",
        "2024-01-08 03:00",
    ]
    expected = [
        ("A", parse_ts("02:36"), parse_ts("02:41"), 5),
        ("A", parse_ts("02:42"), parse_ts("08:00"), 318),
    ]
    minute_bars = [
        "symbol window_start",
        *(("A", parse_ts(start)) for start in window_starts),
    ]
    check(bars.bar_gap_report, expected, minute_bars=minute_bars)


def test_market_breadth(check):
    prices = [("A", 0.0), ("A", 5.0), ("B", 10.0), ("B", 12.0), ("C", 10.0), ("C", 9.5)]
    prices += [("D", 1.0), ("D", math.nan)]
    check(
        board.market_breadth,
        [
            ("All Sectors", 4, 3, 1, 1, 1, 5.0, 33, 33, 25),
            ("Power", 2, 2, 0, 1, 1, 7.5, 50, 50, 0),
        ],
        ticks=["seq symbol price", *((seq, *tick) for seq, tick in enumerate(prices))],
    )


def test_volume_leaders_break_ties_by_display_order_and_use_total_market_volume(check):
    ticks = [
        ("A", 1.0, 999),
        ("A", 1.0, 10),
        ("B", 1.0, 10),
        ("C", 1.0, 50),
        ("D", None, 100),
    ]
    ticks += [("UNLISTED", 1.0, 30)]
    check(
        board.volume_leaders,
        [("A", 3, 10, 25.0), ("B", 2, 10, 25.0), ("C", 1, 50, 100.0)],
        ticks=[
            "seq symbol price volume",
            *((seq, *tick) for seq, tick in enumerate(ticks)),
        ],
    )


def test_period_ohlcv_uses_first_and_last_non_null_prices(check):
    prices = [
        "stock_id date_id open_price high_price low_price close_price volume",
        (1, 20240328, None, 9, 4, 5, None),
        (1, 20240329, 6, 7, 0, None, 3),
        (1, 20240401, 8, None, None, 2, 4),
    ]
    march = (6, 9, 0, 5, 3, 2)
    april = (8, None, None, 2, 4, 1)
    expected = [
        ("A", "month", date(2024, 3, 1), *march),
        ("A", "month", date(2024, 4, 1), *april),
        ("A", "quarter", date(2024, 1, 1), *march),
        ("A", "quarter", date(2024, 4, 1), *april),
        ("A", "year", date(2024, 1, 1), 6, 9, 0, 2, 7, 3),
    ]
    check(daily.period_ohlcv, expected, fact_daily_prices=prices)


def test_missing_sector_name_defaults_to_unknown(check):
    price_moves = [
        (2, 10, 11, 5),
        (3, 10, 9.6, None),
        (1, 0, 1, 1),
        (4, 2, 2, 2),
        (404, None, 2, 4),
    ]
    prices = [(20240105, *move) for move in price_moves]
    check(
        daily.sector_daily_performance,
        [("Power", FRIDAY, 2, 1, 1, 3.0, 5), ("Unknown", FRIDAY, 3, 0, 0, 0.0, 7)],
        fact_daily_prices=["date_id stock_id open_price close_price volume", *prices],
    )


def test_backtest_forecasts_each_close_from_prior_closes(check):
    # The errors are -10 and 20 with a window of one close, and -10 and 15 with any longer window.
    expected = [(1, 1, 2, 15.0, math.sqrt(250), 50.0)]
    expected += [(1, days, 2, 12.5, math.sqrt(162.5), 50.0) for days in (3, 5, 10, 20)]
    prices = [
        "stock_id date_id close_price",
        *closes(10, None, 20, 0),
        *closes(5, stock=2),
    ]
    check(forecasts.baseline_backtest, expected, fact_daily_prices=prices)


def test_only_forecasts_with_a_close_on_target_date_are_scored(check):
    predictions = [
        (1, MONDAY, 11, 0.6),
        (2, MONDAY, 17, None),
        (3, MONDAY, 5, 0.9),
        (1, SATURDAY, 9, 0.5),
    ]
    columns = """model_name model_version prediction_date stock_id target_date predicted_close
        confidence"""
    prices = [(1, 20240108, 10), (2, 20240108, 20), (3, 20240108, 0)]
    check(
        forecasts.prediction_accuracy,
        [
            ("m", "v", FRIDAY, 1, 1, 0, *[None] * 5),
            ("m", "v", FRIDAY, 3, 3, 2, -1.0, 2.0, math.sqrt(5), 12.5, 0.6),
        ],
        fact_predictions=[
            columns,
            *(("m", "v", FRIDAY, *prediction) for prediction in predictions),
        ],
        fact_daily_prices=["stock_id date_id close_price", *prices],
    )


def test_company_merge_uses_latest_record_across_symbols(check):
    records = [
        "seq symbol company_name sector updated_at",
        (1, "B", "Tied but earlier", "Power", parse_ts("09:00")),
        (2, " c ", None, "Toys", parse_ts("09:00")),
        (3, "B", "Undated", "Power", None),
        (4, "A", "One", None, None),
        (5, "D", "Without a company", "Other", None),
    ]
    expected = [
        (1, "One", "FAR", None, "", False),
        (2, "Two", "HOSE", None, "Toys", True),
    ]
    check(loads.company_info_merge, expected, raw_company_info=records)


def test_linear_model_fits_alternating_returns_exactly(check):
    # Returns alternate between 1 and -0.5, so each return is 0.5 minus the previous one.
    alternating = closes(*[1, 2] * 6, 0)
    flat = closes(*[3] * 20, stock=2)
    too_short = [1, 2] * 5 + [1]
    prices = [
        "stock_id date_id close_price",
        *alternating,
        *flat,
        *closes(*too_short, stock=3),
    ]
    check(
        models.per_stock_linear_models,
        [(1, 10, 0.5, -1.0, 1.0)],
        fact_daily_prices=prices,
    )
