"""Check block-wise smoothing against reference recurrences on histories spanning many blocks."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest

from marketspark.operators.indicators import (
    compute_daily_indicators,
    compute_macd,
    compute_rsi,
)
from marketspark.sources.feeds import MINUTE_BARS
from marketspark.sources.warehouse import FACT_DAILY_PRICES
from tests.support import parse_ts, create_table_df, values


def daily(spark, closes):
    days = (date(2000, 1, 1) + timedelta(days=i) for i in range(len(closes)))
    rows = [(1, int(f"{day:%Y%m%d}"), close) for day, close in zip(days, closes)]
    return create_table_df(
        spark, FACT_DAILY_PRICES, "stock_id date_id close_price", rows
    )


def ema(series, span):
    return list(
        accumulate(series, lambda mean, value: mean + 2 / (span + 1) * (value - mean))
    )


def test_macd_matches_reference_over_fifteen_years(spark):
    rng = random.Random(3)
    closes = [
        Decimal(rng.choice([0, rng.randrange(10**7)])).scaleb(-4) for _ in range(5500)
    ]
    fast_ema, slow_ema = (ema(map(float, closes), span) for span in (12, 26))
    macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]

    _, *actual = zip(
        *values(
            compute_macd(daily(spark, closes)), "date_id ema_12 ema_26 macd macd_signal"
        )
    )
    for column, expected in zip(
        actual, [fast_ema, slow_ema, macd, ema(macd, 9)], strict=True
    ):
        assert list(column) == pytest.approx(expected, rel=0, abs=1e-9)


def reference_rsi(closes):
    def wilder_smooth(amounts):
        initial_mean = sum(amounts[:14]) / 14
        return accumulate(
            amounts[14:],
            lambda mean, value: (13 * mean + value) / 14,
            initial=initial_mean,
        )

    deltas = [current - previous for previous, current in pairwise(closes)]
    gains, losses = (
        wilder_smooth([max(sign * delta, 0) for delta in deltas]) for sign in (1, -1)
    )
    return [
        100 * gain / (gain + loss) if gain + loss else 50
        for gain, loss in zip(gains, losses)
    ]


def test_rsi_matches_reference_on_dense_sparse_and_flat_series(spark):
    rng = random.Random(4)
    random_closes = [rng.uniform(9, 11) for _ in range(4000)]
    interval_and_closes_by_symbol = {
        "FULL": (1, random_closes),
        "THIN": (500, random_closes[:60]),
        "HALTED": (1, random_closes[:20] + [random_closes[19]] * 4000),
        "FLAT": (1, [7.1] * 20),
    }
    rows = [
        (
            symbol,
            date(2024, 1, 5),
            parse_ts("23:55") + timedelta(minutes=i * interval),
            close,
        )
        for symbol, (interval, closes) in {
            **interval_and_closes_by_symbol,
            "NEW": (1, random_closes[:14]),
        }.items()
        for i, close in enumerate(closes)
    ]
    bars_df = create_table_df(
        spark, MINUTE_BARS, "symbol event_date window_start close_price", rows
    )

    actual = values(compute_rsi(bars_df))
    assert {symbol for symbol, _, _ in actual} == set(interval_and_closes_by_symbol)
    for symbol, (_, closes) in interval_and_closes_by_symbol.items():
        series = [rsi for row_symbol, _, rsi in actual if row_symbol == symbol]
        assert series == pytest.approx(reference_rsi(closes), rel=0, abs=1e-9)


def test_constant_closes_have_exactly_zero_volatility(spark):
    indicators_df = compute_daily_indicators(daily(spark, [Decimal("0.1")] * 5)).filter(
        "date_id = 20000105"
    )
    actual = dict(values(indicators_df, "indicator_name indicator_value"))
    assert actual == {"sma_5": 0.1, "volatility_5": 0, "day_return": 0}
