"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from marketspark.queries import ticks as queries
from marketspark.sources.feeds import TICKS
from tests.support import parse_ts, read_records, run_sql, values, write_file


@pytest.fixture(scope="module")
def busy_market(spark, tmp_path_factory) -> str:
    """Write skewed ticks: more symbols than any sketch can hold, with a third on one hot symbol."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("busy")
    symbol_weights = {"HOT": 330, "OVER": 11, "UNDER": 4, "": 20, None: 635}
    ticks = []
    for seq, symbol in enumerate(
        rng.choices(list(symbol_weights), list(symbol_weights.values()), k=120_000)
    ):
        event_time = parse_ts("22:00") + timedelta(minutes=rng.randrange(180))
        symbol = f"S{rng.randrange(50_000)}" if symbol is None else symbol
        tick = (
            seq,
            symbol,
            event_time.date(),
            event_time,
            rng.lognormvariate(0, 1),
            None,
            None,
        )
        ticks.append(dict(zip(TICKS.schema.names, tick)))
    for part in range(4):
        write_file(
            TICKS,
            ticks[part::4],
            Path(TICKS.location_in(str(data_dir)), f"{part}.parquet"),
        )
    return str(data_dir)


@pytest.fixture(params=["awkward_market", "busy_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, observations, slack):
    sorted_values = sorted(observations)
    size = len(observations)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((probability - slack) * size)
        max_rank = math.ceil((probability + slack) * size)
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_approx_hot_symbols_within_error_bounds(spark, market):
    ticks = read_records(TICKS, market)
    exact_counts = Counter((tick["event_date"], tick["symbol"]) for tick in ticks)
    daily_totals = Counter(tick["event_date"] for tick in ticks)
    actual = values(queries.approx_hot_symbols(spark, market))

    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    assert heavy_hitters <= {(day, symbol) for day, symbol, _, _ in actual}
    for day, symbol, day_ticks, estimate in actual:
        assert day_ticks == daily_totals[day]
        assert (
            abs(estimate - exact_counts[day, symbol])
            <= 0.005 * day_ticks
            <= exact_counts[day, symbol]
        )


def test_approx_live_symbols_within_error_bounds(spark, market):
    symbols_by_period = defaultdict(list)
    for tick in read_records(TICKS, market):
        hour = tick["event_time"].replace(minute=0, second=0, microsecond=0)
        symbols_by_period["hour", hour].append(tick["symbol"])
        symbols_by_period["day", hour.replace(hour=0)].append(tick["symbol"])
    actual = values(queries.approx_live_symbols(spark, market))

    assert [row[:2] for row in actual] == sorted(symbols_by_period)
    for grain, start, tick_count, estimate in actual:
        assert tick_count == len(symbols_by_period[grain, start])
        assert estimate == pytest.approx(
            len(set(symbols_by_period[grain, start])), rel=0.05, abs=2
        )


def test_approx_price_quantiles_within_error_bounds(spark, market):
    prices = defaultdict(list)
    for tick in read_records(TICKS, market):
        if tick["price"] is not None and math.isfinite(tick["price"]):
            prices[tick["symbol"], tick["event_date"]].append(tick["price"])
    actual = values(queries.approx_price_quantiles(spark, market))

    assert [row[:2] for row in actual] == sorted(prices)
    for symbol, day, tick_count, *estimates in actual:
        assert tick_count == len(prices[symbol, day])
        assert_quantiles(estimates, (0.05, 0.5, 0.95), prices[symbol, day], slack=0.01)


def test_approx_ingest_lag_within_error_bounds(spark, awkward_market):
    lags = defaultdict(list)
    for tick in run_sql(awkward_market, queries.ACCEPTED_MESSAGES_SQL).to_pylist():
        hour = tick["received_at"].replace(minute=0, second=0, microsecond=0)
        lag = (tick["received_at"] - tick["event_time"]) // timedelta(microseconds=1)
        lags[tick["source"], hour].append(lag)
    actual = values(queries.approx_ingest_lag(spark, awkward_market))

    assert [row[:2] for row in actual] == sorted(lags)
    for source, hour, tick_count, max_lag, *estimates in actual:
        assert (tick_count, max_lag) == (
            len(lags[source, hour]),
            max(lags[source, hour]),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), lags[source, hour], slack=0.005)
