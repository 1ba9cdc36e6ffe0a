"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from marketspark import session
from marketspark.models.features import (
    LOOKBACK_CLOSES,
    PRICE_FEATURES,
    build_all_features,
    split_closes,
)
from marketspark.operators.news import find_first_new_mentions, explode_tagged_symbols
from marketspark.plans.prediction import read_daily_prices
from marketspark.queries import bars, board, daily, news, ticks
from marketspark.queries.catalog import get_reference_sql
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import RAW_NEWS
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES, FACT_NEWS
from tests.awkward_market import STOCK_IDS
from tests.support import assert_same_rows, run_sql, values


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ranking_scans_one_day_and_avoids_global_sort(spark, awkward_market, plan_of):
    plan = plan_of(daily.top_gainers(spark, awkward_market))
    assert "TakeOrderedAndProject" in plan and "EqualTo(date_id" in plan
    assert "high_price" not in plan


def test_date_filter_is_pushed_down_to_imported_fact_table(warehouse, plan_of):
    plan = plan_of(warehouse.read(FACT_DAILY_PRICES, [20250303, 20250304]))
    assert "In(date_id, [20250303,20250304])" in plan


@pytest.mark.parametrize(
    "query",
    [
        board.live_board,
        board.price_history_change,
        news.news_by_symbol,
        news.raw_news_newest,
    ],
)
def test_window_group_limit_reduces_hot_keys_before_shuffle(
    spark, awkward_market, plan_of, query
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward_market))
    )


@pytest.mark.parametrize(
    "query",
    [
        ticks.tick_normalize,
        ticks.daily_vwap,
        ticks.session_tick_share,
        bars.ohlcv_resample,
    ],
)
def test_plan_has_one_shuffle_and_no_sort(spark, awkward_market, plan_of, query):
    plan = plan_of(query(spark, awkward_market))
    assert plan.count(") Exchange") == 1 and "Sort" not in plan


def test_selecting_price_features_prunes_news_join(spark, awkward_market, plan_of):
    data = MarketData(spark, awkward_market)
    features_df = build_all_features(data[FACT_DAILY_PRICES], data[FACT_NEWS])
    plan = plan_of(features_df.select(*PRICE_FEATURES))
    assert "Join" not in plan and plan.count(") Window") == 1


def test_holdout_split_and_features_share_one_shuffle_and_sort(spark, plan_of):
    january_rows = [(1, 20250100 + day, Decimal(day)) for day in range(1, 29)]
    other_rows = [
        (1, 20250201, Decimal(1)),
        (2, 20190102, Decimal(2)),
        (2, 20250203, Decimal(3)),
    ]
    invalid_rows = [
        (1, 20250129, Decimal(0)),
        (1, 20250130, None),
        (2, None, Decimal(4)),
    ]
    schema = "stock_id bigint, date_id int, close_price decimal(18,4)"
    closes_df = session.create_small_df(
        spark, january_rows + other_rows + invalid_rows, schema
    )

    _, holdout_df = split_closes(closes_df, date(2025, 2, 1))
    assert sorted(values(holdout_df)) == january_rows[-LOOKBACK_CLOSES:] + other_rows
    plan = plan_of(build_all_features(holdout_df, None))
    assert plan.count(") Exchange") == plan.count(") Sort") == 1


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [daily.sector_daily_performance, news.news_price_reaction, board.stock_overview],
)
def test_joins_fall_back_to_shuffle_when_broadcast_is_disabled(
    spark, awkward_market, plan_of, query
):
    result_df = query(spark, awkward_market)
    assert "Broadcast" not in plan_of(result_df)
    assert_same_rows(result_df, run_sql(awkward_market, get_reference_sql(query)))


def find_operator_above_scan(plan: str, table: str, operator_pattern: str) -> str:
    """Return the nearest operator above the scan of `table` that matches `operator_pattern`."""
    scan_id = re.search(rf"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation.*{table}", plan)[
        1
    ]
    tree_lines = plan[
        : re.search(rf"Scan parquet +\({scan_id}\)", plan).end()
    ].splitlines()
    depth = len(tree_lines[-1])
    for line in reversed(tree_lines):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth and (operator_match := re.search(operator_pattern, line)):
            return operator_match[0]
        depth = min(depth, indent)
    raise AssertionError(plan)


def test_latest_price_does_not_sort_raw_ticks(spark, awkward_market, plan_of):
    plan = plan_of(ticks.latest_price(spark, awkward_market))
    assert (
        find_operator_above_scan(plan, "ticks", "Sort|HashAggregate") == "HashAggregate"
    )


def test_stored_news_is_semi_joined_to_batch_before_shuffle(
    spark, awkward_market, plan_of
):
    data = MarketData(spark, awkward_market)
    mentions_df = explode_tagged_symbols(data[RAW_NEWS]).join(data[DIM_STOCK], "symbol")
    plan = plan_of(find_first_new_mentions(mentions_df, data[FACT_NEWS]))
    semi_join = "BroadcastHashJoin LeftSemi"
    assert (
        find_operator_above_scan(plan, "fact_news", f"Exchange|{semi_join}")
        == semi_join
    )


def test_single_symbol_forecast_pushes_filter_down_to_scan(warehouse, plan_of):
    plan = plan_of(read_daily_prices(warehouse, ["aaa"], datetime(2025, 3, 3)))
    assert f"EqualTo(stock_id,{STOCK_IDS['AAA']})" in plan


def test_news_enrichment_does_not_rescan_or_reclean_raw_news(
    spark, awkward_market, plan_of
):
    plan = plan_of(news.news_enrich(spark, awkward_market))
    assert "raw_news" not in plan and "regexp_replace" not in plan
