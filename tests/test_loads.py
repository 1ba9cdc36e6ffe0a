"""Check the tables written by batch jobs after initial runs, reruns, partial runs and failures."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from marketspark.models.linear import LinearModel
from marketspark.models.registry import save_model
from marketspark.operators.bars import build_minute_bars
from marketspark.plans import backfill, chains, dimension_load, prediction, upkeep
from marketspark.plans.price_load import (
    load_changed_prices,
    load_intraday_prices,
    load_prices,
)
from marketspark.queries import audits, bars, indicators, loads, news, ticks
from marketspark.queries.market_data import MarketData
from marketspark.sources import feeds, online
from marketspark.sources.files import VersionLog
from marketspark.sources.upserts import upserting
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_DATE,
    DIM_NEWS_SOURCE,
    DIM_SECTOR,
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_INTRADAY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
    FACT_TECHNICAL_INDICATORS,
    QUALITY_REPORT,
)
from tests.awkward_market import STOCK_IDS
from tests.support import (
    assert_same_rows,
    parse_ts,
    create_table_df,
    read_records,
    run_sql,
    values,
)


@pytest.fixture
def data(spark, awkward_market) -> MarketData:
    return MarketData(spark, awkward_market)


def assert_idempotent(store, tables, run_job):
    snapshots = [store.read(table).toArrow() for table in tables]
    run_job()
    for table, snapshot in zip(tables, snapshots):
        assert_same_rows(store.read(table), snapshot)


def assert_preserves_existing_rows(store, data, table, preserved_columns):
    """Assert that exported rows are unchanged in `preserved_columns`, whose first is a unique ID."""
    rows = values(store.read(table), preserved_columns)
    assert set(values(data[table], preserved_columns)) < set(rows)
    assert len({row[0] for row in rows} - {None}) == len(rows)


def test_price_load(warehouse, data):
    result = load_prices(warehouse, data[feeds.MINUTE_BARS])

    totals = run_sql(data.folder, audits.PRICE_LOAD_TOTALS_SQL).to_pydict()
    assert (result.symbols, result.skipped_symbols) == (11, 3)
    assert result.daily_rows == sum(totals["loaded_symbols"])
    assert result.intraday_rows == sum(totals["intraday_rows"])
    assert values(warehouse.read(DIM_DATE), "full_date") == sorted(
        zip(totals["event_date"])
    )
    assert_preserves_existing_rows(
        warehouse, data, FACT_DAILY_PRICES, "id stock_id date_id created_at"
    )
    assert_same_rows(warehouse.read(FACT_DAILY_PRICES), result.daily.drop("action"))
    assert_idempotent(
        warehouse,
        [FACT_DAILY_PRICES, FACT_INTRADAY_PRICES, DIM_DATE],
        lambda: load_prices(
            warehouse, data[feeds.MINUTE_BARS], run_time=datetime(2030, 1, 1)
        ),
    )


def test_price_load_filters_by_date_and_symbol(warehouse, data):
    days = [date(2025, 3, 7)]
    run_time = datetime.fromisoformat("2025-03-08T07:00+07:00")
    result = load_prices(
        warehouse, data[feeds.MINUTE_BARS], days, [" ccc", "nope"], run_time
    )
    changed_rows = values(
        result.daily.filter("action != 'kept'"), "stock_id date_id created_at"
    )
    assert changed_rows == [(STOCK_IDS["CCC"], 20250307, datetime(2025, 3, 8))]
    assert result.skipped_symbols == 1


def test_incremental_intraday_loads_match_full_load(warehouse, data):
    bars_df = data[feeds.MINUTE_BARS]
    for (day,) in values(bars_df.select("event_date").distinct()):
        load_intraday_prices(warehouse, bars_df.filter(bars_df.event_date == day))
    expected = run_sql(data.folder, loads.INTRADAY_FACT_UPSERT_SQL)
    assert_same_rows(
        warehouse.read(FACT_INTRADAY_PRICES).select(expected.column_names), expected
    )


def test_pipeline_failing_during_load_writes_nothing_and_can_be_rerun(
    warehouse, data, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError("stopped before publishing")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionLog, "add", fail_commit)
        chains.run_end_of_day(warehouse, data[feeds.MINUTE_BARS])
    warehouse.refresh()
    assert not warehouse.holds(DIM_DATE) and not warehouse.holds(QUALITY_REPORT)
    for fact_table in (FACT_DAILY_PRICES, FACT_PREDICTIONS):
        assert_same_rows(warehouse.read(fact_table), data[fact_table])

    chains.run_end_of_day(warehouse, data[feeds.MINUTE_BARS])
    checked_counts = set(
        values(warehouse.read(QUALITY_REPORT), "table_name checked_rows")
    )
    assert checked_counts == {
        ("fact_daily_prices", warehouse.read(FACT_DAILY_PRICES).count())
    }
    assert_idempotent(
        warehouse,
        [FACT_DAILY_PRICES, FACT_PREDICTIONS, DIM_DATE, QUALITY_REPORT],
        lambda: chains.run_end_of_day(warehouse, data[feeds.MINUTE_BARS]),
    )


def test_top_movers_pipeline_is_idempotent(warehouse, data):
    chains.run_top_movers_pipeline(warehouse, data[feeds.TICK_MESSAGES])
    quarantined_df = warehouse.read(online.REJECTED_MESSAGES).drop("received_at")
    assert_same_rows(quarantined_df, run_sql(data.folder, ticks.TICK_REJECTS_SQL))
    assert_idempotent(
        warehouse,
        [online.REJECTED_MESSAGES, online.BARS, FACT_DAILY_PRICES],
        lambda: chains.run_top_movers_pipeline(warehouse, data[feeds.TICK_MESSAGES]),
    )


def test_rebuilding_bars_for_one_date_preserves_other_dates(store, data):
    day = date(2025, 3, 7)
    ticks_df = data[feeds.TICKS]
    backfill.rebuild_bars(store, ticks_df)
    backfill.rebuild_bars(store, ticks_df.filter("symbol != 'CCC'"), [day])

    expected_sql = f"FROM ({bars.OHLCV_MINUTE_BARS_SQL}) WHERE symbol <> 'CCC' OR event_date <> '{day}'"
    stored_df = store.read(online.BARS).drop(*bars.BAR_BOOKKEEPING)
    assert_same_rows(stored_df, run_sql(data.folder, expected_sql))


def test_tick_compaction_is_incremental_and_idempotent(store, data):
    backfill.compact_ticks(store, data[feeds.TICKS].filter("seq % 2 = 0"))
    backfill.compact_ticks(store, data[feeds.TICKS].filter("seq % 2 = 1"))
    backfill.compact_ticks(store, store.read(online.RAW_TICKS))
    assert_same_rows(
        store.read(online.RAW_TICKS), run_sql(data.folder, ticks.RAW_TICKS_DEDUP_SQL)
    )


def test_news_source_ids_are_assigned_once(warehouse, data):
    first_run_df = dimension_load.extend_outlets(warehouse, data[feeds.RAW_NEWS])
    second_run_df = dimension_load.extend_outlets(warehouse, data[feeds.RAW_NEWS])

    sources = [source for _, source in set(values(data[feeds.RAW_NEWS], "seq source"))]
    is_new_by_source = {
        "Wire": True,
        "newcomer": True,
        "post": False,
        "silent": False,
        "wire": False,
    }
    expected = [
        (name, is_new, sources.count(name)) for name, is_new in is_new_by_source.items()
    ]
    assert values(first_run_df, "source_name is_new article_count") == expected
    assert_preserves_existing_rows(warehouse, data, DIM_NEWS_SOURCE, "*")
    assert_same_rows(
        second_run_df.filter("NOT is_new").drop("is_new"), first_run_df.drop("is_new")
    )


def brute_force_seed(data_dir):
    """Return new stocks as (symbol, company_name, exchange, industry, sector) and the skip count."""
    raw_records = sorted(
        read_records(feeds.RAW_COMPANY_INFO, data_dir), key=lambda record: record["seq"]
    )
    latest_by_symbol = {
        record["symbol"].strip(" ").upper(): record for record in raw_records
    }
    sector_names = {
        row["sector_id"]: row["sector_name"]
        for row in read_records(DIM_SECTOR, data_dir)
    }
    companies, new_stocks, skipped_count = {}, [], 0
    for row in sorted(
        read_records(DIM_COMPANY, data_dir), key=lambda row: row["company_id"]
    ):
        attributes = row["industry"], sector_names.get(row["sector_id"])
        companies.setdefault((row["company_name"], row["exchange"]), attributes)
    for symbol, record in sorted(latest_by_symbol.items()):
        company_key = record["company_name"], record["exchange"]
        if not symbol or None in (*company_key, record["sector"]):
            skipped_count += 1
            continue
        attributes = companies.setdefault(
            company_key, (record["industry"], record["sector"])
        )
        if symbol not in STOCK_IDS:
            new_stocks.append((symbol, *company_key, *attributes))
    return new_stocks, skipped_count


def test_seeded_stocks_match_reference(spark, data):
    stocks_df = loads.star_seed_load(spark, data.folder)
    new_stocks, _ = brute_force_seed(data.folder)
    assert (
        values(
            stocks_df.filter("is_new"), "symbol company_name exchange industry sector"
        )
        == new_stocks
    )
    assert dict(values(stocks_df.filter("NOT is_new"), "symbol stock_id")) == STOCK_IDS


def test_seeding_preserves_existing_rows_and_is_idempotent(warehouse, data):
    def seed():
        return dimension_load.seed_dimensions(warehouse, data[feeds.RAW_COMPANY_INFO])

    assert seed() == brute_force_seed(data.folder)[1]
    for dimension in (DIM_SECTOR, DIM_COMPANY, DIM_STOCK):
        assert_preserves_existing_rows(warehouse, data, dimension, "*")
    assert_idempotent(warehouse, [DIM_SECTOR, DIM_COMPANY, DIM_STOCK], seed)


def test_seeding_empty_store_resolves_all_foreign_keys(store, data):
    dimension_load.seed_dimensions(store, data[feeds.RAW_COMPANY_INFO])
    stocks_df, companies_df, sectors_df = map(
        store.read, (DIM_STOCK, DIM_COMPANY, DIM_SECTOR)
    )
    joined_df = stocks_df.join(companies_df, "company_id").join(sectors_df, "sector_id")
    assert joined_df.count() == stocks_df.count() > 0


def test_company_refresh_is_idempotent(warehouse, data):
    company_info_df = data[feeds.RAW_COMPANY_INFO]
    dimension_load.refresh_companies(warehouse, company_info_df)
    assert (
        dimension_load.refresh_companies(warehouse, company_info_df)
        .filter("is_changed")
        .isEmpty()
    )
    preserved_columns = "company_id created_at"
    assert values(warehouse.read(DIM_COMPANY), preserved_columns) == values(
        data[DIM_COMPANY], preserved_columns
    )


def test_forecasting_preserves_ids_and_is_idempotent(spark, warehouse, data, tmp_path):
    save_model(spark, LinearModel("steady", 0.01, {}), str(tmp_path / "model"))

    def run_forecasts():
        prediction.run_predictions(warehouse)
        prediction.score_with_saved_model(warehouse, str(tmp_path / "model"))

    run_forecasts()
    assert_preserves_existing_rows(
        warehouse, data, FACT_PREDICTIONS, " ".join(["id", *FACT_PREDICTIONS.key])
    )
    scored_df = warehouse.read(FACT_PREDICTIONS).filter("model_name = 'steady'")
    assert (STOCK_IDS["AAB"], Decimal("10.201")) in values(
        scored_df, "stock_id predicted_close"
    )
    assert_idempotent(warehouse, [FACT_PREDICTIONS], run_forecasts)


def test_forecast_for_single_symbol_as_of_past_date(warehouse, data):
    history_filter = f"stock_id = {STOCK_IDS['AAA']} AND date_id <= 20250115 AND close_price IS NOT NULL"
    _, last_close = values(
        data[FACT_DAILY_PRICES].filter(history_filter), "date_id close_price"
    )[-1]
    predictions_df = prediction.run_predictions(
        warehouse, ["aaa"], datetime(2025, 1, 15, 8), closes=0
    )
    assert values(predictions_df, "target_date predicted_close") == [
        (date(2025, 1, 16), last_close)
    ]

    with pytest.raises(prediction.NoPrices, match="QUIET"):
        prediction.run_predictions(warehouse, ["QUIET"])


def test_incremental_indicator_refresh_preserves_rows_and_ids(warehouse, data):
    upkeep.refresh_indicators(warehouse)
    stored_df = warehouse.read(FACT_TECHNICAL_INDICATORS)
    expected = run_sql(data.folder, indicators.TECHNICAL_INDICATORS_SQL)
    assert_same_rows(stored_df.select(expected.column_names), expected)
    assert len(set(values(stored_df, "id"))) == expected.num_rows
    assert_idempotent(
        warehouse,
        [FACT_TECHNICAL_INDICATORS],
        lambda: upkeep.refresh_indicators(warehouse, since=date(2025, 2, 10)),
    )


def test_lookback_reads_old_closes_only_for_stocks_lacking_recent_ones(spark):
    def get_lookback_rows(*histories: list[int]):
        rows = [
            (stock_id, day, Decimal(1))
            for stock_id, days in enumerate(histories)
            for day in days
        ]
        daily_df = create_table_df(
            spark, FACT_DAILY_PRICES, "stock_id date_id close_price", rows
        )
        return values(
            upkeep.get_closes_before(daily_df, date(2025, 3, 1), 2), "stock_id date_id"
        )

    active = [20240102, 20250226, 20250227, 20250228, 20250303]
    delisted = [20240102, 20240103]
    halted = [20240102, 20240103, 20250228, 20250301]
    newly_listed = [20250303]
    assert get_lookback_rows(active, delisted) == [(0, 20250227), (0, 20250228)]
    assert get_lookback_rows(halted, delisted, newly_listed) == [
        (0, 20240103),
        (0, 20250228),
    ]


def test_star_schema_refresh_is_idempotent(warehouse, data):
    def refresh():
        return chains.refresh_star_schema(
            warehouse, data[feeds.RAW_COMPANY_INFO], data[feeds.MINUTE_BARS]
        )

    assert refresh().listed_stocks == len(brute_force_seed(data.folder)[0])
    tables = [DIM_STOCK, FACT_DAILY_PRICES, FACT_TECHNICAL_INDICATORS, QUALITY_REPORT]
    assert_idempotent(warehouse, tables, refresh)


def test_news_pipeline_inserts_nothing_on_rerun(warehouse, data):
    runs = [
        chains.run_news_pipeline(warehouse, warehouse, data[feeds.RAW_NEWS])
        for _ in range(2)
    ]
    assert runs[0].load.inserted_facts > runs[1].load.inserted_facts == 0


def build_bars_from_trades(spark, *trades):
    """Build minute bars for one stock from (seq, time, price, volume) tuples."""
    rows = [
        (seq, "AAA", parse_ts(time).date(), parse_ts(time), *rest)
        for seq, time, *rest in trades
    ]
    columns = "seq symbol event_date event_time price volume"
    return build_minute_bars(create_table_df(spark, feeds.TICKS, columns, rows))


def test_incremental_load_upserts_only_changed_dates(spark, warehouse, data):
    bar_store = data.empty_store()
    first_run_time = parse_ts("06:00")
    second_run_time = parse_ts("07:00")

    def ingest_and_load(run_time, *new_ticks):
        bar_store.publish(
            upserting(bar_store, online.BARS, build_bars_from_trades(spark, *new_ticks))
        )
        return load_changed_prices(warehouse, bar_store, run_time)

    ingest_and_load(
        first_run_time, (1, "2024-01-04 03:00", 1.0, 10), (2, "03:00", 2.0, 20)
    )
    initial_ids = values(warehouse.read(FACT_INTRADAY_PRICES), "event_time id")
    late_ticks = [(3, "2024-01-04 03:00:30", 3.0, 5), (4, "2024-01-04 03:01", 4.0, 1)]
    result = ingest_and_load(second_run_time, *late_ticks)

    assert (result.daily_rows, result.intraday_rows) == (1, 2)
    intraday_df = warehouse.read(FACT_INTRADAY_PRICES)
    expected = [
        (2, 20, first_run_time),
        (3, 15, first_run_time),
        (4, 1, second_run_time),
    ]
    assert values(intraday_df, "close_price volume created_at") == expected
    assert set(initial_ids) < set(values(intraday_df, "event_time id"))
    assert len(set(values(intraday_df, "id"))) == 3
    daily_df = warehouse.read(FACT_DAILY_PRICES, [20240104])
    assert values(daily_df, "close_price volume created_at") == [
        (4, 16, first_run_time)
    ]
    assert load_changed_prices(warehouse, bar_store) is None


def test_daily_volume_overflow_yields_null_without_failing_load(spark, warehouse):
    overflow_bars_df = build_bars_from_trades(
        spark, (1, "03:00", 1.0, 2**63 - 1), (2, "03:01", 2.0, 1)
    )
    inserted_df = load_prices(warehouse, overflow_bars_df).daily.filter(
        "action = 'inserted'"
    )
    assert values(inserted_df, "close_price volume") == [(2, None)]
