import pytest

from marketspark.cli import COMMANDS, main
from marketspark.queries.daily import TOP_GAINERS_SQL
from marketspark.sources.online import BARS
from marketspark.sources.store import TableStore
from marketspark.sources.warehouse import DIM_STOCK, FACT_NEWS, FACT_PREDICTIONS
from tests.support import assert_same_rows, run_sql, values


@pytest.mark.parametrize("job", COMMANDS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert f"usage: marketspark {job}" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, awkward_market, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "top_gainers", "--data", awkward_market, "--output", output_path],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(awkward_market, TOP_GAINERS_SQL)
    )


def test_jobs_run_end_to_end_from_empty_stores(spark, awkward_market, tmp_path, capsys):
    feeds = awkward_market
    online = tmp_path / "online"
    dw = tmp_path / "warehouse"
    page_path = f"{tmp_path}/page"
    for command in [
        f"seed --store {dw} --source {feeds}/raw_company_info.parquet",
        f"""stream ingest --store {online} --source {feeds}/tick_messages.parquet
            --progress {tmp_path}/progress""",
        f"load-prices --store {dw} --source {online} --format store --dates 2025-03-07,2025-03-08",
        f"load-changes --store {dw} --online {online} --run-time 2025-03-11",
        f"store-news --store {online} --source {feeds}/raw_news.parquet --enrich --warehouse {dw}",
        f"load-news --store {dw} --source {online} --format store --outlets wire",
        f"predict --store {dw} --run-time 2025-03-08",
        f"publish-pages --store {dw} --online {online} --pages {tmp_path}/pages",
        f"refresh-pages --store {dw} --online {online} --pages {tmp_path}/pages",
        f"all-pages --pages {tmp_path}/pages --day 2025-03-07 --bars 2 --output {tmp_path}/all",
        f"page --pages {tmp_path}/pages --symbol aaa --day 2025-03-07 --bars 2 --output {page_path}",
        f"show price_board --store {dw} --online {online} --output {tmp_path}/board",
        f"tidy --store {online}",
        f"show quote --store {dw} --online {online} --symbol unheard",
    ]:
        main(command.split(), spark)

    stocks_df = TableStore(spark, str(dw)).read(DIM_STOCK)
    assert values(spark.read.parquet(f"{tmp_path}/board"), "symbol") == values(
        stocks_df, "symbol"
    )
    assert "UNHEARD" in capsys.readouterr().out
    assert len(spark.read.parquet(page_path).first().bar_closes) == 2
    assert (
        spark.read.parquet(page_path).first()
        in spark.read.parquet(f"{tmp_path}/all").collect()
    )
    with pytest.raises(SystemExit, match="needs --day"):
        main(f"show intraday --store {online} --symbol aaa".split(), spark)
    warehouse = TableStore(spark, str(dw))
    target_dates_df = (
        warehouse.read(FACT_PREDICTIONS).selectExpr("string(target_date)").distinct()
    )
    assert values(target_dates_df) == [("2025-03-09",)]
    assert warehouse.read(FACT_NEWS).select("source_id").distinct().count() == 1


def test_remaining_jobs_run_on_imported_warehouse(
    spark, awkward_market, tmp_path, capsys
):
    feeds, store = awkward_market, tmp_path / "store"
    expected_output_by_command = {
        f"import-warehouse --data {feeds}": "",
        f"refresh-companies --source {feeds}/raw_company_info.parquet": "true",
        f"compact-ticks --source {feeds}/ticks.parquet --dates 2025-03-07": "",
        f"rebuild-bars --source {feeds}/ticks.parquet --dates 2025-03-07": "",
        f"end-of-day --source {store} --format store": "2025-03-08",
        f"movers --source {feeds}/tick_messages.parquet --length 1": "losers",
        f"stream price-alerts --source {feeds}/ticks.parquet --progress {tmp_path}/progress": "",
        f"train --model {tmp_path}/model --split-date 2025-01-15": "boosted_trees",
        f"score --model {tmp_path}/model": "2025-03-11",
        f"train --model {tmp_path}/model --kind linear": "linear_regression",
        f"""stream timed-feed --source {feeds}/tick_messages.parquet --progress {tmp_path}/feed
            --symbols quiet --push-seconds 60""": "",
        f"""stream outbox --source {feeds}/tick_messages.parquet --progress {tmp_path}/outbox
            --symbols quiet --after 2025-03-07 --wait-seconds 5 --state-partitions 1""": "",
        "show pushes --after 2025-03-09": "placeholder",
        f"store-crawl --source {feeds}/raw_news.parquet --by-name": "stored",
        "load-news-changes --run-time 2025-03-11": "inserted_facts",
        "show attempts": "succeeded",
        "indicators --since 2025-01-01": "",
        "check": "long_symbol",
        "ask gainers": "answered",
        "show stocks --text bbb": "BBB2",
    }
    for command, expected_output in expected_output_by_command.items():
        main([*command.split(), "--store", str(store)], spark)
        assert expected_output in capsys.readouterr().out, command

    with pytest.raises(SystemExit, match="QUIET has no daily closes"):
        main(f"predict --store {store} --symbols quiet".split(), spark)


def test_rebuild_after_ingest_leaves_bars_unchanged(spark, awkward_market, tmp_path):
    store = str(tmp_path / "store")
    topic = f"{awkward_market}/tick_messages.parquet"
    main(
        f"stream ingest --store {store} --source {topic} --progress {tmp_path}/p".split(),
        spark,
    )
    ingested_bars_df = TableStore(spark, store).read(BARS)
    with pytest.raises(SystemExit, match="does not hold all ticks"):
        main(
            f"rebuild-bars --store {store} --source {store} --format store".split(),
            spark,
        )
    main(f"rebuild-bars --store {store} --source {topic} --messages".split(), spark)
    assert_same_rows(TableStore(spark, store).read(BARS), ingested_bars_df)
