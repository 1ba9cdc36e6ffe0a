"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from marketspark.operators.ticks import latest_ticks, deduplicate_ticks
from marketspark.queries import streams, ticks
from marketspark.queries.catalog import get_all_queries, get_reference_sql
from marketspark.queries.market_data import MarketData
from marketspark.sources import online
from marketspark.sources.feeds import MINUTE_BARS, RAW_NEWS, TICK_MESSAGES, TICKS
from marketspark.sources.readers import stream_files
from marketspark.sources.store import TableStore
from marketspark.streaming import alerts, daily, ingest, prices
from marketspark.streaming.target import await_termination
from tests.support import (
    assert_same_rows,
    parse_ts,
    insert_stock,
    plain_files,
    run_sql,
    values,
    write_file,
)

# A watermark inherently depends on batch boundaries, so that stream is tested separately.
STREAMING_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ == streams.__name__
]
STREAMING_QUERIES.remove(streams.stream_bars_watermark)


class RawFileStore(TableStore):
    """A store that reads table files directly, bypassing the `TableStore` read logic."""

    read = plain_files


@pytest.fixture
def rough_ride(spark, target, monkeypatch) -> None:
    """Make streams read one out-of-order file per batch and crash after publishing the second."""
    original_publish = TableStore.publish

    def publish_and_crash(store, *changes, batch, last):
        original_publish(store, *changes, batch=batch, last=last)
        if batch[1] == 1:
            raise ConnectionError("stopped before Spark noted the batch")

    def stream_with_restart(data, feed, job, *args):
        def run_stream():
            stream_df = stream_files(
                spark, feed, feed.location_in(data.folder), files_per_batch=1
            )
            await_termination(job(stream_df, target, *args))

        with pytest.raises(StreamingQueryException, match="stopped before Spark noted"):
            run_stream()
        run_stream()
        return RawFileStore(spark, target.output)

    def replay_topic(data, batch_boundaries, job, *args):
        return stream_with_restart(data, TICK_MESSAGES, job, *args)

    monkeypatch.setattr(MarketData, "replay_topic", replay_topic)
    monkeypatch.setattr(TableStore, "publish", publish_and_crash)
    monkeypatch.setattr(MarketData, "stream_through", stream_with_restart)


@pytest.mark.usefixtures("rough_ride")
@pytest.mark.parametrize("query", [*STREAMING_QUERIES])
def test_result_is_unaffected_by_batching_and_replay(spark, awkward_market, query):
    assert_same_rows(
        query(spark, awkward_market), run_sql(awkward_market, get_reference_sql(query))
    )


@pytest.mark.usefixtures("rough_ride")
def test_ingest_maintains_all_output_tables(spark, awkward_market, capsys):
    store = MarketData(spark, awkward_market).stream_through(
        TICK_MESSAGES, ingest.ingest_ticks
    )
    accepted_df = ticks.tick_normalize(spark, awkward_market)
    assert_same_rows(store.read(online.RAW_TICKS), deduplicate_ticks(accepted_df))
    assert_same_rows(store.read(online.LATEST_PRICES), latest_ticks(accepted_df))
    quarantined_df = store.read(online.REJECTED_MESSAGES).drop("received_at")
    assert_same_rows(quarantined_df, run_sql(awkward_market, ticks.TICK_REJECTS_SQL))

    TableStore(spark, store.root).read(online.BARS).filter(
        "event_date = '2025-03-07'"
    ).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan and "Aggregate" not in plan


@pytest.mark.usefixtures("rough_ride")
def test_late_ticks_are_quarantined_exactly_once(spark, awkward_market):
    data = MarketData(spark, awkward_market)
    store = data.stream_through(TICK_MESSAGES, ingest.keep_on_time_bars)
    late_ticks_sql = f"""SELECT * EXCLUDE (shard, payload, reason) FROM ({ticks.ACCEPTED_MESSAGES_SQL})
        WHERE received_at > event_time + INTERVAL 10 MINUTE"""
    assert_same_rows(
        store.read(ingest.LATE_TICKS), run_sql(awkward_market, late_ticks_sql)
    )


@pytest.mark.usefixtures("rough_ride")
def test_history_files_store_at_most_forty_prices_per_symbol(spark, awkward_market):
    store = MarketData(spark, awkward_market).stream_through(
        TICKS, prices.keep_price_histories
    )
    histories_df = spark.read.parquet(*store.read(online.PRICE_HISTORIES).inputFiles())
    counts_df = (
        histories_df.selectExpr("symbol", "explode(recent)").groupBy("symbol").count()
    )
    assert max(values(counts_df, "count")) == (40,)


def test_ingest_handles_extreme_timestamps_and_values(spark, target, tmp_path):
    # Synthetic messages with valid but extreme values.
    event_times = ["0001-01-01T00:00:00+07:00", "9999-12-31T23:59:59-05:00"]
    for seq, event_time in enumerate(event_times * 2):
        tick = {
            "symbol": "A",
            "event_time": event_time,
            "price": 1e308,
            "volume": 2**63 - 1,
        }
        message = {
            "seq": seq,
            "received_at": parse_ts("03:00"),
            "payload": json.dumps(tick),
        }
        write_file(TICK_MESSAGES, [message], tmp_path / f"topic/{seq}.parquet")

    messages_df = stream_files(
        spark, TICK_MESSAGES, str(tmp_path / "topic"), files_per_batch=2
    )
    await_termination(ingest.ingest_ticks(messages_df, target))
    bars_df = TableStore(spark, target.output).read(online.BARS)
    expected = [(date.min, 2, None), (date.max, 2, None)]
    assert values(bars_df, "event_date tick_count volume") == expected


def test_stock_added_between_batches_is_included_in_next_batch(running, store):
    def make_bars(time_str):
        time_fields = {
            "event_date": parse_ts(time_str).date(),
            "window_start": parse_ts(time_str),
        }
        return [time_fields | {"symbol": symbol} for symbol in "AB"]

    insert_stock(store, 1, "A")
    process_batch = running(MINUTE_BARS, daily.keep_daily_prices, store)
    process_batch(*make_bars("03:00"))
    insert_stock(store, 2, "B")
    daily_prices_df = process_batch(*make_bars("03:01")).read(
        daily.RUNNING_DAILY_PRICES
    )
    assert values(daily_prices_df, "stock_id bar_count") == [(1, 2), (2, 1)]


def test_recrawled_article_does_not_write_duplicate_alert(spark, running, store):
    article = {"url": "https://news.example/1", "symbols": ["A", "B"]}
    insert_stock(store, 1, "A")
    process_batch = running(RAW_NEWS, alerts.raise_news_alerts, store)
    process_batch(article | {"seq": 5})
    insert_stock(store, 2, "B")
    output_store = process_batch(article | {"seq": 6})
    all_written_df = spark.read.parquet(
        f"{output_store.root}/{alerts.NEWS_ALERTS.name}"
    )
    assert values(all_written_df, "symbol seq") == [("A", 5), ("B", 6)]

    output_store = process_batch(article | {"seq": 1, "symbols": ["A"]})
    assert values(plain_files(output_store, alerts.NEWS_ALERTS), "symbol seq") == [
        ("A", 1),
        ("B", 6),
    ]


def test_batch_rewrites_only_affected_files(running):
    def make_tick(seq, time_str):
        return {
            "seq": seq,
            "symbol": "A",
            "event_date": parse_ts(time_str).date(),
            "event_time": parse_ts(time_str),
        }

    process_batch = running(TICKS, prices.archive_ticks)
    initial_dirs = process_batch(make_tick(1, "03:10"), make_tick(2, "04:10")).folders(
        prices.TICK_ARCHIVE
    )
    output_store = process_batch(make_tick(3, "04:10"), make_tick(4, "04:20"))
    assert len(initial_dirs) == 2 and {*initial_dirs} < {
        *output_store.folders(prices.TICK_ARCHIVE)
    }
    assert values(plain_files(output_store, prices.TICK_ARCHIVE), "first_seq") == [
        (1,),
        (2,),
        (4,),
    ]

    output_store = process_batch(make_tick(0, "04:10"))
    assert len({*initial_dirs} & {*output_store.folders(prices.TICK_ARCHIVE)}) == 1
    assert values(plain_files(output_store, prices.TICK_ARCHIVE), "first_seq") == [
        (0,),
        (1,),
        (4,),
    ]
