"""Verify that upserts rewrite only the affected files and need no merge on read."""

from datetime import timedelta
from random import Random

import pytest

from marketspark import session
from marketspark.plans.upkeep import compact
from marketspark.sources import online, upserts
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.online import RAW_TICKS
from marketspark.sources.upserts import upserting
from marketspark.streaming import ingest
from marketspark.streaming.deliveries import get_ledger_table
from tests.support import (
    parse_ts,
    create_table_df,
    make_tick_message,
    plain_files,
    count_written_rows,
    values,
)


def upsert(store, *ticks):
    rows = [
        (symbol, seq, parse_ts("03:00").date(), parse_ts("03:00"))
        for symbol, seq in ticks
    ]
    batch_df = create_table_df(
        store.spark, RAW_TICKS, "symbol seq event_date event_time", rows
    )
    store.publish(upserting(store, RAW_TICKS, batch_df))


def test_write_amplification_is_bounded_for_twenty_batches_in_one_hour(running):
    deliver, seq = running(TICK_MESSAGES, ingest.ingest_ticks), 0
    for batch in range(20):
        # Batch boundaries fall mid-minute, and every fifth batch resends a much older tick.
        seconds = [
            *range(170 * batch, 170 * (batch + 1), 10),
            *[30 * batch] * (batch % 5 == 4),
        ]
        times = [
            str(parse_ts("03:00") + timedelta(seconds=second)) for second in seconds
        ]
        store = deliver(
            *(
                make_tick_message(seq := seq + 1, t, symbol, t)
                for t in times
                for symbol in "AB"
            )
        )

    for table, max_amplification in [
        (get_ledger_table("ingest"), 1),
        (RAW_TICKS, 1.25),
        (online.BARS, 2.5),
    ]:
        assert (
            count_written_rows(store, table)
            <= max_amplification * plain_files(store, table).count()
        )
    assert store.read(online.BARS).groupBy().sum("tick_count").first()[0] == seq


def test_upsert_rewrites_only_files_with_changed_rows(spark, store):
    with session.with_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        upsert(store, *((symbol, 5) for symbol in "ABCDEF"))
    upsert(store, ("A", 6), ("C", 4), ("G", 1))
    assert count_written_rows(store, RAW_TICKS) == 6 + 3
    upsert(store, ("F", 7))
    assert count_written_rows(store, RAW_TICKS) == 6 + 3 + 2
    expected = list(zip("ABCDEFG", [6, 5, 5, 5, 5, 7, 1]))
    assert values(plain_files(store, RAW_TICKS), "symbol seq") == expected


@pytest.mark.parametrize("broadcast_bytes", [session.MAX_BROADCAST_BYTES, 0])
def test_partition_over_write_limit_compacts_small_files(
    store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(upserts, "MAX_WRITES_PER_PARTITION", 2)
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, expected = Random(broadcast_bytes), {}
    for _ in range(7):
        ticks = [
            (symbol, rng.randrange(100)) for symbol in rng.sample("ABCDEFGHIJKL", 3)
        ]
        upsert(store, *ticks)
        expected |= {symbol: max(seq, expected.get(symbol, 0)) for symbol, seq in ticks}
        assert (
            len({path.split("/write=")[1][:36] for path in store.folders(RAW_TICKS)})
            <= 3
        )
    assert values(plain_files(store, RAW_TICKS), "symbol seq") == sorted(
        expected.items()
    )


def test_existing_rows_are_filtered_to_batch_keys_before_any_shuffle(
    store, monkeypatch, capsys
):
    def print_plan(existing_df):
        existing_df.explain()
        return []

    upsert(store, ("A", 1))
    monkeypatch.setattr(upserts, "files_of", print_plan)
    upsert(store, ("B", 1))
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_compaction_preserves_rows_in_a_single_directory(store):
    upsert(store, ("A", 1))
    upsert(store, ("B", 2))
    compact(store, RAW_TICKS)
    assert len(store.folders(RAW_TICKS)) == 1
    assert values(plain_files(store, RAW_TICKS), "symbol seq") == [("A", 1), ("B", 2)]
