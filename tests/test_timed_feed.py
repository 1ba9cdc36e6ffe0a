import time
from datetime import timedelta

from marketspark.functions.times import utc_time
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import stream_files
from marketspark.sources.store import TableStore
from marketspark.streaming.target import StreamTarget, await_termination
from marketspark.streaming.timed_feed import (
    TIMED_FEED,
    keep_timed_feed,
    read_pushes_since,
)
from tests.support import (
    parse_ts,
    insert_stock,
    make_tick_message,
    plain_files,
    values,
    write_file,
)


def collect_runs(df) -> list[tuple]:
    rows = values(df, "symbol first_push last_push push_count status price")
    return [
        (symbol, first_push.second, last_push.second, *rest)
        for symbol, first_push, last_push, *rest in rows
    ]


def test_feed_matches_expected_runs_with_restart_after_each_batch(
    spark, store, target, tmp_path
):
    def process_batch(*messages):
        write_file(
            TICK_MESSAGES,
            list(messages),
            tmp_path / f"topic/{messages[0]['seq']}.parquet",
        )
        messages_df = stream_files(spark, TICK_MESSAGES, str(tmp_path / "topic"))
        await_termination(
            keep_timed_feed(messages_df, target, store, symbols=["a", "b"])
        )
        return collect_runs(plain_files(TableStore(spark, target.output), TIMED_FEED))

    for stock_id, symbol in enumerate("ABC"):
        insert_stock(store, stock_id, symbol)
    first_batch = make_tick_message(1, "03:00:00", "A", "03:00", 10), make_tick_message(
        2, "03:00:01.9", "a", "02:00", 11
    )
    assert process_batch(*first_batch) == [
        ("A", 2, 2, 1, "fresh", 11),
        ("B", 2, 2, 1, "placeholder", None),
    ]

    # Even an unparseable message advances the clock for idle symbols.
    assert process_batch({"seq": 9, "received_at": parse_ts("03:00:09")}) == [
        ("A", 2, 2, 1, "fresh", 11),
        ("A", 4, 10, 4, "stale", 11),
        ("B", 2, 10, 5, "placeholder", None),
    ]
    late_batch = make_tick_message(5, "03:00:05", "B", "03:00", 20), make_tick_message(
        0, "03:00:06", "A", "03:00", 9
    )
    assert process_batch(*late_batch, first_batch[1]) == [
        ("A", 2, 2, 1, "fresh", 11),
        ("A", 4, 10, 4, "stale", 11),
        ("B", 2, 4, 2, "placeholder", None),
        ("B", 6, 6, 1, "fresh", 20),
        ("B", 8, 10, 2, "stale", 20),
    ]
    new_pushes_df = read_pushes_since(
        TableStore(spark, target.output), parse_ts("03:00:06"), "b"
    )
    assert collect_runs(new_pushes_df) == [("B", 8, 10, 2, "stale", 20)]


def test_wall_clock_mode_keeps_pushing_while_topic_is_idle(spark, store, tmp_path):
    now = utc_time()
    write_file(
        TICK_MESSAGES,
        [make_tick_message(1, str(now), "A", str(now))],
        tmp_path / "topic/1.parquet",
    )
    insert_stock(store, 1, "A")
    messages_df = stream_files(spark, TICK_MESSAGES, str(tmp_path / "topic"))
    target = StreamTarget(store.root, str(tmp_path / "progress"), "100 milliseconds")
    query = keep_timed_feed(
        messages_df, target, store, push_seconds=0.5, wall_clock=True
    )
    try:
        deadline, later_pushes = time.monotonic() + 120, []
        while not later_pushes and query.isActive and time.monotonic() < deadline:
            time.sleep(0.5)
            pushes_df = read_pushes_since(
                TableStore(spark, store.root), now + timedelta(seconds=2)
            )
            later_pushes = values(pushes_df, "status seq")
    finally:
        query.stop()
    assert later_pushes == [("stale", 1)]
