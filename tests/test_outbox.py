import pytest

from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import stream_files
from marketspark.sources.store import Append, TableStore
from marketspark.sources.warehouse import DIM_STOCK
from marketspark.streaming import outbox
from marketspark.streaming.outbox import OUTBOX, keep_outbox, merge_adjacent_runs
from marketspark.streaming.target import await_termination
from tests.support import (
    assert_unpickles_without_package,
    parse_ts,
    insert_stock,
    make_tick_message,
    count_written_rows,
    values,
    write_file,
)


def collect_runs(outbox_df) -> set[tuple]:
    rows = values(outbox_df, "symbol first_push last_push status price")
    return {
        (symbol, first.second, last.second, *rest)
        for symbol, first, last, *rest in rows
    }


def test_pushes_match_expected_across_restarts_and_crash(
    spark, store, target, tmp_path, monkeypatch
):
    def read_outbox():
        return TableStore(spark, target.output).read(OUTBOX)

    def run_stream(*messages) -> set[tuple]:
        """Restart the query with additional messages and return the newly written push runs."""
        runs_before = collect_runs(read_outbox())
        topic_dir = tmp_path / "topic"
        if messages:
            write_file(
                TICK_MESSAGES,
                list(messages),
                topic_dir / f"{messages[0]['seq']}.parquet",
            )
        stream_df = stream_files(spark, TICK_MESSAGES, str(topic_dir))
        options = {"wait_seconds": 3, "state_partitions": 2}
        await_termination(
            keep_outbox(
                stream_df, target, store, parse_ts("03:00"), ["a", "b", "d"], **options
            )
        )
        assert runs_before <= (runs_after := collect_runs(read_outbox()))
        return runs_after - runs_before

    for stock_id, symbol in enumerate("ABC"):
        insert_stock(store, stock_id, symbol)
    first_ticks = make_tick_message(1, "02:59:00", "A", "02:59", 10), make_tick_message(
        2, "03:00:01.9", "a", "02:00", 11
    )
    next_ticks = make_tick_message(3, "03:00:04", "A", "03:00", 12), make_tick_message(
        4, "03:00:05", "C", "03:00"
    )
    assert run_stream(*first_ticks, *next_ticks) == {
        ("A", 2, 2, "fresh", 11),
        ("B", 2, 2, "placeholder", None),
    }

    # Even an unparseable message advances the watermark and fires the timers of idle symbols.
    assert run_stream({"seq": 9, "received_at": parse_ts("03:00:12")}) == {
        ("A", 4, 4, "stale", 11),
        ("A", 6, 6, "fresh", 12),
        ("A", 8, 8, "stale", 12),
        ("B", 4, 8, "placeholder", None),
    }

    # Crash the job right after it publishes pushes, so Spark replays that micro-batch.
    def publish_then_fail(
        self, *changes, original_publish=TableStore.publish, **options
    ):
        original_publish(self, *changes, **options)
        if not self.read_last_written(OUTBOX).isEmpty():
            raise OSError("lost the machine")

    insert_stock(store, 3, "D")
    late_ticks = make_tick_message(5, "03:00:05", "B", "03:00", 20), make_tick_message(
        0, "03:00:06", "A", "03:00", 9
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the machine"
    ):
        patch.setattr(TableStore, "publish", publish_then_fail)
        run_stream(
            *late_ticks,
            next_ticks[0],
            make_tick_message(10, "03:00:15", "D", "03:00", 30),
        )
    assert run_stream() == set()
    run_stream({"seq": 11, "received_at": parse_ts("03:00:19")})

    assert collect_runs(merge_adjacent_runs(read_outbox())) == {
        ("A", 2, 2, "fresh", 11),
        ("A", 4, 4, "stale", 11),
        ("A", 6, 6, "fresh", 12),
        ("A", 8, 16, "stale", 12),
        ("B", 2, 8, "placeholder", None),
        ("B", 10, 10, "fresh", 20),
        ("B", 12, 16, "stale", 20),
        ("D", 10, 14, "placeholder", None),
        ("D", 16, 16, "fresh", 30),
    }
    assert values(read_outbox().groupBy("symbol").sum("push_count")) == [
        ("A", 8),
        ("B", 8),
        ("D", 4),
    ]
    assert (
        count_written_rows(TableStore(spark, target.output), OUTBOX)
        == read_outbox().count()
    )


def test_grouped_symbols_share_timers_and_get_independent_pushes(
    spark, store, target, tmp_path
):
    stocks_df = spark.range(300).selectExpr(
        "id AS stock_id", "concat('S', id) AS symbol"
    )
    store.publish(Append(DIM_STOCK, stocks_df))
    ticks = [
        make_tick_message(n, f"03:00:0{1 + n % 2 * 2}", f"S{n}", "03:00", n)
        for n in range(1, 300)
    ]
    watermark_message = {"seq": 300, "received_at": parse_ts("03:00:16")}
    write_file(
        TICK_MESSAGES, [*ticks, watermark_message], tmp_path / "topic" / "all.parquet"
    )
    stream_df = stream_files(spark, TICK_MESSAGES, str(tmp_path / "topic"))
    query = keep_outbox(
        stream_df, target, store, parse_ts("03:00"), state_partitions=2, symbol_groups=3
    )
    await_termination(query)

    even_runs = [(2, 2, "fresh"), (4, 6, "stale")]
    odd_runs = [(2, 2, "placeholder"), (4, 4, "fresh"), (6, 6, "stale")]
    expected = {
        (f"S{n}", first, last, status, None if status == "placeholder" else n)
        for n in range(1, 300)
        for first, last, status in (odd_runs if n % 2 else even_runs)
    }
    actual = collect_runs(TableStore(spark, target.output).read(OUTBOX))
    assert actual == expected | {("S0", 2, 6, "placeholder", None)}
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 3


def test_rejects_zero_push_interval(spark, store, target):
    with pytest.raises(ValueError, match="millisecond"):
        keep_outbox(
            store.read(TICK_MESSAGES), target, store, parse_ts("03:00"), push_seconds=0
        )


def test_push_processor_unpickles_without_package_installed():
    assert_unpickles_without_package(outbox._PushProcessor(2000, 0))
