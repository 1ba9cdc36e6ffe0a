from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marketspark.monitoring import get_batch_log_table, run_monitored
from marketspark.queries.streams import WATERMARKED_BARS_SQL
from marketspark.queries.ticks import ACCEPTED_MESSAGES_SQL
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import stream_files
from marketspark.sources.store import TableStore
from marketspark.streaming.target import await_termination
from marketspark.streaming.watermark import (
    TICKS_BEHIND_WATERMARK,
    read_bars_with_late_counts,
    keep_watermarked_bars,
)
from tests.support import (
    assert_same_rows,
    make_tick_message,
    read_records,
    run_sql,
    values,
    write_ordered_files,
)


def test_watermark_closes_windows_and_evicts_state(spark, target, tmp_path):
    store = TableStore(spark, target.output)
    topic_dir = tmp_path / "topic"
    early_ticks = [
        make_tick_message(n, "03:00", "A", f"03:0{n}:30", n) for n in range(1, 6)
    ]
    pre_epoch_tick = make_tick_message(0, "03:00", "A", "1969-12-31 23:00", 0)
    batches = [
        [pre_epoch_tick, *early_ticks],
        # This batch advances the watermark to 03:05:20, closing every window before 03:05.
        [
            make_tick_message(6, "03:15", "B", "03:15:20", 6),
            make_tick_message(7, "03:15", "A", "03:01:00", 7),
        ],
        [
            make_tick_message(8, "03:16", "A", "03:04:59", 8),
            make_tick_message(9, "03:16", "A", "03:05:01", 9),
            *early_ticks,
        ],
    ]
    write_ordered_files(TICK_MESSAGES, batches, topic_dir)
    messages = stream_files(spark, TICK_MESSAGES, str(topic_dir), files_per_batch=1)
    run_monitored(store, "bars", partial(keep_watermarked_bars, messages, target))

    store.refresh()
    columns = "open_price close_price tick_count late_count is_closed"
    assert values(read_bars_with_late_counts(store), columns) == [
        (0, 0, 1, 0, True),
        (1, 7, 2, 0, True),
        (2, 2, 1, 0, True),
        (3, 3, 1, 0, True),
        (4, 4, 1, 1, True),
        (5, 9, 2, 0, False),
        (6, 6, 1, 0, False),
    ]
    assert values(store.read(TICKS_BEHIND_WATERMARK), "seq") == [(8,)]
    state_row_counts = values(
        store.read(get_batch_log_table("bars")), "batch_no state_rows"
    )
    assert state_row_counts == [(0, [6, 6]), (1, [6, 7]), (2, [2, 3])]

    with pytest.raises(StreamingQueryException, match="their own progress folder"):
        await_termination(
            keep_watermarked_bars(
                messages, replace(target, progress=f"{tmp_path}/other")
            )
        )


def test_no_ticks_are_lost_with_out_of_order_files_and_restarts(
    spark, awkward_market, target, tmp_path, monkeypatch
):
    records = read_records(TICK_MESSAGES, awkward_market)
    write_ordered_files(
        TICK_MESSAGES, [records[offset::4] for offset in range(4)], tmp_path / "topic"
    )
    original_publish = TableStore.publish
    failure_points = {1: "after", 2: "before"}

    def flaky_publish(store, *changes, batch, last):
        failure_point = failure_points.pop(batch[1], None)
        if failure_point != "before":
            original_publish(store, *changes, batch=batch, last=last)
        if failure_point:
            raise ConnectionError("stopped")

    def run_stream():
        messages = stream_files(
            spark, TICK_MESSAGES, str(tmp_path / "topic"), files_per_batch=1
        )
        await_termination(keep_watermarked_bars(messages, target))

    monkeypatch.setattr(TableStore, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream()
    run_stream()

    reference_sql = f"""
    WITH delivered AS MATERIALIZED (
        FROM ({ACCEPTED_MESSAGES_SQL}) JOIN (
            SELECT seq, min(filename) AS batch
            FROM read_parquet('{tmp_path}/topic/*.parquet', filename = true) GROUP BY seq
        ) USING (seq)
    )
    FROM ({WATERMARKED_BARS_SQL})"""
    bars = read_bars_with_late_counts(TableStore(spark, target.output))
    assert_same_rows(bars, run_sql(awkward_market, reference_sql))
    tick_count, late_count = bars.groupBy().sum("tick_count", "late_count").first()
    assert (
        late_count > 0
        and tick_count + late_count
        == run_sql(awkward_market, ACCEPTED_MESSAGES_SQL).num_rows
    )
