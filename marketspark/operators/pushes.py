"""A run-length encoded feed that pushes each symbol's latest price at a fixed interval.

A symbol with no new ticks has the same tick pushed repeatedly. One run represents all of those
pushes, so the feed has at most two rows per pushed tick, however long the gaps between ticks are.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
    window,
)

from marketspark.functions.times import micros_between
from marketspark.operators.board import PLACEHOLDER_SOURCE
from marketspark.operators.ticks import last_arrival_aggregates

PLACEHOLDER = "placeholder"
FRESH = "fresh"
STALE = "stale"
PUSH_FIELDS = ("seq", "price", "volume", "event_time", "source")

_MICROSECOND = timedelta(microseconds=1)


def next_push_time(time_column: str, interval: timedelta) -> Column:
    """Return the first push time strictly after the timestamp in `time_column`."""
    return window(time_column, f"{interval // _MICROSECOND} microseconds")["end"]


def compute_push_runs(
    candidates: DataFrame, last_push: Column, interval: timedelta
) -> DataFrame:
    """Return each symbol's runs of identical pushes, from its earliest candidate to `last_push`.

    A candidate has a `symbol`, the PUSH_FIELDS of a tick, and the `first_push` it is eligible for;
    a null seq marks a placeholder. Each push sends the highest eligible seq so far, which is fresh
    the first time and stale after that. `replaced_at` is the time the next tick is pushed, or null
    for the symbol's current tick. Duplicate candidates do not affect the result.

    Candidates are first reduced to one per push, so the time range bounds each symbol's window.
    """
    seq = col("seq")
    first_push = col("first_push")
    step = lit(interval)
    symbol_window = Window.partitionBy("symbol").orderBy("first_push")
    max_seq = F.max(seq).over(symbol_window)
    previous_max_seq = F.max(seq).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_sent = (row_number().over(symbol_window) == 1) | ~max_seq.eqNullSafe(
        previous_max_seq
    )
    pushed = (
        candidates.groupBy("symbol", "first_push")
        .agg(*last_arrival_aggregates(*PUSH_FIELDS))
        .withColumn("is_sent", is_sent)
        .filter("is_sent")
        .withColumn("replaced_at", lead(first_push).over(symbol_window))
    )

    def build_run(start: Column, end: Column, status: str) -> Column:
        bounds = start.alias("first_push"), end.alias("last_push")
        return struct(*bounds, lit(status).alias("status"))

    run_end = coalesce(col("replaced_at") - step, last_push)
    tick_runs = array(
        build_run(first_push, first_push, FRESH),
        build_run(first_push + step, run_end, STALE),
    )
    runs = when(
        seq.isNull(), array(build_run(first_push, run_end, PLACEHOLDER))
    ).otherwise(tick_runs)
    num_intervals = micros_between("first_push", "last_push") / (
        interval // _MICROSECOND
    )
    source = when(seq.isNull(), PLACEHOLDER_SOURCE).otherwise(col("source"))
    return (
        pushed.select("symbol", inline(runs), *PUSH_FIELDS, "replaced_at")
        .filter(first_push <= col("last_push"))
        .withColumns({"push_count": num_intervals.cast("bigint") + 1, "source": source})
    )
