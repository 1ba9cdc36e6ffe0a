"""Batch jobs that backfill or repair the online store's tick tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from marketspark.functions.symbols import optional_isin
from marketspark.functions.times import minute_interval
from marketspark.operators.bars import (
    BAR_KEY,
    merge_newest_days,
    build_minute_bars,
    get_latest_bar_dates,
)
from marketspark.operators.merge import find_new_rows
from marketspark.operators.messages import parse_messages, get_rejected_messages
from marketspark.operators.ticks import deduplicate_ticks
from marketspark.session import checkpoint_to_shared_dir
from marketspark.sources.online import (
    BARS,
    LATEST_BAR_DATES,
    RAW_TICKS,
    REJECTED_MESSAGES,
)
from marketspark.sources.store import Replace, TableStore, get_partition_values
from marketspark.sources.upserts import upserting


def quarantine_messages(store: TableStore, messages: DataFrame) -> None:
    """Upsert invalid `messages` into the quarantine table, deduplicated and with a rejection reason."""
    store.publish(
        upserting(
            store, REJECTED_MESSAGES, get_rejected_messages(parse_messages(messages))
        )
    )


def compact_ticks(
    store: TableStore, ticks: DataFrame, dates: Collection[date] | None = None
) -> None:
    """Deduplicate `ticks` for the given event dates (default: all) and upsert them as raw ticks."""
    store.publish(
        upserting(
            store,
            RAW_TICKS,
            deduplicate_ticks(ticks.filter(optional_isin("event_date", dates))),
        )
    )


def rebuild_bars(
    store: TableStore, ticks: DataFrame, dates: Collection[date] | None = None
) -> None:
    """Rebuild the bars for the given event dates (default: all bars derived from `ticks`).

    Bars for other dates are unchanged. `ticks` must be complete, so they cannot come from the raw
    tick table, which is deduplicated to one tick per millisecond.
    """
    if dates is not None:
        # Producers in different time zones can date the same minute differently, so filter by event time.
        ticks_on_dates = ticks.filter(optional_isin("event_date", dates))
        start_time = ticks_on_dates.agg(
            F.min("event_time") - minute_interval(1)
        ).scalar()
        end_time = ticks_on_dates.agg(F.max("event_time") + minute_interval(1)).scalar()
        ticks = ticks.filter(col("event_time").between(start_time, end_time))
    bars = build_minute_bars(ticks).filter(optional_isin("event_date", dates))
    store.publish(*plan_bar_overwrite(store, bars, cleared_dates=dates or ()))


def plan_bar_overwrite(
    store: TableStore, bars: DataFrame, cleared_dates: Collection[date] = ()
) -> list[Replace]:
    """Build the changes that replace stored bars with complete `bars`, by key or on `cleared_dates`."""
    bars = checkpoint_to_shared_dir(bars)
    if not store.holds(BARS):
        return [
            Replace(BARS, bars),
            Replace(LATEST_BAR_DATES, get_latest_bar_dates(bars)),
        ]
    is_cleared = optional_isin("event_date", cleared_dates)
    cleared_bars = store.read_days(BARS, cleared_dates)
    partitions = get_partition_values(bars.unionByName(cleared_bars), BARS.partition())
    retained_bars = find_new_rows(
        store.read(BARS, partitions).filter(~is_cleared), bars, BAR_KEY
    )
    return [
        Replace(BARS, bars.unionByName(retained_bars), partitions),
        Replace(LATEST_BAR_DATES, _recompute_latest_bar_dates(store, bars, is_cleared)),
    ]


def _recompute_latest_bar_dates(
    store: TableStore, bars: DataFrame, is_cleared: Column
) -> DataFrame:
    """Recompute latest bar dates, scanning history only where the latest bar is cleared and not rebuilt."""
    rebuilt_latest = checkpoint_to_shared_dir(get_latest_bar_dates(bars))
    rebuilt_starts = rebuilt_latest.select(
        "symbol", col("window_start").alias("rebuilt")
    )
    stored_latest = store.read(LATEST_BAR_DATES)
    is_newer = isnull("rebuilt") | (col("rebuilt") < col("window_start"))
    newer_stored = (
        stored_latest.join(rebuilt_starts, "symbol", "left")
        .filter(is_newer)
        .drop("rebuilt")
    )
    candidates = rebuilt_latest.unionByName(newer_stored.filter(~is_cleared))
    if not (invalidated := newer_stored.filter(is_cleared)).isEmpty():
        older_bars = (
            store.read(BARS)
            .filter(~is_cleared)
            .join(invalidated, "symbol", "left_semi")
        )
        candidates = candidates.unionByName(
            get_latest_bar_dates(find_new_rows(older_bars, bars, BAR_KEY))
        )
    candidates = candidates.unionByName(
        stored_latest.select("symbol", "last_date"), allowMissingColumns=True
    )
    return merge_newest_days(candidates).filter(isnotnull("window_start"))
