"""Load one-minute bars into the warehouse's price fact tables."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from marketspark.functions.prices import total
from marketspark.functions.symbols import optional_isin, optional_symbol_filter
from marketspark.functions.times import date_key_value, utc_timestamp_lit
from marketspark.monitoring import JobRun
from marketspark.operators.price_facts import daily_candles, intraday_rows, listed
from marketspark.plans.facts import adding_dates, upserted_partitions
from marketspark.session import checkpoint_to_shared_dir
from marketspark.sources.online import BARS
from marketspark.sources.store import Replace, TableStore, get_partition_values
from marketspark.sources.table import Table
from marketspark.sources.warehouse import (
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_INTRADAY_PRICES,
)

log = logging.getLogger(__name__)

_UNCHANGED = "unchanged"


@dataclass(frozen=True)
class PriceLoad:
    """Result of a price load. `daily` is the full, updated daily fact table with each row's `action`."""

    symbols: int
    intraday_rows: int
    daily_rows: int
    skipped_symbols: int
    daily: DataFrame = field(repr=False)


def load_prices(
    store: TableStore,
    bars: DataFrame,
    dates: Collection[date] | None = None,
    symbols: Collection[str] | None = None,
    run_time: datetime | None = None,
    with_intraday: bool = True,
    batch: tuple[str, int] | None = None,
    run: JobRun | None = None,
) -> PriceLoad:
    """Atomically upsert `bars` into the daily and intraday fact tables and extend the date dimension.

    Only the affected date partitions are read and rewritten. Unlisted symbols are skipped. The
    load is idempotent: reloading the same bars changes no stored value.

    Args:
        dates: the event dates to load. Defaults to all.
        symbols: the symbols to load. Defaults to all.
        run_time: the `created_at` of new rows. Defaults to the current time.
        with_intraday: whether to also update the intraday fact table.
        batch: the source and batch ID under which the load is recorded.
        run: the scheduled job run that logs the load's metrics, if any.
    """
    created_at = utc_timestamp_lit(run_time)
    bars = bars.filter(
        optional_isin("event_date", dates) & optional_symbol_filter(symbols)
    )
    candles = checkpoint_to_shared_dir(daily_candles(bars, store.read(DIM_STOCK)))
    is_listed = isnotnull("stock_id")
    stats = candles.agg(
        collect_set("event_date").alias("days"),
        count_distinct("stock_id").alias("symbols"),
        total(when(is_listed, col("bar_count"))).alias("bars"),
        count_if(is_listed).alias("daily_rows"),
        count_distinct(when(~is_listed, col("symbol"))).alias("skipped_symbols"),
    ).first()

    date_ids = [date_key_value(day) for day in stats.days]
    rows = listed(candles).withColumn("created_at", created_at)
    upserts = {
        FACT_DAILY_PRICES: checkpoint_to_shared_dir(
            _build_fact_upsert(store, FACT_DAILY_PRICES, rows, date_ids)
        )
    }
    if with_intraday:
        # A logged run counts these rows before writing them, so checkpoint to avoid recomputation.
        intraday_upsert = _build_intraday_upsert(store, bars, created_at)
        upserts[FACT_INTRADAY_PRICES] = (
            checkpoint_to_shared_dir(intraday_upsert) if run else intraday_upsert
        )
    store.publish(
        *(Replace(fact_table, upserted) for fact_table, upserted in upserts.items()),
        adding_dates(store, candles.select("event_date")),
        batch=batch,
        last=run and run.recording(_count_changes(upserts), batch),
    )

    loaded_rows = upserts[FACT_DAILY_PRICES].replace(_UNCHANGED, "updated", "action")
    unaffected_rows = store.read(FACT_DAILY_PRICES).filter(
        ~optional_isin("date_id", date_ids)
    )
    result = PriceLoad(
        symbols=stats.symbols,
        intraday_rows=stats.bars if with_intraday else 0,
        daily_rows=stats.daily_rows,
        skipped_symbols=stats.skipped_symbols,
        daily=unaffected_rows.withColumn("action", lit("kept")).unionByName(
            loaded_rows
        ),
    )
    log.info("%s", result)
    return result


def load_changed_prices(
    store: TableStore,
    online_store: TableStore,
    run_time: datetime | None = None,
    run: JobRun | None = None,
) -> PriceLoad | None:
    """Incrementally load the event dates whose bars changed in `online_store`; return None if none did.

    The online store's version is committed with the load, so an interrupted load can be rerun.
    Late-arriving ticks correct previously loaded intraday and daily rows. A newly listed stock
    gets prices from the changed dates onward; use `load_prices` to backfill its older ones.
    """
    online_store.refresh()
    store.refresh()
    source = f"{online_store.root}/{BARS.name}"
    if not (
        changed_dates := online_store.days_changed_since(store.last_batch(source), BARS)
    ):
        log.info("no bars have changed")
        return None
    bars = online_store.read_days(BARS, changed_dates)
    return load_prices(
        store, bars, run_time=run_time, batch=(source, online_store.version), run=run
    )


def load_intraday_prices(
    store: TableStore, bars: DataFrame, run_time: datetime | None = None
) -> None:
    """Upsert `bars` into the intraday fact table only. Multiple dates behave as sequential loads."""
    store.publish(
        Replace(
            FACT_INTRADAY_PRICES,
            _build_intraday_upsert(store, bars, utc_timestamp_lit(run_time)),
        )
    )


def _build_intraday_upsert(
    store: TableStore, bars: DataFrame, created_at: Column
) -> DataFrame:
    fact_table = FACT_INTRADAY_PRICES
    rows = intraday_rows(bars, store.read(DIM_STOCK)).withColumn(
        "created_at", created_at
    )
    partitions = (
        get_partition_values(bars, col("window_start").cast("date"))
        if store.holds(fact_table)
        else []
    )
    return _build_fact_upsert(store, fact_table, rows, partitions)


def _build_fact_upsert(
    store: TableStore, fact_table: Table, rows: DataFrame, partitions: Collection
) -> DataFrame:
    preserved_cols = ["created_at", "first_load_date"]
    return upserted_partitions(
        store, fact_table, rows, partitions, preserved_cols, if_equal=_UNCHANGED
    )


def _count_changes(upserts: dict[Table, DataFrame]) -> dict[str, int]:
    """Count the inserted and updated rows per fact table, and the distinct stocks affected."""
    action_dfs = (
        rows.select(
            "stock_id", "action", lit(fact_table is FACT_DAILY_PRICES).alias("is_daily")
        )
        for fact_table, rows in upserts.items()
    )
    is_daily = col("is_daily")
    is_new = col("action") == "inserted"
    changed_rows = reduce(DataFrame.union, action_dfs).filter(
        col("action").isin("inserted", "updated")
    )
    counts = changed_rows.agg(
        count_if(~is_daily & is_new).alias("intraday_inserted"),
        count_if(is_daily & is_new).alias("daily_inserted"),
        count_if(~is_daily & ~is_new).alias("intraday_changed"),
        count_if(is_daily & ~is_new).alias("daily_changed"),
        count_distinct("stock_id").alias("symbols"),
    )
    return counts.first().asDict()
