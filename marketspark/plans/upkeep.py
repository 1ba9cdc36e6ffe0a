"""Post-load maintenance jobs: data quality checks, indicator refresh and compaction."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, isnotnull

from marketspark.functions.symbols import optional_isin
from marketspark.functions.times import date_key_value, utc_timestamp_lit
from marketspark.operators.indicators import INDICATOR_DAYS, compute_daily_indicators
from marketspark.operators.keyed import top_n_per_key
from marketspark.operators.merge import upsert, assign_surrogate_keys
from marketspark.operators.quality import WAREHOUSE_RULES, check_tables
from marketspark.session import broadcast_if_small
from marketspark.sources.store import Replace, TableStore, get_partition_values
from marketspark.sources.table import Table
from marketspark.sources.warehouse import (
    FACT_DAILY_PRICES,
    FACT_TECHNICAL_INDICATORS,
    IMPORTED_TABLES,
    QUALITY_REPORT,
)

# For nearly every stock, this period covers the prior closes needed to compute a day's indicators.
LOOKBACK_PERIOD = timedelta(days=21)


def check_warehouse(
    store: TableStore, table_names: Collection[str] | None = None
) -> None:
    """Check the given tables (default: all) and update their entries in the quality report.

    Rows that fail a check are not removed.
    """
    rules = {name: WAREHOUSE_RULES[name] for name in table_names or WAREHOUSE_RULES}
    required_tables = {
        *rules,
        *(
            table_rules.link.parent
            for table_rules in rules.values()
            if table_rules.link
        ),
    }
    tables = {
        table.name: store.read(table)
        for table in IMPORTED_TABLES
        if table.name in required_tables
    }
    retained_df = store.read(QUALITY_REPORT).filter(~optional_isin("table_name", rules))
    store.publish(
        Replace(QUALITY_REPORT, check_tables(tables, rules).unionByName(retained_df))
    )


def refresh_indicators(
    store: TableStore, since: date | None = None, run_time: datetime | None = None
) -> None:
    """Recompute the indicator fact table from daily prices, in full or from `since`'s month onward.

    From earlier months, only each stock's last few closes are used. Existing rows keep their `id`
    and `created_at`, and rows that can no longer be derived from the closes are deleted.
    """
    fact = FACT_TECHNICAL_INDICATORS
    daily_prices = store.read(FACT_DAILY_PRICES)
    start_date_id = date_key_value(since.replace(day=1)) if since else 0
    is_in_range = col("date_id") >= start_date_id
    if since:
        lookback_df = get_closes_before(
            daily_prices, since.replace(day=1), INDICATOR_DAYS - 1
        )
        daily_prices = daily_prices.filter(is_in_range).unionByName(lookback_df)

    extra_columns = {
        "created_at": utc_timestamp_lit(run_time),
        "month_id": (col("date_id") / 100).cast("int"),
    }
    indicators = (
        compute_daily_indicators(daily_prices)
        .filter(is_in_range)
        .withColumns(extra_columns)
    )
    indicators = assign_surrogate_keys(indicators, fact.key, store.highest_id(fact))
    months = []
    if store.holds(fact):
        existing_df = store.read(fact).filter(col("month_id") >= start_date_id // 100)
        months = get_partition_values(existing_df, "month_id")
        indicators = upsert(
            existing_df, indicators, fact.key, keep=["id", "created_at"]
        ).filter("action != 'kept'")
    store.publish(Replace(fact, indicators, months))


def get_closes_before(daily_prices: DataFrame, day: date, count: int) -> DataFrame:
    """Return the last `count` closes before `day` for each stock.

    The result is only guaranteed to be complete for stocks with a close on or after `day`.
    LOOKBACK_PERIOD is searched first. Older history is read only for stocks with too few closes in
    that period, such as new or halted ones, and is skipped entirely if there are none.
    """
    closes = daily_prices.filter(isnotnull("close_price"))
    is_prior = col("date_id") < date_key_value(day)
    is_recent = col("date_id") >= date_key_value(
        max(day, date.min + LOOKBACK_PERIOD) - LOOKBACK_PERIOD
    )
    needs_history = (count_if(is_prior) < count) & bool_or(~is_prior)
    stocks = (
        closes.filter(is_recent)
        .groupBy("stock_id")
        .agg(needs_history.alias("is_short"))
    )
    incomplete_stocks = broadcast_if_small(stocks.filter("is_short").select("stock_id"))
    min_id, max_id = incomplete_stocks.agg(F.min("stock_id"), F.max("stock_id")).first()

    prior_closes = closes.filter(is_prior & is_recent)
    if min_id is not None:
        older_closes = closes.filter(
            ~is_recent & col("stock_id").between(min_id, max_id)
        )
        prior_closes = prior_closes.unionByName(
            older_closes.join(incomplete_stocks, "stock_id", "left_semi")
        )
    return top_n_per_key(prior_closes, ["stock_id"], [desc("date_id")], count).drop(
        "position"
    )


def compact(store: TableStore, table: Table) -> None:
    """Compact each fragmented partition into a single segment without changing any rows."""
    if fragmented := [
        partition
        for partition, segments in store.pieces(table).items()
        if len(segments) > 1
    ]:
        df = store.read(table, fragmented)
        store.publish(
            Replace(table, df if table.slot else df.hint("rebalance", table.day))
        )
