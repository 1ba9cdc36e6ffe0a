"""Tick transformations: latest prices, recent history, deduplication and daily aggregates.

The latest tick is determined by arrival order (`seq`), not event time. A late-arriving tick with
an older event time therefore overwrites a newer price, as it would on a live display.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    reverse,
    sort_array,
    struct,
    when,
)

from marketspark.functions.prices import finite_or_null, total
from marketspark.functions.times import (
    HOME_SESSION,
    TradingSession,
    epoch_minute_to_date,
    micros_since_year_one,
    tumbling_window_start,
)
from marketspark.operators.keyed import last_per_key, top_n_per_key

HISTORY_LENGTH = 40

# Spark sorts by the key columns in this order, and is fastest with the most selective one first.
RAW_TICK_KEY = ("event_time", "symbol", "event_date")


def nullify_non_finite_price(ticks: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return ticks.withColumn("price", finite_or_null("price"))


def filter_finite_price(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a finite price."""
    return ticks.filter((col("price") > float("-inf")) & (col("price") < float("inf")))


def filter_positive_price(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a finite, positive price."""
    return ticks.filter((col("price") > 0) & (col("price") < float("inf")))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the tick with the highest `seq` per symbol, event date and millisecond."""
    event_time = tumbling_window_start("event_time", "1 millisecond").alias(
        "event_time"
    )
    price = finite_or_null("price").alias("price")
    normalized = ticks.select(
        "symbol", "event_date", event_time, "seq", price, "volume", "source"
    )
    return last_per_key(normalized, RAW_TICK_KEY)


def last_arrival_aggregates(*col_names: str) -> list[Column]:
    """Build aggregates that take each column from the row with the highest `seq` in its group."""
    return [max_by(col_name, "seq").alias(col_name) for col_name in col_names]


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return the price and volume of each symbol's latest tick."""
    return nullify_non_finite_price(
        ticks.groupBy("symbol").agg(*last_arrival_aggregates("price", "volume"))
    )


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick, including its event time and source."""
    # Aggregating a string column forces a sort aggregate. Grouping by `source` first lets the large
    # first stage use a hash aggregate and leaves only a few rows per symbol to sort.
    numeric_aggs = last_arrival_aggregates("seq", "price", "volume", "event_time")
    per_source = ticks.groupBy("symbol", "source").agg(*numeric_aggs)
    return nullify_non_finite_price(
        per_source.groupBy("symbol").agg(
            *numeric_aggs, *last_arrival_aggregates("source")
        )
    )


def compare_arrival_and_event_order(ticks: DataFrame) -> DataFrame:
    """Compare each symbol's latest tick by arrival order with its latest tick by event time."""
    # Pack (event_time, seq) into one number: ordering by a struct would make Spark sort all ticks.
    micros = micros_since_year_one("event_time").cast("decimal(18,0)")
    sort_key = micros * lit(Decimal(2**64)) + col("seq")
    numeric_aggs = [
        *last_arrival_aggregates("seq", "price", "volume", "event_time"),
        F.max("newest_event_time").alias("newest_event_time"),
        max_by("newest_price", "order").alias("newest_price"),
        F.max("order").alias("order"),
    ]
    newest_cols = {"newest_event_time": col("event_time"), "newest_price": col("price")}
    return (
        nullify_non_finite_price(ticks)
        .withColumns(newest_cols | {"order": sort_key})
        .groupBy("symbol", "source")
        .agg(*numeric_aggs)
        .groupBy("symbol")
        .agg(*numeric_aggs, *last_arrival_aggregates("source"))
        .select("symbol", "price", "volume", "event_time", "source", *newest_cols)
        .withColumn("is_stale", col("event_time") < col("newest_event_time"))
    )


def collect_recent_prices(ticks: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Collect each symbol's last `length` finite prices and their `seq` into `recent`, oldest first."""
    prices = filter_finite_price(ticks).select("symbol", "seq", "price")
    recent_prices = top_n_per_key(prices, ["symbol"], [desc("seq")], length)
    sorted_prices = sort_array(collect_list(struct("seq", "price")))
    return recent_prices.groupBy("symbol").agg(sorted_prices.alias("recent"))


def price_histories(ticks: DataFrame) -> DataFrame:
    """Return `collect_recent_prices` plus each symbol's count of finite prices, `prices_seen`."""
    price_counts = (
        filter_finite_price(ticks)
        .groupBy("symbol")
        .agg(count("*").alias("prices_seen"))
    )
    return collect_recent_prices(ticks).join(price_counts, "symbol")


def merge_histories(parts: DataFrame) -> DataFrame:
    """Merge `price_histories` of disjoint sets of ticks. The merge is commutative and associative."""
    newest_first = sort_array(flatten(collect_list("recent")), asc=False)
    return parts.groupBy("symbol").agg(
        reverse(F.slice(newest_first, 1, HISTORY_LENGTH)).alias("recent"),
        F.sum("prices_seen").alias("prices_seen"),
    )


def compute_session_shares(
    ticks: DataFrame, session: TradingSession = HOME_SESSION
) -> DataFrame:
    """Aggregate tick counts and volume in and out of the trading session per symbol and local date."""
    local_minute = col("local_minute")
    flagged = ticks.withColumn(
        "local_minute", session.local_minute("event_time")
    ).select(
        "symbol",
        "volume",
        epoch_minute_to_date(local_minute).alias("local_date"),
        session.is_open(local_minute).alias("in_session"),
    )
    in_session = col("in_session")
    return flagged.groupBy("symbol", "local_date").agg(
        count("*").alias("tick_count"),
        count_if(in_session).alias("session_ticks"),
        (count_if(in_session) / count("*")).alias("session_share"),
        total(when(in_session, col("volume"))).alias("session_volume"),
        total(when(~in_session, col("volume"))).alias("off_session_volume"),
    )


def compute_daily_turnover(ticks: DataFrame) -> DataFrame:
    """Compute turnover and volume-weighted average price (VWAP) per symbol and event date."""
    turnover = F.sum(col("price") * col("volume"))
    total_volume = F.sum(col("volume").cast("double"))
    # Clamp to the price range: rounding error could make the VWAP of equal prices differ from them.
    vwap = greatest(F.min("price"), least(F.max("price"), turnover / total_volume))
    return (
        filter_positive_price(ticks)
        .filter(col("volume") > 0)
        .groupBy("symbol", "event_date")
        .agg(
            count("*").alias("tick_count"),
            total("volume").alias("volume"),
            turnover.alias("turnover"),
            vwap.alias("vwap"),
        )
    )
