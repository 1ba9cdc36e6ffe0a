"""Monitoring metrics from mergeable sketches, using one pass and fixed memory even for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from marketspark.functions.times import micros_between, tumbling_window_start
from marketspark.operators.ticks import filter_finite_price

# A quantile's relative rank error within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give distinct symbol counts a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

# With this many counters, the error in a symbol's estimated count is below 0.1% of the day's ticks.
FREQUENCY_COUNTERS = 4096

# Set below 1% by more than that error, so every symbol with at least 1% of the ticks is reported.
HOT_SYMBOL_MIN_SHARE = 0.0075


def find_hot_symbols(ticks: DataFrame) -> DataFrame:
    """Return the symbols that account for roughly 1% or more of the ticks on each `event_date`."""
    top_symbols = call_function(
        "approx_top_k",
        col("symbol"),
        lit(int(2 / HOT_SYMBOL_MIN_SHARE)),
        lit(FREQUENCY_COUNTERS),
    )
    return (
        ticks.groupBy("event_date")
        .agg(count("*").alias("day_ticks"), top_symbols.alias("leaders"))
        .select("*", inline("leaders").alias("symbol", "estimated_ticks"))
        .filter(col("estimated_ticks") >= col("day_ticks") * HOT_SYMBOL_MIN_SHARE)
        .select("event_date", "symbol", "day_ticks", "estimated_ticks")
    )


def count_live_symbols(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols per UTC hour and day, merging hourly sketches."""
    hourly_sketches = ticks.groupBy(
        tumbling_window_start("event_time", "1 hour").alias("hour")
    ).agg(
        count("*").alias("ticks"),
        hll_sketch_agg(xxhash64("symbol"), DISTINCT_SKETCH_BITS).alias("symbols"),
    )
    day_start = col("hour").cast("date").cast("timestamp_ntz")
    periods = create_map(lit("hour"), "hour", lit("day"), day_start)
    return (
        hourly_sketches.select(
            explode(periods).alias("grain", "period_start"), "ticks", "symbols"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("live_symbols"),
        )
    )


def compute_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Return the approximate 5%, 50% and 95% price quantiles per symbol and `event_date`."""
    return (
        filter_finite_price(ticks)
        .groupBy("symbol", "event_date")
        .agg(
            count("*").alias("tick_count"),
            *_quantiles("price", p05=0.05, p50=0.5, p95=0.95),
        )
    )


def compute_ingest_lags(ticks: DataFrame) -> DataFrame:
    """Return ingestion lag statistics, in microseconds, per source and hour of `received_at`."""
    return (
        ticks.withColumn("lag", micros_between("event_time", "received_at"))
        .groupBy(
            "source", tumbling_window_start("received_at", "1 hour").alias("hour_start")
        )
        .agg(
            count("*").alias("tick_count"),
            F.max("lag").alias("max_lag"),
            *_quantiles("lag", p50_lag=0.5, p95_lag=0.95, p99_lag=0.99),
        )
    )


def _quantiles(column: str, **probabilities: float) -> list[Column]:
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
