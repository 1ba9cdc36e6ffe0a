"""Intraday charts built from each symbol's latest bars and live price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from marketspark.functions.prices import PRICE_COLUMNS
from marketspark.operators.bars import nullify_non_finite_prices
from marketspark.operators.keyed import top_n_per_key

CHART_BARS = 80

# A live bar is appended when the latest price differs from the last close by more than this.
LIVE_MOVE_THRESHOLD = 0.001


def build_chart_series(
    bars: DataFrame, latest_ticks: DataFrame, max_bars: int = CHART_BARS
) -> DataFrame:
    """Build each symbol's `series`: up to `max_bars` of its latest day's bars, then any live bar.

    Bars with a null or non-finite price are dropped.
    """
    valid_bars = nullify_non_finite_prices(bars).dropna(subset=list(PRICE_COLUMNS))
    latest_first = [desc("event_date"), desc("window_start")]
    point = struct(
        "window_start", *PRICE_COLUMNS, "volume", lit(False).alias("is_live")
    )
    charts = (
        top_n_per_key(valid_bars, ["symbol"], latest_first, max_bars)
        .groupBy("symbol", "event_date")
        .agg(sort_array(collect_list(point)).alias("series"))
        .groupBy("symbol")
        .agg(max_by("series", "event_date").alias("series"))
    )
    last_bar = element_at("series", -1)
    has_moved = F.abs(col("price") - last_bar["close_price"]) > LIVE_MOVE_THRESHOLD
    extended_series = when(
        has_moved, concat("series", array(_build_live_bar(last_bar)))
    )
    return charts.join(latest_ticks, "symbol", "left").select(
        "symbol", coalesce(extended_series, "series").alias("series")
    )


def _build_live_bar(last_bar: Column) -> Column:
    return struct(
        col("event_time").alias("window_start"),
        last_bar["close_price"].alias("open_price"),
        greatest(last_bar["high_price"], "price").alias("high_price"),
        least(last_bar["low_price"], "price").alias("low_price"),
        col("price").alias("close_price"),
        last_bar["volume"].alias("volume"),
        lit(True).alias("is_live"),
    )


def explode_chart_points(charts: DataFrame) -> DataFrame:
    """Explode each chart into one row per bar, with a 1-based `position` from the oldest."""
    points = charts.select("symbol", posexplode("series").alias("index", "bar"))
    return points.select("symbol", (col("index") + 1).alias("position"), "bar.*")


def compute_chart_trends(charts: DataFrame) -> DataFrame:
    """Compute each chart's closing price range and trend. A flat chart gets a span of 1."""
    close_stats = charts.withColumn("closes", col("series.close_price")).select(
        "symbol",
        size("closes").alias("point_count"),
        element_at("closes", 1).alias("first_close"),
        element_at("closes", -1).alias("last_close"),
        array_min("closes").alias("min_close"),
        array_max("closes").alias("max_close"),
    )
    span = col("max_close") - col("min_close")
    return close_stats.withColumns(
        {
            "span": when(span == 0, 1.0).otherwise(span),
            "trend": when(col("last_close") >= col("first_close"), "UP").otherwise(
                "DOWN"
            ),
        }
    )
