"""Technical indicators over daily closes and one-minute bars.

Periods are measured in rows, not calendar time. A window partition holds at most one daily row
per date for a single stock, so its size does not grow with the market.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from marketspark.functions.prices import (
    UNITS_PER_PRICE,
    finite_or_null,
    null_to_zero,
    to_price_units,
)
from marketspark.operators.smoothing import BLOCK_STEPS, DecayTerm, add_decayed_sums

INDICATOR_DAYS = 5
INDICATOR_NAMES = (
    f"sma_{INDICATOR_DAYS}",
    f"volatility_{INDICATOR_DAYS}",
    "day_return",
)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_BARS = 14


def stock_history_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date, oldest first."""
    return Window.partitionBy("stock_id").orderBy("date_id")


def add_close_units(daily: DataFrame) -> DataFrame:
    """Select the daily rows that have a close, adding `close` in units (see `to_price_units`)."""
    return daily.filter(isnotnull("close_price")).select(
        "stock_id",
        "date_id",
        "close_price",
        to_price_units("close_price").alias("close"),
    )


def compute_daily_indicators(daily: DataFrame, days: int = INDICATOR_DAYS) -> DataFrame:
    """Compute moving average, volatility and daily return in long format, omitting null values."""
    rolling_window = stock_history_window().rowsBetween(1 - days, 0)
    mean = when(
        row_number().over(stock_history_window()) >= days,
        avg("close").over(rolling_window),
    )
    indicators = {
        f"sma_{days}": mean / UNITS_PER_PRICE,
        f"volatility_{days}": try_divide(
            stddev_pop("close").over(rolling_window), mean
        ),
        "day_return": try_divide("close", lag("close").over(stock_history_window()))
        - 1,
    }
    return (
        add_close_units(daily)
        .withColumns(indicators)
        .unpivot(
            ["stock_id", "date_id"],
            list(indicators),
            "indicator_name",
            "indicator_value",
        )
        .filter(isnotnull("indicator_value"))
    )


def compute_macd(daily: DataFrame) -> DataFrame:
    """Compute each stock's fast and slow exponential moving averages (EMAs), MACD and signal line.

    Each EMA is seeded with the first close and computed as the close minus an offset, which is an
    exponentially decayed sum of the price changes.
    """
    close = col("close")
    step = row_number().over(stock_history_window())
    price_changes = add_close_units(daily).withColumns(
        {
            "move": null_to_zero(close - lag(close).over(stock_history_window()))
            / UNITS_PER_PRICE,
            "step": step,
            "block": ceil(step / BLOCK_STEPS),
        }
    )
    decays = {
        f"trail_{n}": 1 - 2 / (n + 1) for n in (MACD_FAST, MACD_SLOW, MACD_SIGNAL)
    }
    offset_terms = {
        name: DecayTerm(col("move") * decay, decay) for name, decay in decays.items()
    }
    fast_offset, slow_offset, signal_offset = map(col, offset_terms)

    def double_smoothed_offset(offset: Column, period: int) -> Column:
        # By partial fractions, an EMA of an EMA is a fixed linear combination of the two single
        # EMAs, so the signal line does not need a second pass.
        return signal_offset + (offset - signal_offset) * (
            (period - 1) / (period - MACD_SIGNAL)
        )

    blocks = price_changes.withColumn("block_end", col("block") * BLOCK_STEPS)
    return add_decayed_sums(blocks, ["stock_id"], offset_terms).select(
        "stock_id",
        "date_id",
        (close / UNITS_PER_PRICE - fast_offset).alias(f"ema_{MACD_FAST}"),
        (close / UNITS_PER_PRICE - slow_offset).alias(f"ema_{MACD_SLOW}"),
        (slow_offset - fast_offset).alias("macd"),
        (
            double_smoothed_offset(slow_offset, MACD_SLOW)
            - double_smoothed_offset(fast_offset, MACD_FAST)
        ).alias("macd_signal"),
    )


def compute_rsi(bars: DataFrame, period: int = RSI_BARS) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) over each symbol's bars, across days."""

    def clip_at_zero(value: Column) -> Column:
        return greatest(value, lit(0))

    # The first `period` price changes share step 0, so their terms sum to the simple average that
    # seeds the smoothing.
    price_changes = _compute_bar_price_changes(bars).withColumns(
        {
            "step": clip_at_zero(col("moves") - period),
            "block_end": clip_at_zero(col("moves_by_midnight") - period),
        }
    )
    decay_terms = {
        "gain": DecayTerm(clip_at_zero(col("move")) / period, 1 - 1 / period),
        "loss": DecayTerm(clip_at_zero(-col("move")) / period, 1 - 1 / period),
    }
    gain_ratio = try_divide("gain", col("gain") + col("loss"))
    return (
        add_decayed_sums(
            price_changes.withColumnRenamed("day", "block"), ["symbol"], decay_terms
        )
        .filter(col("moves") >= period)
        .select(
            "symbol",
            "window_start",
            (coalesce(gain_ratio, lit(0.5)) * 100).alias("rsi"),
        )
    )


def _compute_bar_price_changes(bars: DataFrame) -> DataFrame:
    """Compute close-to-close changes (`move`) and their running count (`moves`) per symbol.

    There is one row per minute. Bars are windowed by UTC day, and one summary row per day carries
    the previous close and the count across days.
    """
    closes = (
        bars.filter(finite_or_null("close_price").isNotNull())
        .withColumn("day", col("window_start").cast("date"))
        # The joins below imply this filter, but applying it here lets them reuse a single shuffle.
        .filter(isnotnull("symbol") & isnotnull("day"))
        .repartition("symbol", "day")
        .groupBy("symbol", "day", "window_start")
        .agg(max_by("close_price", "event_date").alias("close"))
    )
    daily_window = Window.partitionBy("symbol").orderBy("day")
    daily_summaries = (
        closes.groupBy("symbol", "day")
        .agg(
            count("*").alias("bars"),
            max_by("close", "window_start").alias("last_close"),
        )
        .withColumns(
            {
                "moves_by_midnight": F.sum("bars").over(daily_window) - 1,
                "earlier_close": lag("last_close").over(daily_window),
            }
        )
    )
    intraday_window = Window.partitionBy("symbol", "day").orderBy("window_start")
    previous_close = coalesce(lag("close").over(intraday_window), "earlier_close")
    return closes.join(daily_summaries, ["symbol", "day"]).withColumns(
        {
            "move": null_to_zero(col("close") - previous_close),
            "moves": col("moves_by_midnight")
            - col("bars")
            + row_number().over(intraday_window),
        }
    )
