"""OHLCV bars: aggregation from ticks, resampling and gap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_date,
)

from marketspark.functions.prices import (
    PRICE_COLUMNS,
    finite_or_null,
    null_to_zero,
    total,
    sum_partial_totals,
)
from marketspark.functions.times import (
    HOME_SESSION,
    TradingSession,
    epoch_minute_to_date,
    to_epoch_minute,
    minute_interval,
    tumbling_window_start,
    from_epoch_minute,
)
from marketspark.operators.ticks import filter_finite_price

BAR_KEY = ("symbol", "window_start")
RESAMPLE_MINUTES = (5, 15, 60)
MIN_GAP_MINUTES = 5


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null, keeping all bars."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def build_minute_bars(ticks: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ticks with a finite price into one bar per symbol and UTC minute.

    Arrival order determines open and close. `also_by` lists extra grouping columns, such as the
    watermarked window of a stream.
    """
    single_tick_bars = filter_finite_price(ticks).select(
        "symbol",
        *also_by,
        tumbling_window_start("event_time", "1 minute").alias("window_start"),
        "event_date",
        *(col("price").alias(name) for name in PRICE_COLUMNS),
        null_to_zero("volume").alias("volume"),
        lit(1).alias("tick_count"),
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
    )
    return merge_bars(single_tick_bars, also_by)


def merge_bars(parts: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Merge partial bars for the same symbol and minute. The merge is associative and commutative.

    A volume that overflows 64 bits becomes null instead of failing the job, and stays null in
    later merges.
    """
    return parts.groupBy(*BAR_KEY, *also_by).agg(
        (col("window_start") + minute_interval(1)).alias("window_end"),
        min_by("event_date", "first_seq").alias("event_date"),
        min_by("open_price", "first_seq").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "last_seq").alias("close_price"),
        sum_partial_totals("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def get_latest_bar_dates(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar and its maximum event date, `last_date`.

    The symbol's latest day lies between that bar's `event_date` and `last_date`, which are nearly
    always equal. Only producers in different time zones can give an earlier bar a later date, or
    cause a late tick to move a bar back out of `last_date`.
    """
    last_date = col("event_date").alias("last_date")
    return merge_newest_days(
        bars.select(*BAR_KEY, "first_seq", "event_date", last_date)
    )


def merge_newest_days(parts: DataFrame) -> DataFrame:
    """Merge partial `get_latest_bar_dates` results. The merge is associative and commutative."""
    recency_key = struct(
        "window_start", bitwise_not("first_seq"), "first_seq", "event_date"
    )
    latest_df = parts.groupBy("symbol").agg(
        F.max(recency_key).alias("bar"), F.max("last_date").alias("last_date")
    )
    bar_fields = (f"bar.{name}" for name in ("window_start", "first_seq", "event_date"))
    return latest_df.select("symbol", *bar_fields, "last_date")


def resample(bars: DataFrame, lengths: Sequence[int] = RESAMPLE_MINUTES) -> DataFrame:
    """Resample one-minute bars to each of `lengths` (in minutes) in a single pass."""
    if any(length < 1 for length in lengths):
        raise ValueError("bar lengths are whole minutes from 1")
    minute = col("minute")
    length = col("length_minutes")
    exploded_df = (
        nullify_non_finite_prices(bars)
        .withColumn("minute", to_epoch_minute("window_start"))
        .withColumn("length_minutes", explode(lit(sorted(set(lengths)))))
    )
    # Pack (minute, event date) into one integer, because ordering by a struct would force a sort.
    order_key = minute * (1 << 32) + unix_date("event_date")
    first_minute = (minute - pmod(minute, length)).alias("period_start")
    return (
        exploded_df.groupBy(length, "symbol", first_minute)
        .agg(
            min_by("open_price", order_key).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", order_key).alias("close_price"),
            total("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
        .withColumn("period_start", from_epoch_minute(col("period_start")))
    )


def find_session_gaps(
    bars: DataFrame,
    session: TradingSession = HOME_SESSION,
    min_minutes: int = MIN_GAP_MINUTES,
) -> DataFrame:
    """Find gaps of at least `min_minutes` between a symbol's consecutive bars in one session."""
    minute = col("local_minute")
    previous_minute = col("previous_minute")
    day_window = Window.partitionBy("symbol", epoch_minute_to_date(minute)).orderBy(
        "window_start"
    )
    missing_minutes = (minute - previous_minute - 1).cast("int")
    # A session is one contiguous interval per day, so it contains a gap if it contains both ends.
    return (
        bars.withColumn("local_minute", session.local_minute("window_start"))
        .withColumn("previous_minute", lag(minute).over(day_window))
        .filter(
            (missing_minutes >= min_minutes)
            & session.is_open(previous_minute)
            & session.is_open(minute)
        )
        .select(
            "symbol",
            (col("window_start") - minute_interval(missing_minutes)).alias("gap_start"),
            col("window_start").alias("gap_end"),
            missing_minutes.alias("missing_minutes"),
        )
    )
