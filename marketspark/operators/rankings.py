"""Rankings and rollups of the daily price fact table."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from marketspark.functions.prices import (
    PRICE_COLUMNS,
    day_change_percent,
    percent_change,
    total,
)
from marketspark.functions.times import from_date_key
from marketspark.operators import limits
from marketspark.operators.keyed import top_n, top_n_per_key
from marketspark.session import broadcast_if_small

type Board = Literal["gainers", "losers", "volume"]

# Each leaderboard's ranking column, and the sign that puts the top row first in ascending order.
BOARDS: dict[Board, tuple[str, int]] = {
    "gainers": ("change_percent", -1),
    "losers": ("change_percent", 1),
    "volume": ("volume", -1),
}

GRAINS = ("month", "quarter", "year")
UNKNOWN_SECTOR = "Unknown"


def filter_latest_day(daily_prices: DataFrame) -> DataFrame:
    """Return the rows for the latest date in the fact table. The scan is pruned to that date."""
    return daily_prices.filter(
        col("date_id") == daily_prices.agg(F.max("date_id")).scalar()
    )


def rank_latest_day(
    daily_prices: DataFrame, stocks: DataFrame, board: Board, limit: int | None = None
) -> DataFrame:
    """Return a leaderboard for the latest date. Nulls sort last; ties break by ascending symbol."""
    latest = filter_latest_day(daily_prices).join(stocks, "stock_id")
    latest = latest.withColumn("change_percent", day_change_percent())
    order = [_ranking_score(board).asc_nulls_last(), "symbol"]
    return top_n(latest, order, limits.RANKING_LIMIT.clamp(limit)).select(
        "symbol",
        "position",
        "name",
        "open_price",
        "close_price",
        "volume",
        "change_percent",
    )


def rank_by_day(
    daily_prices: DataFrame, stocks: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return all leaderboards for every date in the fact table."""
    clamped_limit = limits.RANKING_LIMIT.clamp(limit)
    board_scores = [
        struct(lit(b).alias("board"), _ranking_score(b).alias("standing"))
        for b in BOARDS
    ]
    candidates = (
        _prefilter_top_candidates(daily_prices.join(stocks, "stock_id"), clamped_limit)
        .select(
            "date_id", "symbol", day_change_percent().alias("change_percent"), "volume"
        )
        .select("*", inline(array(*board_scores)))
    )
    order = [asc_nulls_last("standing"), "symbol"]
    price_date = from_date_key(col("date_id")).alias("price_date")
    return top_n_per_key(candidates, ["date_id", "board"], order, clamped_limit).select(
        price_date, "board", "position", "symbol", "change_percent", "volume"
    )


def _prefilter_top_candidates(daily_prices: DataFrame, limit: int) -> DataFrame:
    """Keep the rows that could be in their day's top `limit` on any board, without sorting them.

    Stocks are hashed into buckets. A row cannot make the top `limit` if the best scores of `limit`
    buckets clearly beat it. Doubles are precise enough, as the tolerance exceeds any rounding error.
    """
    change = percent_change(
        col("open_price").cast("double"), col("close_price").cast("double")
    )
    metrics = {"change_percent": change, "volume": col("volume").cast("double")}
    approx_scores = {
        board: metrics[name] * sign for board, (name, sign) in BOARDS.items()
    }
    threshold_exprs = {
        board: get(sort_array(collect_list(board)), limit - 1) for board in BOARDS
    }
    thresholds = (
        daily_prices.groupBy("date_id", pmod(F.hash("stock_id"), lit(4 * limit)))
        .agg(*(F.min(score).alias(board) for board, score in approx_scores.items()))
        .groupBy("date_id")
        .agg(
            *(
                threshold.alias(f"{board}_mark")
                for board, threshold in threshold_exprs.items()
            )
        )
    )

    def is_candidate(board: Board) -> Column:
        threshold = col(f"{board}_mark")
        return threshold.isNull() | (
            approx_scores[board] <= threshold + 0.001 + F.abs(threshold) * 1e-9
        )

    # Safe to broadcast: three thresholds per calendar day is about 1 MB for a century of data.
    return daily_prices.join(broadcast(thresholds), "date_id").filter(
        reduce(or_, map(is_candidate, BOARDS))
    )


def _ranking_score(board: Board) -> Column:
    name, sign = BOARDS[board]
    value = col(name).cast("decimal(28,4)")
    return value if sign > 0 else -value


def build_period_candles(daily_prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build monthly candles per stock and roll them up into quarterly and yearly candles."""
    date_id = col("date_id")
    monthly_candles = (
        daily_prices.withColumn("trading_days", lit(1))
        .groupBy("stock_id", (date_id - date_id % 100 + 1).alias("month_id"))
        .agg(*_candle_aggregates(order="date_id"))
    )
    month_start = from_date_key(col("month_id"))
    periods = [
        struct(
            lit(grain).alias("grain"), trunc(month_start, grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        monthly_candles.select("*", inline(array(*periods)))
        .groupBy("stock_id", "grain", "period_start")
        .agg(*_candle_aggregates(order="month_id"))
        .join(stocks, "stock_id")
        .select(
            "symbol", "grain", "period_start", *PRICE_COLUMNS, "volume", "trading_days"
        )
    )


def _candle_aggregates(order: str) -> list[Column]:
    def order_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col(order))

    return [
        min_by("open_price", order_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", order_if_not_null("close_price")).alias("close_price"),
        total("volume").alias("volume"),
        F.sum("trading_days").alias("trading_days"),
    ]


def compute_sector_performance(
    daily_prices: DataFrame, stock_profiles: DataFrame
) -> DataFrame:
    """Return advancers, decliners, average change and total volume per sector and day."""
    sector = when(col("sector") != "", col("sector")).otherwise(UNKNOWN_SECTOR)
    change = col("change")
    stock_sectors = broadcast_if_small(stock_profiles.select("stock_id", "sector"))
    return (
        daily_prices.join(stock_sectors, "stock_id", "left")
        .select(
            sector.alias("sector"),
            "date_id",
            day_change_percent().alias("change"),
            "volume",
        )
        .groupBy("sector", "date_id")
        .agg(
            from_date_key(col("date_id")).alias("price_date"),
            count("*").alias("stock_count"),
            count_if(change > 0).alias("advancers"),
            count_if(change < 0).alias("decliners"),
            try_divide(F.sum(change).cast("double"), count(change)).alias(
                "average_change"
            ),
            total("volume").alias("total_volume"),
        )
        .drop("date_id")
    )
