"""The live price board and related dashboard metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    try_element_at,
    when,
)

from marketspark.functions.prices import (
    CEILING_FACTOR,
    FLOOR_FACTOR,
    null_to_zero,
    percent_change,
    total,
)
from marketspark.functions.symbols import normalize_symbol
from marketspark.operators import limits
from marketspark.operators.history import latest_news_order, latest_predictions_order
from marketspark.operators.keyed import best_per_key, top_n, top_n_per_key
from marketspark.operators.listings import ALL_SECTORS, display_order
from marketspark.operators.ticks import HISTORY_LENGTH, nullify_non_finite_price
from marketspark.session import checkpoint_to_shared_dir

PLACEHOLDER_SOURCE = "placeholder"
LEADER_COUNT = 8

# A volume leader's share bar is scaled to five times its percentage of total market volume.
SHARE_BAR_SCALE = 500


def price_board(
    stocks: DataFrame, ticks: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return every row of `stocks` with its latest price and its change over recent prices.

    `ref_price`, the oldest of the last `history_length` prices, is the baseline for the change and
    the price limits.
    """
    price = col("price")
    # Rank ticks with and without a price separately, so one scan yields both the history, which
    # excludes null prices, and the latest tick, whose price may be null.
    cleaned_ticks = nullify_non_finite_price(
        ticks.select("symbol", "seq", "price", "volume")
    )
    recent_ticks = top_n_per_key(
        cleaned_ticks, ["symbol", price.isNull()], [desc("seq")], history_length
    )
    live_prices = recent_ticks.groupBy("symbol").agg(
        max_by(price, "seq").alias("price"),
        max_by("volume", "seq").alias("volume"),
        min_by(price, when(price.isNotNull(), col("seq"))).alias("ref_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
    )
    return _build_board_rows(stocks, live_prices)


def build_price_board_from_state(
    stocks: DataFrame, latest_ticks: DataFrame, histories: DataFrame
) -> DataFrame:
    """Build the same output as `price_board` from `latest_ticks` and recent price `histories`."""
    price_ranges = histories.select(
        "symbol",
        get("recent.price", 0).alias("ref_price"),
        array_max("recent.price").alias("high_price"),
        array_min("recent.price").alias("low_price"),
    )
    live_prices = latest_ticks.select("symbol", "price", "volume").join(
        price_ranges, "symbol", "left"
    )
    return _build_board_rows(stocks, live_prices)


def _build_board_rows(stocks: DataFrame, live_prices: DataFrame) -> DataFrame:
    price = col("price")
    ref_price = col("ref_price")
    return stocks.join(live_prices, "symbol", "left").select(
        *stocks.columns,
        price,
        "volume",
        price.isNotNull().alias("has_live"),
        ref_price,
        "high_price",
        "low_price",
        (price - ref_price).alias("price_change"),
        percent_change(ref_price, price).alias("change_percent"),
        (ref_price * CEILING_FACTOR).alias("ceiling_price"),
        (ref_price * FLOOR_FACTOR).alias("floor_price"),
    )


def breadth(board: DataFrame) -> DataFrame:
    """Count advancing, declining and unpriced stocks, overall and by the board's `sector`."""
    sector = col("sector")
    is_live = col("has_live")
    valid_sector = when(~sector.isin("", ALL_SECTORS), sector)
    sector_groups = array_compact(array(lit(ALL_SECTORS), valid_sector))
    change_percent = when(is_live, null_to_zero("change_percent"))
    counts_df = (
        board.withColumn("sector", explode(sector_groups))
        .groupBy("sector")
        .agg(
            count("*").alias("tracked"),
            count_if(is_live).alias("live"),
            count_if(~is_live).alias("waiting"),
            count_if(change_percent > 0).alias("bullish"),
            count_if(change_percent < 0).alias("bearish"),
            avg(change_percent).alias("average_change"),
        )
    )
    return counts_df.withColumns(
        {
            "bullish_share": _rounded_percent("bullish", "live"),
            "bearish_share": _rounded_percent("bearish", "live"),
            "waiting_share": _rounded_percent("waiting", "tracked"),
        }
    )


def _rounded_percent(numerator_col: str, denominator_col: str) -> Column:
    return F.round(col(numerator_col) * 100 / greatest(denominator_col, lit(1))).cast(
        "int"
    )


def build_widget_histories(stocks: DataFrame, histories: DataFrame) -> DataFrame:
    """Return each stock's `recent` prices and the percent change across them (0 if undefined)."""
    history = coalesce("recent.price", array())
    change_percent = percent_change(
        get("history", 0), try_element_at("history", lit(-1))
    )
    return (
        stocks.join(histories, "symbol", "left")
        .select("symbol", history.alias("history"))
        .withColumn("change_percent", null_to_zero(change_percent))
        .withColumn("is_positive", col("change_percent") >= 0)
    )


def summary(stocks: DataFrame, latest_ticks: DataFrame) -> DataFrame:
    """Aggregate each symbol's latest price and volume into a single-row market summary."""
    return latest_ticks.agg(
        count("*").alias("live_symbols"),
        F.round(avg("price"), 2).alias("average_price"),
        total("volume").alias("total_volume"),
    ).select(stocks.agg(count("*")).scalar().alias("tracked_symbols"), "*")


def get_live_volume_leaders(
    stocks: DataFrame, latest_ticks: DataFrame, limit: int = LEADER_COUNT
) -> DataFrame:
    """Return the top priced stocks by latest volume, with the length of their share bars."""
    # Checkpoint because the ranking and the market total both read this, and its input is large.
    latest_ticks = checkpoint_to_shared_dir(
        latest_ticks.select("symbol", "price", null_to_zero("volume").alias("volume"))
    )
    total_volume = F.sum(col("volume").cast("decimal(19,0)")).cast("double")
    market_volume = latest_ticks.agg(greatest(total_volume, lit(1))).scalar()
    priced_stocks = stocks.join(latest_ticks.filter(isnotnull("price")), "symbol")
    bar_share = least(lit(100.0), col("volume") / market_volume * SHARE_BAR_SCALE)
    leaders = top_n(priced_stocks, [desc("volume"), *display_order()], limit)
    return leaders.select("symbol", "position", "volume", bar_share.alias("bar_share"))


def get_latest_prices_page(
    latest_ticks: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Return the first page of latest prices by symbol, clamping `page_size` to the limit."""
    return top_n(latest_ticks, ["symbol"], limits.LATEST_PRICES_LIMIT.clamp(page_size))


def lookup_quotes(
    requests: DataFrame, stocks: DataFrame, latest_ticks: DataFrame
) -> DataFrame:
    """Return each requested symbol's profile and latest tick, or a placeholder without ticks."""
    requested_symbols = requests.select(normalize_symbol().alias("symbol")).filter(
        col("symbol") != ""
    )
    is_placeholder = isnull("seq")
    return (
        requested_symbols.distinct()
        .join(stocks, "symbol", "left")
        .join(latest_ticks, "symbol", "left")
        .select(
            "symbol",
            "name",
            "exchange",
            "price",
            "volume",
            "event_time",
            when(is_placeholder, PLACEHOLDER_SOURCE)
            .otherwise(col("source"))
            .alias("source"),
            is_placeholder.alias("is_placeholder"),
        )
    )


def build_stock_overviews(
    stocks: DataFrame, latest_ticks: DataFrame, predictions: DataFrame, news: DataFrame
) -> DataFrame:
    """Return each stock's latest price, forecast and headline for its home panel."""
    forecast_columns = ("target_date", "predicted_close", "confidence")
    forecasts = best_per_key(predictions, ["stock_id"], latest_predictions_order())
    headlines = best_per_key(news, ["stock_id"], latest_news_order())
    expected_percent = percent_change(
        col("price"), col("predicted_close").cast("double")
    )
    return (
        stocks.join(latest_ticks, "symbol", "left")
        .join(forecasts.select("stock_id", *forecast_columns), "stock_id", "left")
        .join(headlines.select("stock_id", "title"), "stock_id", "left")
        .select(
            "symbol",
            "name",
            "price",
            *forecast_columns,
            expected_percent.alias("expected_percent"),
            col("title").alias("headline"),
        )
    )
