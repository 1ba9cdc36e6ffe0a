"""Incremental aggregation of daily prices from a stream of completed one-minute bars."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators.price_facts import daily_candles, listed, merge_candles
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table, partition_by_hash
from marketspark.sources.warehouse import DIM_STOCK
from marketspark.streaming.target import StreamTarget

_STOCK_DAY_KEY = ("stock_id", "date_id")
_BUCKETS_PER_DAY = 8


def _day_bucket_partition() -> Column:
    return (
        col("date_id").cast("bigint") * 100
        + partition_by_hash("stock_id", _BUCKETS_PER_DAY)()
    )


RUNNING_DAILY_PRICES = Table(
    "running_daily_prices",
    """stock_id bigint, date_id int, open_price decimal(18,4), high_price decimal(18,4),
    low_price decimal(18,4), close_price decimal(18,4), volume bigint, bar_count bigint,
    first_bar timestamp_ntz, last_bar timestamp_ntz""",
    key=_STOCK_DAY_KEY,
    day="date_id",
    slot=_day_bucket_partition,
    combine=partial(merge_candles, key=_STOCK_DAY_KEY),
)


def keep_daily_prices(
    bars: DataFrame, target: StreamTarget, warehouse: TableStore
) -> StreamingQuery:
    """Aggregate a stream of bars into daily candles for listed stocks.

    Bars may arrive out of order but must be delivered exactly once. A batch only updates the
    (stock, date) keys it contains, so a late bar corrects its own day. The stock dimension is
    reloaded for each batch.
    """

    def build_candles(batch_df: DataFrame) -> DataFrame:
        warehouse.refresh()
        return listed(daily_candles(batch_df, warehouse.read(DIM_STOCK)))

    return target.keep(RUNNING_DAILY_PRICES, bars.drop("window_end"), build_candles)
