"""Online store definitions: keyed tables populated from the tick topic and the news crawler.

Tick tables are partitioned by date and then by the hour of their key, so a batch only scans the
hours it touches for matching keys. Within each file, rows are clustered by symbol.
"""

from functools import partial

from marketspark.operators.bars import BAR_KEY, merge_bars, merge_newest_days
from marketspark.operators.keyed import last_per_key
from marketspark.operators.news import ARTICLE_KEY
from marketspark.operators.ticks import RAW_TICK_KEY, merge_histories
from marketspark.sources.feeds import RAW_NEWS
from marketspark.sources.table import Table, partition_by_hour

RAW_TICKS = Table(
    "raw_ticks",
    """symbol string, event_date date, event_time timestamp_ntz, seq bigint, price double,
    volume bigint, source string""",
    key=RAW_TICK_KEY,
    day="event_date",
    slot=partition_by_hour("event_time"),
    combine=partial(last_per_key, key=RAW_TICK_KEY),
    cluster=("symbol", "event_time"),
)

LATEST_PRICES = Table(
    "latest_prices",
    """symbol string, seq bigint, price double, volume bigint, event_time timestamp_ntz,
    source string""",
    key=("symbol",),
    combine=partial(last_per_key, key=["symbol"]),
    cluster=("symbol",),
)

PRICE_HISTORIES = Table(
    "price_histories",
    "symbol string, recent array<struct<seq bigint, price double>>, prices_seen bigint",
    key=("symbol",),
    combine=merge_histories,
)

# A bar takes its event_date from its first tick, so a late tick can move it to another date
# directory. Its hour partition stays the same.
BARS = Table(
    "bars",
    """symbol string, window_start timestamp_ntz, window_end timestamp_ntz, event_date date,
    open_price double, high_price double, low_price double, close_price double, volume bigint,
    tick_count bigint, first_seq bigint, last_seq bigint""",
    key=BAR_KEY,
    day="event_date",
    slot=partition_by_hour("window_start"),
    combine=merge_bars,
    cluster=BAR_KEY,
)

# Index of the dates holding each symbol's latest bars, so chart queries avoid a full scan.
LATEST_BAR_DATES = Table(
    "newest_bar_days",
    """symbol string, window_start timestamp_ntz, first_seq bigint, event_date date,
    last_date date""",
    key=("symbol",),
    combine=merge_newest_days,
    cluster=("symbol",),
)

REJECTED_MESSAGES = Table(
    "rejected_messages",
    "seq bigint, reason string, payload string, received_at timestamp_ntz",
    key=("seq",),
    slot=partition_by_hour("received_at"),
    combine=lambda df: df.distinct(),
)

ARTICLES = Table(
    "articles",
    RAW_NEWS.columns,
    key=ARTICLE_KEY,
    day="crawl_date",
    combine=partial(last_per_key, key=ARTICLE_KEY),
    cluster=("source", "published_at"),
)

REJECTED_ARTICLES = Table(
    "rejected_articles",
    f"reason string, {RAW_NEWS.columns}",
    key=("reason", "seq"),
    day="crawl_date",
    combine=lambda df: df.distinct(),
)
