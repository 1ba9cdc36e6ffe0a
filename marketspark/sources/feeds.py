"""Schemas for the external input feeds. In every feed, `seq` is the arrival order."""

from marketspark.sources.table import Table

# Raw messages consumed from the tick topic. Rows with the same seq are redeliveries of one message.
TICK_MESSAGES = Table(
    "tick_messages",
    "seq bigint, shard int, received_at timestamp_ntz, message_key string, payload string",
)

# Parsed ticks. event_date is in the producer's time zone and may differ from the UTC date.
TICKS = Table(
    "ticks",
    """seq bigint, symbol string, event_date date, event_time timestamp_ntz, price double,
    volume bigint, source string""",
    key=("seq",),
)

MINUTE_BARS = Table(
    "minute_bars",
    """symbol string, event_date date, window_start timestamp_ntz, window_end timestamp_ntz,
    open_price double, high_price double, low_price double, close_price double, volume bigint""",
    key=("symbol", "event_date", "window_start"),
)

# Raw articles from the crawler. Rows with the same seq are duplicates.
RAW_NEWS = Table(
    "raw_news",
    """seq bigint, source string, crawl_date date, published_at timestamp_ntz, url string,
    title string, content string, symbols array<string>""",
)

RAW_COMPANY_INFO = Table(
    "raw_company_info",
    """seq bigint, symbol string, company_name string, exchange string, sector string,
    industry string, profile string, updated_at timestamp_ntz""",
    key=("seq",),
)

USER_QUESTIONS = Table(
    "user_questions",
    "question_no bigint, user_id bigint, asked_at timestamp_ntz, user_question string",
    key=("question_no",),
)
