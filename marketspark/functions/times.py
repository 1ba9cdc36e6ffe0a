"""Helpers for dates, date keys, time windows and trading sessions.

Timestamps are timezone-naive and represent UTC. Nothing here depends on the Spark session time
zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    window,
    year,
)

MINUTES_PER_DAY = 24 * 60
_MINUTES_BEFORE_EPOCH = (date(1970, 1, 1) - date.min).days * MINUTES_PER_DAY


def to_date_key(day: Column | str) -> Column:
    """Convert a date column to the warehouse's yyyymmdd integer date key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def from_date_key(key: Column) -> Column:
    """Convert a yyyymmdd date key to a date."""
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_key_value(day: date) -> int:
    """Convert a Python date, such as a job argument, to a date key. See `to_date_key`."""
    return day.year * 10_000 + day.month * 100 + day.day


def utc_time(run_time: datetime | None = None) -> datetime:
    """Normalize `run_time` (default: now) to the naive UTC datetime used by the stores."""
    run_time = run_time or datetime.now(UTC)
    return (
        run_time.astimezone(UTC).replace(tzinfo=None) if run_time.tzinfo else run_time
    )


def utc_timestamp_lit(run_time: datetime | None) -> Column:
    """Return `utc_time` as a literal column, e.g. for the `created_at` of rows written by a run."""
    return lit(utc_time(run_time).isoformat()).cast("timestamp_ntz")


def instant_to_utc(col_name: str) -> Column:
    """Convert a TIMESTAMP_LTZ column to the UTC TIMESTAMP_NTZ used by the stores."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(col_name), epoch)


def tumbling_window_start(col_name: str, duration: str) -> Column:
    """Truncate a timestamp column to the start of its tumbling window, e.g. of '1 minute'.

    Spark allows only one time window per projection and drops rows whose timestamp is
    null.
    """
    return window(col_name, duration)["start"]


def minute_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of microseconds from `start_col` to `end_col`."""
    return ((col(end_col) - col(start_col)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def micros_since_year_one(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since 0001-01-01, preserving exact sort order."""
    elapsed = col(col_name) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("decimal(18,6)") * 1_000_000


def to_epoch_minute(col_name: str) -> Column:
    """Convert a timestamp column to whole minutes since the Unix epoch, rounding down."""
    # The cast truncates toward zero, so count from year 1 to also floor pre-1970 timestamps.
    elapsed = col(col_name) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("interval minute").cast("bigint") - _MINUTES_BEFORE_EPOCH


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert an epoch minute from `to_epoch_minute` to the timestamp at which it starts."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + minute_interval(epoch_minute)


def to_minute_instant(col_name: str) -> Column:
    """Truncate a timestamp to the minute as TIMESTAMP_LTZ, which time zone conversion requires."""
    return timestamp_seconds(to_epoch_minute(col_name) * 60)


def epoch_minute_to_date(epoch_minute: Column) -> Column:
    """Convert an epoch minute to a date."""
    return date_from_unix_date(floor(epoch_minute / MINUTES_PER_DAY).cast("int"))


@dataclass(frozen=True)
class TradingSession:
    """A market's Monday-to-Friday trading hours in local time. Both bounds are inclusive."""

    zone: str
    first_minute: time
    last_minute: time

    def local_minute(self, col_name: str) -> Column:
        """Convert a UTC timestamp column to an epoch minute in the market's local time."""
        # convert_timezone would be simpler, but it looks up both time zones for every row.
        return floor(
            unix_seconds(from_utc_timestamp(to_minute_instant(col_name), self.zone))
            / 60
        )

    def is_open(self, local_minute: Column) -> Column:
        """Return whether the market is open during a minute computed by `local_minute`."""
        start_minute, end_minute = (
            t.hour * 60 + t.minute for t in (self.first_minute, self.last_minute)
        )
        is_weekday = weekday(epoch_minute_to_date(local_minute)) < 5
        return is_weekday & pmod(local_minute, lit(MINUTES_PER_DAY)).between(
            start_minute, end_minute
        )


HOME_SESSION = TradingSession("Asia/Ho_Chi_Minh", time(9, 30), time(15, 0))
