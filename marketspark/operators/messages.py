"""Parse and validate the JSON messages of the tick topic.

Malformed input never raises: each message either becomes a tick or gets a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    struct,
    substring,
    trim,
    upper,
    when,
    xxhash64,
)

from marketspark.functions.prices import finite_or_null, null_to_zero
from marketspark.functions.times import minute_interval

TICK_FIELDS = ("symbol", "event_time", "event_date", "price", "volume", "source")
UNKNOWN_SOURCE = "unknown"

# Read every field as a string, so that a type mismatch fails only that field's validation rule.
_PAYLOAD_SCHEMA = """symbol string, event_time string, price string, volume string, source string,
    damage string"""
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"}

_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `payload` into the TICK_FIELDS and add a rejection `reason` (null for valid ticks)."""
    raw_fields = col("sent")
    typed = (
        messages.withColumn(
            "sent", from_json("payload", _PAYLOAD_SCHEMA, _JSON_OPTIONS)
        )
        .withColumn("zone", _extract_zone_suffix(raw_fields["event_time"]))
        .withColumn(
            "sender_time", _parse_sender_time(raw_fields["event_time"], col("zone"))
        )
        .withColumns(
            {
                "price": _parse_number(raw_fields["price"]),
                "volume": _parse_volume(raw_fields["volume"]),
            }
        )
    )
    reason = (
        when(
            raw_fields.isNull()
            | raw_fields["damage"].isNotNull()
            | ~_has_no_trailing_content(),
            "bad_json",
        )
        .when(
            raw_fields["symbol"].isNull() | (trim(raw_fields["symbol"]) == ""),
            "bad_symbol",
        )
        .when(isnull("sender_time"), "bad_time")
        .when(finite_or_null("price").isNull(), "bad_price")
        .when(isnull("volume"), "bad_volume")
    )
    tick = struct(
        upper(raw_fields["symbol"]).alias("symbol"),
        (
            col("sender_time") - minute_interval(_parse_offset_minutes(col("zone")))
        ).alias("event_time"),
        col("sender_time").cast("date").alias("event_date"),
        "price",
        "volume",
        coalesce(raw_fields["source"], lit(UNKNOWN_SOURCE)).alias("source"),
        reason.alias("reason"),
    )
    # Use a generator to block predicate pushdown. With a plain projection, a filter on parsed
    # fields would be pushed down and re-parse the payload for each field it references.
    return typed.select(*messages.columns, inline(array(tick)))


def get_accepted_ticks(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(isnull("reason"))


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the distinct messages that failed validation, with their `received_at` time."""
    rejected = parsed.filter(isnotnull("reason"))
    return rejected.select("seq", "reason", "payload", "received_at").distinct()


def parse_distinct_ticks(messages: DataFrame, *message_columns: str) -> DataFrame:
    """Return one tick per valid message, dropping duplicate deliveries."""
    parsed = parse_messages(messages.select("seq", "payload", *message_columns))
    return (
        get_accepted_ticks(parsed)
        .select("seq", *TICK_FIELDS, *message_columns)
        .distinct()
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate messages, adding a `deliveries` count and `payload_bytes`.

    Only rejected messages keep their raw payload, so valid ones are shuffled as typed columns.
    """
    parsed = parse_messages(
        messages.select("seq", "shard", "received_at", "payload")
    ).withColumns(
        {
            "payload_bytes": null_to_zero(octet_length("payload")),
            "payload": when(isnotnull("reason"), col("payload")),
        }
    )
    return parsed.groupBy(*parsed.columns).agg(count("*").alias("deliveries"))


def _has_no_trailing_content() -> Column:
    """Check that nothing follows the payload's first JSON object, which `from_json` does not do.

    The check passes trivially if the first closing brace is the last character. Otherwise, the
    payload is wrapped in a JSON array and followed by a sentinel holding the payload's hash. The
    sentinel parses as the second element only if there is no trailing content.
    """
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"seal":"'), sentinel, lit('"}]')
    )
    second_element = get(
        from_json(wrapped_payload, "array<struct<seal string>>", _JSON_OPTIONS), 1
    )
    return (instr("payload", "}") == length("payload")) | second_element[
        "seal"
    ].eqNullSafe(sentinel)


def _extract_zone_suffix(text: Column) -> Column:
    """Return the time zone suffix of a timestamp string: 'Z', '+hh:mm', '-hh:mm' or ''."""
    suffix = substring(text, -6, 6)
    has_offset = suffix.startswith("+") | suffix.startswith("-")
    return when(has_offset, suffix).when(text.endswith("Z"), "Z").otherwise("")


def _parse_sender_time(text: Column, zone: Column) -> Column:
    """Parse the sender's local timestamp, returning null for an invalid format or date."""
    local_time_text = left(text, length(text) - length(zone))
    return when(
        text.rlike(_TIMESTAMP_PATTERN), local_time_text.try_cast("timestamp_ntz")
    )


def _parse_offset_minutes(zone: Column) -> Column:
    minutes = zone.substr(2, 2).try_cast("int") * 60 + zone.substr(5, 2).try_cast("int")
    return (
        when(zone.startswith("+"), minutes)
        .when(zone.startswith("-"), -minutes)
        .otherwise(0)
    )


def _parse_number(text: Column) -> Column:
    # The cast alone would also accept '12d' and hexadecimal literals.
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _parse_volume(text: Column) -> Column:
    """Parse a volume, truncating toward zero: 0 if missing, null if non-numeric or over 64 bits."""
    # Check the magnitude as a double first: a decimal cast would expand arbitrarily large exponents.
    magnitude = F.abs(_parse_number(text))
    return (
        when(text.isNull(), 0)
        .when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("bigint"))
    )
