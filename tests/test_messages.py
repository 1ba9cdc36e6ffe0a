"""Tests for tick message parsing. All payloads, including the malformed ones, are synthetic."""

import re
from datetime import UTC, date, datetime

import pyarrow as pa

from marketspark.operators.messages import parse_distinct_ticks, parse_messages
from marketspark.sources.feeds import TICK_MESSAGES
from marketspark.sources.readers import messages_from_kafka
from tests.support import parse_ts, create_table_df, values


def make_payload(**raw_json: str) -> str:
    fields = {
        "symbol": '"abc"',
        "event_time": '"2024-01-05T03:00:00Z"',
        "price": "5",
    } | raw_json
    return (
        "{"
        + ", ".join(f'"{name}": {raw_value}' for name, raw_value in fields.items())
        + "}"
    )


def parse_payloads(spark, payloads):
    messages_df = create_table_df(
        spark, TICK_MESSAGES, "seq payload", enumerate(payloads)
    )
    return parse_messages(messages_df).orderBy("seq").collect()


def parse_field_values(spark, field, raw_values):
    """Map each raw JSON value of `field` to its parsed value or the message's rejection reason."""
    rows = parse_payloads(
        spark, [make_payload(**{field: raw_value}) for raw_value in raw_values]
    )
    return {
        raw_value: row.reason or row[field] for raw_value, row in zip(raw_values, rows)
    }


def test_payload_must_be_single_complete_json_object(spark):
    valid = make_payload()
    malformed = [
        None,
        "",
        "null",
        "5",
        f"[{valid}]",
        valid[:-1],
        valid[:-1] + ",}",
        valid[:-1] + ', "source": "cut\n}',
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]}} x",
        f"{valid}] x",
        valid + ',{"seal":"0"}]}',
        valid.replace('"', "'"),
    ]
    assert [row.reason for row in parse_payloads(spark, malformed)] == [
        "bad_json"
    ] * len(malformed)
    well_formed = [
        f" {valid}\n",
        make_payload(seal="1", damage="2", meta='{"price": "x", "list": [NaN]}'),
    ]
    assert [(row.reason, row.price) for row in parse_payloads(spark, well_formed)] == [
        (None, 5.0)
    ] * 2


def test_symbol_parsing(spark):
    expected = {
        '" aB"': " AB",
        '"\\u0061"': "A",
        '"  "': "bad_symbol",
        "null": "bad_symbol",
    }
    assert parse_field_values(spark, "symbol", expected) == expected


def test_event_time_parsing(spark):
    expected = {
        '"2024-01-05 03:00:00"': parse_ts("03:00"),
        '"2024-01-05T03:00:00.1234569Z"': parse_ts("03:00:00.123456"),
        '"2024-01-05T03:00:00.5-00:30"': parse_ts("03:30:00.5"),
        '"2024-01-05T00:30:00+07:00"': parse_ts("2024-01-04 17:30"),
        '"2025-03-09T02:30:00"': parse_ts("2025-03-09 02:30"),
        '"2023-02-29T03:00:00Z"': "bad_time",
        '"2024-01-05T24:00:00Z"': "bad_time",
        '"2024-01-05T03:00:60Z"': "bad_time",
        '"2024-01-05T03:00Z"': "bad_time",
        '"2024-01-05T03:00:00+0700"': "bad_time",
        '"2024-01-05T03:00:00Z\\n"': "bad_time",
        '"2024-01-05"': "bad_time",
        "1704423600": "bad_time",
    }
    assert parse_field_values(spark, "event_time", expected) == expected


def test_event_date_uses_local_date_from_payload(spark):
    (tick,) = parse_payloads(
        spark, [make_payload(event_time='"2024-01-05T00:30:00+07:00"')]
    )
    assert tick.event_date == date(2024, 1, 5)


def test_price_parsing(spark):
    invalid = [
        "NaN",
        "-Infinity",
        '"NaN"',
        "1e999",
        '"12,5"',
        '"12d"',
        '"0x1p3"',
        "true",
        "null",
    ]
    expected = {'"1.5e2"': 150.0, "0": 0.0, "-2.5": -2.5} | dict.fromkeys(
        invalid, "bad_price"
    )
    assert parse_field_values(spark, "price", expected) == expected


def test_volume_parsing(spark):
    invalid = [
        "9223372036854775808",
        "1e30",
        '"1e999999999"',
        '"1,200"',
        "[1]",
        "NaN",
        '""',
    ]
    expected = dict.fromkeys(invalid, "bad_volume") | {
        "null": 0,
        "3.7": 3,
        '"-3.7"': -3,
        '"1.25e2"': 125,
        '"1e-999999999"': 0,
        "9223372036854775807": 2**63 - 1,
        '"9223372036854775807.9"': 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    assert parse_field_values(spark, "volume", expected) == expected


def test_defaults_and_rejection_reason_precedence(spark):
    minimal, empty, multi_error = parse_payloads(
        spark, [make_payload(), "{}", make_payload(price="null", volume='"x"')]
    )
    assert (minimal.volume, minimal.source) == (0, "unknown")
    assert (empty.reason, multi_error.reason) == ("bad_symbol", "bad_price")


def test_payload_fields_are_parsed_once(spark, awkward_market, capsys):
    messages_df = spark.read.parquet(TICK_MESSAGES.location_in(awkward_market))
    parse_distinct_ticks(messages_df).filter("price > 0 AND symbol = 'AAA'").explain(
        "formatted"
    )
    first_fields = re.findall(
        r"from_json\(.*?StructField\((\w+)", capsys.readouterr().out
    )
    assert sorted(first_fields) == ["seal", "symbol"]


def test_kafka_record_order_is_preserved_within_partition(spark):
    records = pa.table(
        {
            "key": [b"AAA", b"AAA", None],
            "value": [b"first", b"second", b"other"],
            "partition": pa.array([2, 2, 0], pa.int32()),
            "offset": [7, 8, 8],
            "timestamp": [datetime(2024, 1, 5, 3, tzinfo=UTC)] * 3,
        }
    )
    messages_df = messages_from_kafka(spark.createDataFrame(records))
    assert messages_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TICK_MESSAGES.schema
    ]
    seq_by_payload = dict(values(messages_df, "payload seq"))
    assert seq_by_payload["first"] < seq_by_payload["second"] != seq_by_payload["other"]
    assert set(values(messages_df, "received_at")) == {(parse_ts("03:00"),)}
