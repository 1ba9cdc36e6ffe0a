from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from marketspark.operators.keyed import last_per_key
from marketspark.sources.files import VersionLog
from marketspark.sources.readers import read_files
from marketspark.sources.store import (
    Append,
    ConcurrentModificationError,
    Replace,
    TableStore,
)
from marketspark.sources.table import Table
from marketspark.sources.upserts import upserting
from tests.support import create_table_df, plain_files, values, write_file

DAILY_TABLE = Table("days", "name string, day date", day="day")
NAMES_TABLE = Table("names", "name string")
KEYED_TABLE = Table(
    "keyed",
    "name string, seq bigint, day date",
    key=("name", "day"),
    day="day",
    combine=partial(last_per_key, key=["name", "day"]),
)
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def days(spark):
    return lambda *rows: create_table_df(spark, DAILY_TABLE, "name day", rows)


@pytest.fixture
def names(spark):
    return lambda *rows: create_table_df(spark, NAMES_TABLE, "name", zip(rows))


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(DAILY_TABLE).dtypes == [("name", "string"), ("day", "date")]
    assert values(store.read(DAILY_TABLE)) == []


def test_replace_overwrites_only_written_and_listed_partitions(store, days):
    store.publish(Append(DAILY_TABLE, days(("a", MON), ("b", TUE), ("c", WED))))
    snapshot_df = store.read(DAILY_TABLE)
    store.publish(Replace(DAILY_TABLE, days(("new", MON)), [WED]))

    assert values(store.read(DAILY_TABLE)) == [("b", TUE), ("new", MON)]
    assert values(store.read(DAILY_TABLE, [TUE, WED])) == [("b", TUE)]
    assert values(store.read_last_written(DAILY_TABLE)) == [("new", MON)]
    assert snapshot_df.count() == 3


def test_imported_files_are_superseded_but_never_modified(store, days, tmp_path):
    export_path = tmp_path / "export" / "days.parquet"
    exported_rows = [
        {"name": "a", "day": MON},
        {"name": "b", "day": TUE},
        {"name": "c", "day": None},
    ]
    write_file(DAILY_TABLE, exported_rows, export_path)
    original_bytes = export_path.read_bytes()

    store.import_tables(str(export_path.parent), [DAILY_TABLE])
    store.publish(Replace(DAILY_TABLE, days(("new", MON))))
    store.publish(Append(DAILY_TABLE, days(("more", TUE))))
    store.import_tables(str(export_path.parent), [DAILY_TABLE])

    assert values(store.read(DAILY_TABLE)) == [
        ("b", TUE),
        ("c", None),
        ("more", TUE),
        ("new", MON),
    ]
    assert values(store.read(DAILY_TABLE, [TUE]), "name") == [("b",), ("more",)]
    assert export_path.read_bytes() == original_bytes


def test_failed_write_commits_no_tables(spark, store, days):
    failing_df = spark.range(1).select(
        raise_error(lit("lost")).cast("string").alias("name")
    )
    with pytest.raises(PySparkException):
        store.publish(
            Append(DAILY_TABLE, days(("a", MON))),
            Append(NAMES_TABLE, failing_df),
            batch=("stream", 0),
        )

    store.refresh()
    assert not store.holds(DAILY_TABLE) and store.last_batch("stream") == -1
    assert any("/days/" in folder for folder in store.unused_folders())


def test_concurrent_writers_conflict_only_on_same_table(spark, store, days, names):
    other_store = TableStore(spark, store.root)
    other_store.publish(Append(NAMES_TABLE, names("theirs")))
    store.publish(Append(DAILY_TABLE, days(("a", MON))))
    with pytest.raises(ConcurrentModificationError):
        store.publish(Append(NAMES_TABLE, names("ours")))

    store.refresh()
    assert values(store.read(NAMES_TABLE)) == [("theirs",)]
    assert values(store.read(DAILY_TABLE)) == [("a", MON)]


def upsert(store, *rows, batch=None):
    change = upserting(
        store,
        KEYED_TABLE,
        create_table_df(store.spark, KEYED_TABLE, "name seq day", rows),
    )
    store.publish(change, batch=batch)


def test_upsert_writes_merged_files_and_records_changed_partitions(store):
    upsert(store, ("a", 2, MON), ("b", 2, MON), ("b", 2, TUE))
    store.refresh()
    upsert(store, ("a", 1, MON), ("b", 3, MON), ("c", 4, WED))
    expected = [("a", 2, MON), ("b", 2, TUE), ("b", 3, MON), ("c", 4, WED)]
    assert values(plain_files(store, KEYED_TABLE)) == expected
    assert store.days_changed_since(store.version, KEYED_TABLE) == [str(MON), str(WED)]


def test_backfill_can_run_concurrently_with_stream_on_disjoint_partitions(spark, store):
    upsert(store, ("a", 1, MON), ("a", 1, TUE), batch=("stream", 0))
    backfill_writer, stale_writer, duplicate_stream_writer = (
        TableStore(spark, store.root) for _ in range(3)
    )
    upsert(store, ("b", 3, TUE), batch=("stream", 1))

    upsert(backfill_writer, ("a", 2, MON))
    with pytest.raises(ConcurrentModificationError):
        upsert(stale_writer, ("c", 0, TUE))
    with pytest.raises(ConcurrentModificationError):
        upsert(duplicate_stream_writer, ("b", 3, WED), batch=("stream", 1))

    upsert(store, ("d", 4, WED), batch=("stream", 2))
    assert values(store.read(KEYED_TABLE)) == [
        ("a", 1, TUE),
        ("a", 2, MON),
        ("b", 3, TUE),
        ("d", 4, WED),
    ]


def test_highest_id_is_read_from_metadata_without_scan(spark, store, monkeypatch):
    fact_table = Table("facts", "id bigint, day date", day="day")
    assert store.highest_id(fact_table) == 0
    store.publish(
        Append(
            fact_table,
            create_table_df(spark, fact_table, "id day", [(7, MON), (9, TUE)]),
        )
    )
    store.publish(
        Replace(fact_table, create_table_df(spark, fact_table, "id day", [(3, TUE)]))
    )
    monkeypatch.delattr(TableStore, "_scan")
    assert TableStore(spark, store.root).highest_id(fact_table) == 9


def test_version_log_rejects_duplicates_and_returns_highest_version(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    assert log.newest() == (0, None)
    added = [
        log.add(version, {"by": name}) for version, name in [(999, "a"), (1000, "b")]
    ]
    assert added == [True, True] and not log.add(1000, {"by": "c"})
    (tmp_path / "000000002xxx").mkdir()
    assert log.newest() == (1000, {"by": "b"})


def test_root_path_may_contain_glob_characters(spark, tmp_path, days):
    store = TableStore(spark, str(tmp_path / "odd [1] {a,b} 50%"))
    store.publish(Append(DAILY_TABLE, days(("a", MON))))
    assert values(TableStore(spark, store.root).read(DAILY_TABLE)) == [("a", MON)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_files_are_read_with_declared_schema(spark, tmp_path, days, file_format):
    location = str(tmp_path / "files")
    days(("007", MON), (None, TUE)).write.save(
        location, format=file_format, header=True
    )
    assert values(read_files(spark, DAILY_TABLE, location, file_format)) == [
        (None, TUE),
        ("007", MON),
    ]
