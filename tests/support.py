"""Helpers for building test tables and comparing results."""

import json
import math
import os
import subprocess
import sys
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketspark.sources.store import Append, TableStore
from marketspark.sources.table import Table
from marketspark.sources.warehouse import DIM_STOCK

type Rows = DataFrame | pa.Table | list[dict]


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to Friday 2024-01-05 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-05 {text}")


def create_table_df(
    spark: SparkSession, table: Table, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with `table`'s schema, leaving all but the space-separated `columns` null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema)


def write_file(table: Table, records: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, records), path)


def write_ordered_files(
    table: Table, batches: Iterable[list[dict]], directory: Path
) -> None:
    """Append one Parquet file per batch, with increasing mtimes so a stream reads them in order."""
    for index, records in enumerate(batches, len(list(directory.glob("*.parquet")))):
        write_file(table, records, path := directory / f"{index:03d}.parquet")
        os.utime(path, (path.stat().st_mtime + index,) * 2)


def _to_arrow_table(table: Table, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def read_records(table: Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.location_in(data_dir)).to_pylist()


def values(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated `columns` as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*columns.split()).collect()), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows = _sorted_records(actual)
    expected_rows = _sorted_records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"{list(row)} instead of {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _sorted_records(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()

    def floats_last_key(row: dict) -> tuple:
        row_values = [row[name] for name in sorted(row)]
        exact_values = [
            None if isinstance(value, float) else value for value in row_values
        ]
        return repr(exact_values), [
            value for value in row_values if isinstance(value, float)
        ]

    return sorted(rows, key=floats_last_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def plain_files(store: TableStore, table: Table) -> DataFrame:
    """Read a table's current directories as plain Parquet, as an external reader would."""
    reader = store.spark.read.option("basePath", f"{store.root}/{table.name}")
    return reader.parquet(*store.folders(table)).select(*table.schema.names)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query without joins or aggregations and return its Parquet scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_written_rows(store: TableStore, table: Table) -> int:
    """Count the rows in all data files written for a table, including files no longer referenced."""
    files = Path(urlparse(store.root).path, table.name).rglob("part-*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_tick_message(
    seq: int, received_at: str, symbol: str, event_time: str, price: float = 1.0
) -> dict:
    """Build a tick topic message with a volume of one share."""
    tick = {
        "symbol": symbol,
        "event_time": parse_ts(event_time).isoformat(),
        "price": price,
        "volume": 1,
    }
    return {
        "seq": seq,
        "shard": 0,
        "received_at": parse_ts(received_at),
        "payload": json.dumps(tick),
    }


def insert_stock(store: TableStore, stock_id: int, symbol: str) -> None:
    stock_df = create_table_df(
        store.spark, DIM_STOCK, "stock_id symbol", [(stock_id, symbol)]
    )
    TableStore(store.spark, store.root).publish(Append(DIM_STOCK, stock_df))


def assert_unpickles_without_package(*objects: object) -> None:
    """Assert that objects sent to tasks can be unpickled on a worker without `marketspark` installed."""
    worker_script = "import pickle, sys; sys.modules['marketspark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(objects),
        check=True,
    )
