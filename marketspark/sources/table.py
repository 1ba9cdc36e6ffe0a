"""Table definitions. Schemas are always declared, never inferred from data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marketspark.functions.times import to_epoch_minute

SLOT_COLUMN = "slot"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: the schema, as a DDL string.
        key: the primary key columns.
        day: the date or date key column used to partition the files.
        slot: builds a numeric subpartition expression derived from the key, such as its hour.
            Jobs read and overwrite a table by partition: by slot if set, otherwise by day.
        combine: for upserted tables, an associative function that merges rows with the same key.
            Rows with the same key must also be in the same partition.
        cluster: the sort columns within each file. Lookups on the first benefit from data skipping.
        group_rows: the maximum rows per row group in a clustered table. Smaller values speed up
            lookups but slow down full scans.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    day: str | None = None
    slot: Callable[[], Column] | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    cluster: tuple[str, ...] = ()
    group_rows: int = 32_768

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def levels(self) -> list[str]:
        """The partition columns in directory order. Jobs read and overwrite by the last one."""
        return [name for name in (self.day, self.slot and SLOT_COLUMN) if name]

    def partition(self) -> Column:
        """Return the expression for a row's partition value. Only valid for partitioned tables."""
        return self.slot() if self.slot else col(self.day)

    def location_in(self, base_dir: str) -> str:
        """Return this table's path within a directory of plain Parquet tables."""
        return f"{base_dir.rstrip('/')}/{self.name}.parquet"


def partition_by_hour(timestamp_col: str) -> Callable[[], Column]:
    """Return a slot function that partitions a timestamp column by hours since the Unix epoch."""
    return lambda: floor(to_epoch_minute(timestamp_col) / 60)


def partition_by_hash(key_col: str, num_buckets: int) -> Callable[[], Column]:
    """Return a slot function that hash-buckets a key column, for keys with no time component."""
    return lambda: pmod(xxhash64(key_col), lit(num_buckets))
