"""A Parquet table store with atomic multi-table commits.

A load touches several tables, and Parquet has no transactions. Each change is therefore written
to a new directory, and a small version file then lists the data paths that make up every table:

    <root>/<table>/write=<id>/<day column>=<day>/slot=<number>/part-*.parquet
    <root>/_versions/000000000xxx/000000000007.json

A data path ("piece") is one of these directories or, once any of its files has been superseded,
one of its remaining files. The paths in the latest version form the complete table and can be read
by any Parquet reader. A job that fails before writing its version file has no visible effect, and
because directories are never overwritten, running queries are isolated from later loads.
"""

import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from marketspark.session import run_in_parallel, with_settings
from marketspark.sources import files
from marketspark.sources.layout import write_files
from marketspark.sources.readers import read_files
from marketspark.sources.table import Table

# Maps each partition value, as a string, to its data paths relative to the store root.
type Pieces = dict[str, list[str]]

FILE_PATH_COLUMN = "stored_in"
_UNPARTITIONED = ""
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after this job read it. Safe to retry."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table.

    Partitions in `left` retain only the data paths listed there. `carried` holds the rows to
    preserve from the paths that are dropped.
    """

    table: Table
    rows: DataFrame
    left: Pieces = field(default_factory=dict)
    carried: DataFrame | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite an unpartitioned table, or the partitions found in `rows` or in `partitions`."""

    table: Table
    rows: DataFrame
    partitions: Collection = ()


type Change = Append | Replace


@dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in a version file."""

    pieces: Pieces = field(default_factory=dict)
    imported: str | None = None
    replaced_imports: list[str] = field(default_factory=list)
    highest_id: int | None = None

    def folders(self) -> set[str]:
        return set(chain(*self.pieces.values()))

    def after(self, change: Change, written: Self, seen: Self) -> Self:
        """Return the metadata after applying `change`, which was based on the `seen` snapshot."""
        table, overwritten = change.table, set()
        if isinstance(change, Replace):
            overwritten = {*map(str, change.partitions), *written.pieces}
        remaining = (
            change.left if isinstance(change, Append) else dict.fromkeys(overwritten)
        )
        # An upsert only conflicts on the partitions it touches. Assigning IDs and checking for
        # missing keys depend on the whole table, so any concurrent change conflicts with those.
        affected = remaining.keys() | written.pieces.keys()
        has_conflict = any(
            self.pieces.get(value) != seen.pieces.get(value) for value in affected
        )
        if has_conflict or (not table.combine and self != seen):
            raise ConcurrentModificationError(
                f"{table.name} was changed by another job"
            )

        base = {
            value: paths for value, paths in (self.pieces | remaining).items() if paths
        }
        merged = base | {
            value: base.get(value, []) + new for value, new in written.pieces.items()
        }
        import_path = None if _UNPARTITIONED in overwritten else self.imported
        replaced_imports = (
            sorted(overwritten.union(self.replaced_imports)) if import_path else []
        )
        return _TableMetadata(merged, import_path, replaced_imports, written.highest_id)


type _Edit = Callable[[_TableMetadata], _TableMetadata]


class TableStore:
    """A snapshot of the tables under `root` at the last `refresh`, plus this instance's commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._log = files.VersionLog(spark, f"{self.root}/_versions")
        self._last_written: dict[str, _TableMetadata] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot, including other jobs' commits, and update `version`."""
        self.version, self._tables, self._batches = self._newest_version()

    def import_tables(self, folder: str, tables: Iterable[Table]) -> None:
        """Create `tables` as shallow clones of the plain Parquet tables in `folder`, if absent.

        No data is copied: the source files are read in place and never modified, and a partition
        is only written to this store when a job overwrites it.
        """
        source_dir = files.qualify_path(self.spark, folder)

        def import_if_absent(table: Table, contents: _TableMetadata) -> _TableMetadata:
            if table.combine:
                raise ValueError(
                    f"{table.name} is merged file by file; upsert its rows instead"
                )
            is_new = contents == _TableMetadata()
            return (
                _TableMetadata(imported=table.location_in(source_dir))
                if is_new
                else contents
            )

        self._commit({table.name: partial(import_if_absent, table) for table in tables})

    def holds(self, table: Table) -> bool:
        """Return whether any files have been imported or written for `table`."""
        metadata = self._contents(table)
        return bool(metadata.pieces or metadata.imported)

    def folders(self, table: Table) -> tuple[str, ...]:
        """Return the current fully qualified data paths of `table`, excluding imports."""
        return tuple(
            f"{self.root}/{path}" for path in sorted(self._contents(table).folders())
        )

    def pieces(self, table: Table) -> Pieces:
        """Return the data paths of each partition, excluding imports."""
        return self._contents(table).pieces

    def pieces_of(self, table: Table, partitions: Iterable) -> list[str]:
        """Return the data paths of the given partitions, excluding imports."""
        return [
            path
            for value in partitions
            for path in self.pieces(table).get(str(value), [])
        ]

    def last_batch(self, source: str) -> int:
        """Return the last batch ID committed from a stream or another store, or -1 if none."""
        return self._batches.get(source, -1)

    def days_changed_since(self, version: int, table: Table) -> list[str]:
        """Return the date partitions of `table` that have changed since `version`."""
        old_tables = (
            _parse_table_metadata(self._log.read(version)) if version > 0 else {}
        )
        new = self._contents(table)
        old = old_tables.get(table.name, _TableMetadata())
        overwritten = set(new.replaced_imports).difference(old.replaced_imports)
        return sorted(
            overwritten.union(
                map(_parse_partition_value, new.folders() ^ old.folders())
            )
        )

    def highest_id(self, table: Table) -> int:
        """Return the maximum `id` of a fact table, or 0 if it is empty.

        The value is tracked in the metadata, so only an imported table needs an initial scan.
        """
        metadata = self._contents(table)
        if metadata.highest_id is None:
            max_id = _get_max_id(self.read(table)) if self.holds(table) else 0
            self._commit({table.name: partial(_with_max_id, max_id, metadata)})
        return self._contents(table).highest_id

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read `table`, or only the given partitions. A table not yet written reads as empty."""
        metadata = self._contents(table)
        selected = (
            metadata.pieces if partitions is None else sorted(set(map(str, partitions)))
        )
        paths = self.pieces_of(table, selected)
        if not metadata.imported:
            return self._scan(table, paths)

        df = read_files(self.spark, table, metadata.imported).to(table.schema)
        if overwritten := metadata.replaced_imports:
            df = df.filter(
                table.partition().isNull() | ~table.partition().isin(overwritten)
            )
        if partitions is not None:
            df = df.filter(table.partition().isin(selected))
        return df.unionByName(self._scan(table, paths)) if paths else df

    def read_days(self, table: Table, days: Collection) -> DataFrame:
        """Read the given days, excluding imports, without listing the files of other days."""
        selected = set(map(str, days))
        paths = self._contents(table).folders()
        return self._scan(
            table, [path for path in paths if _parse_partition_value(path) in selected]
        )

    def read_pieces(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given data paths, adding each row's source file as `FILE_PATH_COLUMN`."""
        path_col = regexp_extract(
            "_metadata.file_path", f"^.*/({table.name}/write=.*)", 1
        )
        return self._scan(table, paths).withColumn(
            FILE_PATH_COLUMN, path_col if paths else lit("")
        )

    def read_last_written(self, table: Table) -> DataFrame:
        """Read only the rows written to `table` by this instance's last `publish`."""
        return self._scan(table, self._last_written[table.name].folders())

    def publish(
        self,
        *changes: Change,
        batch: tuple[str, int] | None = None,
        last: Callable[[], Change] | None = None,
    ) -> None:
        """Write one change per table, then commit them all atomically.

        `batch` is the (source, batch ID) that produced the changes. It is recorded in the same
        commit, so a batch replayed after a restart can be detected. `last` builds one more change
        after the others are written, such as an audit log of their results.
        """
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("a publication takes one change per table")
        written = run_in_parallel(
            self.spark, [partial(self._write, change) for change in changes]
        )
        if last:
            changes = (*changes, last())
            written.append(self._write(changes[-1]))
        self._last_written = {
            change.table.name: new for change, new in zip(changes, written)
        }

        def apply_change(change: Change, contents: _TableMetadata) -> _TableMetadata:
            new = self._last_written[change.table.name]
            snapshot = self._contents(change.table)
            return contents.after(change, new, snapshot)

        self._commit(
            {change.table.name: partial(apply_change, change) for change in changes},
            batch,
        )

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted write directories, for use by a retention policy."""
        in_use = {
            "/".join([self.root, *path.split("/")[:2]])
            for metadata in self._tables.values()
            for path in metadata.folders()
        }
        return [
            p
            for p in files.glob_paths(self.spark, self.root, "*/write=*")
            if p not in in_use
        ]

    def _contents(self, table: Table) -> _TableMetadata:
        return self._tables.get(table.name, _TableMetadata())

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in table.schema
            ]
            return self.spark.range(1).selectExpr(*nulls).limit(0)
        reader = self.spark.read.schema(table.columns)
        reader = reader.option("basePath", f"{self.root}/{table.name}")
        locations = (files.escape_glob(f"{self.root}/{path}") for path in sorted(paths))
        if len(paths) <= (max_tasks := 2 * self.spark.sparkContext.defaultParallelism):
            return reader.parquet(*locations).to(table.schema)
        # Cap listing parallelism: Spark's default of one task per path costs more than the listing.
        with with_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(max_tasks)}):
            return reader.parquet(*locations).to(table.schema)

    def _write(self, change: Change) -> _TableMetadata:
        table = change.table
        carried_df = change.carried if isinstance(change, Append) else None
        write_dir = f"{table.name}/write={uuid.uuid4()}"
        write_files(table, change.rows, f"{self.root}/{write_dir}", carried_df)

        paths_by_partition = {}
        for path in files.glob_paths(
            self.spark, self.root, write_dir + "/*=*" * len(table.levels)
        ):
            value = path.rpartition("=")[2] if table.levels else _UNPARTITIONED
            paths_by_partition.setdefault(value, []).append(
                path[path.rindex(write_dir) :]
            )
        written = _TableMetadata(paths_by_partition)
        if (previous_max_id := self._contents(table).highest_id) is None:
            return written
        written_max_id = _get_max_id(self._scan(table, written.folders()))
        return replace(written, highest_id=max(previous_max_id, written_max_id))

    def _newest_version(self) -> tuple[int, dict[str, _TableMetadata], dict[str, int]]:
        version, document = self._log.newest()
        return (
            (version, _parse_table_metadata(document), document["batches"])
            if document
            else (0, {}, {})
        )

    def _commit(
        self, edits: dict[str, _Edit], batch: tuple[str, int] | None = None
    ) -> None:
        """Commit `edits` on top of the latest version, retrying if another writer commits first."""
        progress = dict([batch] if batch else [])
        while True:
            version, tables, batches = self._newest_version()
            if any(
                batches.get(source, -1) >= batch_id
                for source, batch_id in progress.items()
            ):
                raise ConcurrentModificationError(
                    "another run has published this batch"
                )
            updated = {
                name: edit(tables.get(name, _TableMetadata()))
                for name, edit in edits.items()
            }
            entries = {
                name: asdict(metadata) for name, metadata in (tables | updated).items()
            }
            if self._log.add(
                version + 1, {"tables": entries, "batches": batches | progress}
            ):
                break
        self._tables |= updated
        self._batches |= progress


def _parse_table_metadata(document: dict) -> dict[str, _TableMetadata]:
    return {name: _TableMetadata(**entry) for name, entry in document["tables"].items()}


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[2].partition("=")[2]


def _get_max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def _with_max_id(
    highest: int, seen: _TableMetadata, contents: _TableMetadata
) -> _TableMetadata:
    if replace(contents, highest_id=None) != seen:
        raise ConcurrentModificationError("another job has added ids meanwhile")
    return replace(contents, highest_id=highest)


def get_partition_values(df: DataFrame, partition_col: Column | str) -> list[str]:
    """Return the distinct date or slot partition values in `df` as sorted strings.

    These are safe to collect because the calendar or the table's bucket count bounds their number.
    """
    values = (
        df.select(partition_col)
        .distinct()
        .toDF("value")
        .select(col("value").cast("string"))
    )
    return sorted(row.value for row in values.collect())
