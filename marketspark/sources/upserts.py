"""Copy-on-write upserts whose cost is proportional to the data they change.

New keys are appended. An existing file is rewritten only if one of its rows changes, so the
current files always form the complete table and no merge-on-read is needed.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnull,
    struct,
    when,
    xxhash64,
)

from marketspark import session
from marketspark.sources import files
from marketspark.sources.store import (
    FILE_PATH_COLUMN,
    Append,
    Change,
    Replace,
    TableStore,
)
from marketspark.sources.table import Table

# A partition's smaller files are compacted once it holds data from more than this many writes.
MAX_WRITES_PER_PARTITION = 24

# Estimated size of a 64-bit key in a broadcast hash table.
_BYTES_PER_DIGEST = 32


def upserting(store: TableStore, table: Table, rows: DataFrame) -> Change:
    """Build the change that upserts `rows`, which must have unique keys, using `table.combine`.

    Tables without `combine` are assumed never to receive a key twice, so `rows` are just appended.
    """
    rows = rows.to(table.schema)
    if not (table.combine and store.holds(table)):
        return build_copy_on_write_append(store, table, rows)
    if not table.levels:
        return Replace(table, table.combine(store.read(table).unionByName(rows)))

    batch_metrics = session.ObservedMetrics()
    partition_values = collect_set(table.partition().cast("string"))
    rows = session.checkpoint_to_shared_dir(
        batch_metrics.taken_from(rows, partitions=partition_values, size=count("*"))
    )
    can_broadcast = (
        batch_metrics["size"] * _BYTES_PER_DIGEST <= session.MAX_BROADCAST_BYTES
    )
    key_hash = xxhash64(*table.key)

    def join_on_key_hash(
        df: DataFrame, source_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        # Hash collisions are harmless: the merge uses the real key and leaves such rows unchanged.
        hashes_df = source_df.select(key_hash.alias("digest"))
        hashes_df = broadcast(hashes_df) if can_broadcast else hashes_df
        return (
            df.withColumn("digest", key_hash)
            .join(hashes_df, "digest", how)
            .drop("digest")
        )

    existing_df = store.read_pieces(
        table, store.pieces_of(table, batch_metrics["partitions"])
    )
    if not (matched_files := files_of(join_on_key_hash(existing_df, rows))):
        return build_copy_on_write_append(store, table, rows)

    matched_df = join_on_key_hash(store.read_pieces(table, matched_files), rows)
    key_struct = struct(*table.key).alias("key")
    row_struct = struct(*table.schema.names)
    merged_df = table.combine(matched_df.drop(FILE_PATH_COLUMN).unionByName(rows)).to(
        table.schema
    )
    diff_df = merged_df.select(key_struct, row_struct.alias("new")).join(
        matched_df.select(key_struct, row_struct.alias("old"), FILE_PATH_COLUMN),
        "key",
        "left",
    )
    diff_metrics = session.ObservedMetrics()
    outdated_file = when(col("new") != col("old"), col(FILE_PATH_COLUMN))
    diff_df = diff_metrics.taken_from(diff_df, outdated=collect_set(outdated_file))
    merged_df = session.checkpoint_to_shared_dir(
        diff_df.select("new.*", FILE_PATH_COLUMN)
    )
    output_df = merged_df.filter(
        isnull(FILE_PATH_COLUMN) | col(FILE_PATH_COLUMN).isin(diff_metrics["outdated"])
    )
    return build_copy_on_write_append(
        store,
        table,
        output_df,
        diff_metrics["outdated"],
        lambda df: join_on_key_hash(df, rows, "left_anti"),
    )


def build_copy_on_write_append(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    outdated: Collection[str] = (),
    filter_retained: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Append:
    """Build the change that appends `rows`, rewrites `outdated` files and compacts small ones.

    `filter_retained` selects the rows to preserve from the `outdated` files.
    """
    small_files = _select_files_to_compact(store, table)
    removed_files = {*outdated, *small_files}
    affected_paths = removed_files | {file.rpartition("/")[0] for file in removed_files}

    def get_remaining_paths(path: str) -> list[str]:
        return (
            sorted(_get_data_file_sizes(store, path).keys() - removed_files)
            if path in affected_paths
            else [path]
        )

    def read_retained_rows(old_files: set[str]) -> DataFrame:
        unchanged_files = old_files.difference(outdated)
        changed_files = old_files.intersection(outdated)
        retained_df = filter_retained(store.read_pieces(table, changed_files))
        return retained_df.unionByName(store.read_pieces(table, unchanged_files)).to(
            table.schema
        )

    remaining_paths = {
        value: [remaining for path in paths for remaining in get_remaining_paths(path)]
        for value, paths in store.pieces(table).items()
        if not affected_paths.isdisjoint(paths)
    }
    if small_files:
        rows = rows.to(table.schema).union(read_retained_rows(small_files))
        rows = rows if table.slot else rows.hint("rebalance", *table.levels)
    return Append(
        table,
        rows,
        remaining_paths,
        (
            read_retained_rows(removed_files - small_files)
            if removed_files - small_files
            else None
        ),
    )


def files_of(df: DataFrame) -> list[str]:
    """Return the distinct source files of rows loaded with `read_pieces`."""
    return [
        row[FILE_PATH_COLUMN]
        for row in df.select(FILE_PATH_COLUMN).distinct().collect()
    ]


def _select_files_to_compact(store: TableStore, table: Table) -> set[str]:
    """Return the files from the smaller half of the writes in each partition over the limit."""
    files_to_compact = set()
    for paths in store.pieces(table).values():
        paths_by_write = {}
        for path in paths:
            paths_by_write.setdefault(path.split("/")[1], []).append(path)
        if len(paths_by_write) > MAX_WRITES_PER_PARTITION:
            writes = [
                _get_data_file_sizes(store, *group) for group in paths_by_write.values()
            ]
            writes.sort(key=lambda sizes: sum(sizes.values()))
            files_to_compact.update(*writes[: len(writes) // 2 + 1])
    return files_to_compact


def _get_data_file_sizes(store: TableStore, *paths: str) -> dict[str, int]:
    listings = (files.get_file_sizes(store.spark, store.root, path) for path in paths)
    return {file: size for listing in listings for file, size in listing.items()}
