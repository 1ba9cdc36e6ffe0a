"""Parquet file layout, tuned for data skipping on lookups.

Clustered tables are sorted within each file, so a symbol spans only a few row groups and pages,
which Parquet locates using statistics and the page index. Row groups whose min/max range covers
the symbol are further pruned by their dictionary or, if they have none, their Bloom filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from marketspark.sources.table import SLOT_COLUMN, Table

PAGE_ROWS = 512


def write_files(
    table: Table, df: DataFrame, location: str, carried_df: DataFrame | None = None
) -> None:
    """Write `df` to a new directory, along with any rows carried over from existing files.

    New rows in each slot are rebalanced into evenly sized files. `carried_df` is not shuffled, so
    rewriting a file does not make it grow.
    """

    def conform_to_table(input_df: DataFrame) -> DataFrame:
        input_df = input_df.to(table.schema)
        return (
            input_df.withColumn(SLOT_COLUMN, table.slot()) if table.slot else input_df
        )

    df, options = conform_to_table(df), {}
    if table.slot:
        df = df.hint("rebalance", *table.levels)
    if carried_df is not None:
        df = df.union(conform_to_table(carried_df))
    if table.cluster:
        # Make the partition columns non-foldable. Otherwise Spark drops a constant date from the
        # sort order and then replaces this sort with its own.
        wrapped = {
            name: when(spark_partition_id() >= 0, col(name)) for name in table.levels
        }
        df = df.withColumns(wrapped).sortWithinPartitions(*table.levels, *table.cluster)
        options = {
            "parquet.block.row.count.limit": table.group_rows,
            "parquet.page.row.count.limit": PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{table.cluster[0]}": True,
            f"parquet.bloom.filter.expected.ndv#{table.cluster[0]}": table.group_rows,
        }
    df.write.options(**options).parquet(location, partitionBy=table.levels)
