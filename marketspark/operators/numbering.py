"""Gapless numbering over a global sort order, without shuffling to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count_if, get, lit, spark_partition_id

from marketspark.session import checkpoint_to_shared_dir


def add_running_counts(
    df: DataFrame, order: Sequence[str], conditions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running count of matching rows, including the current row, for each named condition.

    `order` must be unique. Also returns each condition's total count.

    Rows are range-partitioned and counted per partition; only the per-partition counts are
    collected. Range boundaries are sampled, so a checkpoint fixes them before they are used.
    """
    partitioned = checkpoint_to_shared_dir(
        df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())
    )
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    partition_counts = {
        row.range_no: row
        for row in partitioned.groupBy("range_no").agg(*count_exprs).collect()
    }
    partition_ids = range(max(partition_counts, default=0) + 1)

    running_window = Window.partitionBy("range_no").orderBy(*order)
    running_counts, totals = {}, {}
    for name, condition in conditions.items():
        counts = (
            partition_counts[pid][name] if pid in partition_counts else 0
            for pid in partition_ids
        )
        *offsets, totals[name] = accumulate(counts, initial=0)
        running_counts[name] = get(lit(offsets), "range_no") + count_if(condition).over(
            running_window
        )
    return partitioned.withColumns(running_counts).drop("range_no"), totals
