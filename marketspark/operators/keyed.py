"""Per-key deduplication and top-N selection. Map-side reduction keeps hot keys from causing skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def last_per_key(rows: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep the row with the highest `order` per key, nulls included. Ties must be identical."""
    return _pick_per_key(rows, key, order, max_by)


def first_per_key(rows: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep the row with the lowest `order` per key, nulls included. Ties must be identical."""
    return _pick_per_key(rows, key, order, min_by)


def _pick_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in key))
    deduplicated = rows.groupBy(*key).agg(agg_func(values, order).alias("picked"))
    return deduplicated.select(*key, "picked.*").select(*rows.columns)


def top_n_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key in `order`, with a 1-based `position`.

    Spark plans this as a window group limit, so each task shuffles at most `n` rows per key.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def best_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in a multi-column `order`."""
    return top_n_per_key(rows, key, order, 1).drop("position")


def top_n(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in `order`, with a 1-based `position`."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))
