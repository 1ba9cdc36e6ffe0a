"""Join-based upserts and insert-if-absent operations, and surrogate key assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

# Number of independent hash buckets for numbering new rows, which caps that step's parallelism.
ID_BUCKETS = 8192


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    unchanged_action: str = "updated",
) -> DataFrame:
    """Upsert `updates` into `target`. `updates` must have the target's columns and unique keys.

    Matched rows take the update's values, nulls included, except in the `keep` columns. The added
    `action` column marks each row as 'inserted', 'updated' or 'kept'. Matched rows whose values do
    not change are marked with `unchanged_action`.
    """
    value_columns = [name for name in target.columns if name not in key]
    old = target.select(*key, struct(*value_columns).alias("old"))
    new = updates.select(*key, struct(*value_columns).alias("new"))
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in value_columns if name not in keep))
        for side in ("old", "new")
    )
    matched_action = when(old_values == new_values, unchanged_action).otherwise(
        "updated"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .otherwise(matched_action)
    )
    joined = old.join(new, list(key), "full").withColumns(
        {
            "first": coalesce("old", "new"),
            "last": coalesce("new", "old"),
            "action": action,
        }
    )
    column_sources = {
        name: f"first.{name}" if name in keep else f"last.{name}"
        for name in value_columns
    }
    return joined.select(
        *(column_sources.get(name, name) for name in target.columns), "action"
    )


def find_new_rows(
    candidates: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `candidates` whose key is not in `target`. Keys containing a null never match."""
    return candidates.join(target, list(key), "left_anti")


def assign_surrogate_keys(
    rows: DataFrame, key: Sequence[str], max_id: Column | int, id_column: str = "id"
) -> DataFrame:
    """Assign unique ids greater than `max_id` to `rows`, which must be unique by `key`.

    Keys are hashed into buckets, and bucket k uses the offsets k, k + ID_BUCKETS,
    k + 2 * ID_BUCKETS and so on. This avoids a global sort and is deterministic for a given set of
    keys, so a retried task, or a second table that references these rows, gets the same ids.
    """
    bucket = pmod(xxhash64(*key), lit(ID_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    numbered = rows.withColumn(id_column, index_in_bucket * ID_BUCKETS + bucket + 1)
    return numbered.withColumn(id_column, col(id_column) + max_id)


def build_new_dimension_rows(
    candidates: DataFrame, dimension: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Return the `candidates` missing from `dimension`, each with a new surrogate key."""
    max_id = dimension.agg(coalesce(F.max(id_column), lit(0))).scalar()
    return assign_surrogate_keys(
        find_new_rows(candidates, dimension, key), key, max_id, id_column
    )
