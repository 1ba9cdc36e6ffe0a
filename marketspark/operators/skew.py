"""Skew-resistant joins and grouping for data where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, xxhash64

from marketspark.session import checkpoint_to_shared_dir, fits_broadcast

NUM_SALTS = 1024


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting each key to spread its rows over up to `NUM_SALTS` tasks.

    The salt is a hash of `salt_by`. Lookup rows are replicated only for the salts that occur with
    their key, so rare keys need little replication and hot keys need not be known in advance.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join `lookup` if its measured size allows, falling back to `salted_join`."""
    lookup = checkpoint_to_shared_dir(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, salt_by, how)


def split_keys_by_weight(
    df: DataFrame, key: str, salt_by: str, weight: Column, capacity: int
) -> DataFrame:
    """Add `part`, which hashes each key's rows into buckets of about `capacity` total weight."""
    bucket_counts = df.groupBy(key).agg(ceil(F.sum(weight) / capacity).alias("_parts"))
    bucket_id = pmod(xxhash64(key, salt_by), col("_parts"))
    return (
        salted_join(df, bucket_counts, key, salt_by)
        .withColumn("part", bucket_id)
        .drop("_parts")
    )
