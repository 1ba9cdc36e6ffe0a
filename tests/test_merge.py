import pytest
from pyspark.sql.functions import col, lit

from marketspark.operators.merge import find_new_rows, upsert, assign_surrogate_keys
from marketspark.operators.numbering import add_running_counts
from marketspark.operators.skew import salted_join, split_keys_by_weight
from marketspark.session import create_small_df
from tests.support import values


def test_upsert_writes_nulls_and_preserves_keep_columns(spark):
    schema = "key int, value string, created string"
    existing_df = create_small_df(spark, [(1, "old", "then"), (2, "old", None)], schema)
    updates_df = create_small_df(spark, [(2, None, "now"), (3, None, None)], schema)
    assert values(upsert(existing_df, updates_df, ["key"], keep=["created"])) == [
        (1, "old", "then", "kept"),
        (2, None, None, "updated"),
        (3, None, None, "inserted"),
    ]


def test_null_key_is_always_treated_as_new(spark):
    df = create_small_df(spark, [(1,), (None,)], "key int")
    assert values(find_new_rows(df, df, ["key"])) == [(None,)]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(30_000).toDF("key")
    ids = dict(values(assign_surrogate_keys(df, ["key"], 5_000_000_000)))
    assert len(set(ids.values())) == 30_000 and min(ids.values()) > 5_000_000_000
    assert (
        dict(values(assign_surrogate_keys(df.repartition(3), ["key"], 5_000_000_000)))
        == ids
    )


@pytest.mark.usefixtures("many_tasks")
def test_running_counts_continue_across_range_partitions(spark):
    df = spark.range(1, 1001).repartition(5)
    conditions = {"all": lit(True), "thirds": col("id") % 3 == 0}
    counts_df, totals = add_running_counts(df, ["id"], conditions)
    assert totals == {"all": 1000, "thirds": 333}
    assert values(counts_df) == [(i, i, i // 3) for i in range(1, 1001)]


def test_running_counts_on_empty_input(spark):
    counts_df, totals = add_running_counts(spark.range(0), ["id"], {"all": lit(True)})
    assert (values(counts_df), totals) == ([], {"all": 0})


@pytest.mark.usefixtures("many_tasks")
def test_salted_join_splits_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS key"
    )
    lookup_df = create_small_df(
        spark, [(0, "hot"), (1, "a"), (1, "b")], "key bigint, name string"
    )
    joined_df = salted_join(skewed_df, lookup_df.hint("merge"), "key", "id", "left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))

    bucket_sizes_df = (
        split_keys_by_weight(skewed_df, "key", "id", lit(1), capacity=200)
        .groupBy("key", "part")
        .count()
    )
    assert max(values(bucket_sizes_df, "count")) < (260,)
