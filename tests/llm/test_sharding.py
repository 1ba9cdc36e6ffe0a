import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from marketspark.llm import queries, sharding
from marketspark.llm.sharding import shard_documents, write_shards
from marketspark.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import values


def create_corpus_df(spark, rows):
    df = create_small_df(
        spark, rows, "doc_id long, text string, source string, x double, y double"
    )
    conflicting_columns = dict.fromkeys(
        ["shard", "slot", "size", "values", "document"], lit("extra")
    )
    return with_conflicting_columns(df).withColumns(conflicting_columns)


def dimensions(*names):
    return {name: col(name) for name in names}


def assert_balanced_and_contiguous(placements, num_shards):
    sizes, slots = Counter(), defaultdict(list)
    for row in placements:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert sorted(sizes) == list(range(num_shards))
    max_doc_size = max(row.size for row in placements)
    mean_shard_size = sizes.total() / num_shards
    assert all(abs(size - mean_shard_size) < max_doc_size for size in sizes.values())


def reference_shard_assignments(
    points, num_shards, spans, first_shard=0
) -> dict[int, int]:
    """Assign each point (id, size, x, y) to a shard by fully sorting at every tree node."""
    if num_shards == 1:
        return {point[0]: first_shard for point in points}
    widths = [
        (max(coords) - min(coords)) / span
        for coords, span in zip(list(zip(*points))[2:], spans)
    ]
    points = sorted(points, key=lambda point: point[2 + widths.index(max(widths))])
    left_shards = num_shards // 2
    target_size = sum(point[1] for point in points) * left_shards // num_shards
    candidates = range(len(points), -1, -1)
    split = min(
        candidates,
        key=lambda end: abs(sum(point[1] for point in points[:end]) - target_size),
    )
    left = reference_shard_assignments(points[:split], left_shards, spans, first_shard)
    return left | reference_shard_assignments(
        points[split:], num_shards - left_shards, spans, first_shard + left_shards
    )


@pytest.mark.parametrize("shards", [8, 5])
def test_shard_tree_matches_sort_based_reference(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "HISTOGRAM_BUCKETS", 16)
    rng = Random(shards)
    xs, ys = (
        [float(n**power) for n in rng.sample(range(40, 900), 200)] for power in (1, 2)
    )
    points = [(n, rng.randrange(1, 300), xs[n], ys[n]) for n in range(200)]
    rows = [(n, "a" * (size - 1), None, x, y) for n, size, x, y in points]

    placements_df = shard_documents(
        create_corpus_df(spark, rows), dimensions("x", "y"), shards
    ).placements
    expected = reference_shard_assignments(
        points, shards, [max(xs) - min(xs), max(ys) - min(ys)]
    )
    assert dict(values(placements_df, "doc_id shard")) == expected


@pytest.fixture(scope="module")
def skewed_rows():
    rng = Random(1)
    x_values = [None, math.nan, math.inf, -1.7e308, 1.7e308, 0.0, 1.0]
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randrange(20)) for _ in range(400))]
    rows = [
        (
            n,
            text,
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            rng.choice(x_values),
            None,
        )
        for n, text in enumerate(texts)
    ]
    duplicates = [
        (n, "a third of all rows " * 3, "hot", 1.0, None) for n in range(500, 700)
    ]
    return [*rows, *duplicates, *rows[:3], (None, "no id", "a", 0.0, None)]


def test_sharding_of_hot_keys_and_duplicates_is_independent_of_partitioning(
    spark, skewed_rows
):
    corpus_df = create_corpus_df(spark, skewed_rows)
    dims = dimensions("source", "x", "y")
    single_partition_df, multi_partition_df = (
        shard_documents(corpus_df.repartition(n), dims, 4).placements for n in (1, 9)
    )
    assert_balanced_and_contiguous(single_partition_df.collect(), 4)
    assert values(single_partition_df) == values(multi_partition_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in skewed_rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert Counter(values(single_partition_df, "doc_id size text_crc32")) == Counter(
        expected
    )


def test_written_shards_meet_target_size_and_preserve_all_rows(
    spark, skewed_rows, tmp_path
):
    corpus_df = create_corpus_df(spark, skewed_rows).drop("x")
    total_bytes = sum(len((text or "").encode()) + 1 for _, text, *_ in skewed_rows)
    plan = shard_documents(
        corpus_df, dimensions("source"), target_bytes=total_bytes // 3 + 1
    )
    assert_balanced_and_contiguous(plan.placements.collect(), 3)

    write_shards(corpus_df, plan.tree, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "document.*") == values(corpus_df)
    written_placements = values(written_df, "document.doc_id shard slot")
    assert written_placements == values(plan.placements, "doc_id shard slot")


@pytest.mark.parametrize("texts", [[], [None], ["long " * 400_000, "short"]], ids=len)
def test_handles_fewer_documents_than_shards(spark, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    placements = shard_documents(
        create_corpus_df(spark, rows), dimensions("source"), 4
    ).placements.collect()
    assert sorted(row.doc_id for row in placements) == list(range(len(texts)))
    assert all(0 <= row.shard < 4 for row in placements)


def test_sample_corpus_is_sharded_evenly_without_python_udfs(
    spark, sample_market, capsys
):
    placements_df = queries.document_shards(spark, sample_market)
    assert_balanced_and_contiguous(placements_df.collect(), queries.NUM_SHARDS)
    placements_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
    )


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_of_shards_or_target_bytes(spark, sizes):
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        shard_documents(create_corpus_df(spark, []), dimensions("x"), **sizes)
