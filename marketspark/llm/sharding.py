"""Partition a corpus into equal-sized shards with similar metadata, using only DataFrame functions.

Shards are the leaves of a k-d tree (Bentley, 1975). Each node is split along its widest dimension
at the median of its documents, weighted by size in bytes. The exact medians for a whole level are
computed together by iterative histogram refinement, so a node's rows are never sorted or
collected. Only one row per node reaches the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from marketspark.session import checkpoint_to_shared_dir, create_small_df

# A document's coordinate along a dimension packs three fields of this many bits into one integer:
# its grid cell, a hash of its text and a hash of its id. The hashes break ties, so a median can
# split documents that share a value, and even exact duplicates of a text.
FIELD_BITS = 21
HISTOGRAM_BUCKETS = 4096

# Slots (row indices within a shard) are assigned per lane, a hash sub-partition of the shard.
# These set the approximate maximum lane size and the minimum lane count across all shards.
LANE_BYTES = 64 * 1024**2
MIN_LANES = 1024

# Limits the size of the node tables that are collected and broadcast.
MAX_SHARDS = 1 << 20

_FIELD_SIZE = 1 << FIELD_BITS


class Split(NamedTuple):
    """A split of the node starting at `shard`: coordinates above `bound` move to `upper_shard`."""

    shard: int
    dimension: int
    bound: int
    upper_shard: int


class _MedianSearch(NamedTuple):
    """Search state: the median is `wanted` bytes into the node's coordinate range [low, high]."""

    shard: int
    dimension: int
    low: int
    high: int
    wanted: int


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree: its dimensions, their value ranges and the splits at each level."""

    dimensions: Mapping[str, Column]
    ranges: tuple[tuple[float, float], ...]
    lanes: int
    levels: tuple[tuple[Split, ...], ...] = ()

    def place(self, documents_df: DataFrame) -> DataFrame:
        """Return each row as a `document` struct, with its `shard` and `slot` within this input."""
        points_df = _quantize_to_grid(
            _measure_documents(documents_df, self.dimensions), self.ranges
        )
        for splits in self.levels:
            points_df = _apply_splits(points_df, splits)
        return _assign_slots(points_df, self.lanes).select("document", "shard", "slot")


@dataclass(frozen=True)
class Sharding:
    """A fitted tree and the corpus's `placements` (doc_id, size, text_crc32, shard, slot)."""

    tree: KdTree
    placements: DataFrame


def shard_documents(
    documents_df: DataFrame,
    dimensions: Mapping[str, Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> Sharding:
    """Partition documents into a fixed number of `shards`, or shards of about `target_bytes`.

    A document's size is the UTF-8 length of its text plus 1. Shards are numbered from 0, and each
    shard's size differs from the mean by less than the largest document. A node covering an odd
    number of shards is split proportionally. Slots are contiguous from 0 and order each shard
    pseudorandomly. The result does not depend on input partitioning or row order.

    Numeric dimensions are ordered by value; others are ordered by hash, which keeps equal values
    together. A node's width is its range as a fraction of the corpus-wide range, and ties go to
    the first dimension. Duplicate texts with equal metadata stay together unless a median falls
    among them.

    Null text is treated as empty, and null or non-finite metadata sorts first. Rows with the same
    id (including null), text and metadata are assigned together as one larger document, but each
    gets its own slot. Some shards are empty if there are too few documents, and all are if the
    input is empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, from 1")
    if not dimensions:
        raise ValueError("give at least one dimension")
    measured_df = checkpoint_to_shared_dir(
        _measure_documents(documents_df, dimensions).drop("document").hint("rebalance")
    )
    total_bytes, *ranges = measured_df.agg(
        F.sum("size"), *_min_max_aggregates("values", len(dimensions))
    ).first()
    total_bytes = total_bytes or 1
    shards = shards or math.ceil(total_bytes / target_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(f"{shards} shards are more than {MAX_SHARDS}")

    num_lanes = math.ceil(max(MIN_LANES, total_bytes / LANE_BYTES) / shards)
    tree = KdTree(
        dimensions, tuple((low or 0.0, high or 0.0) for low, high in ranges), num_lanes
    )
    points_df = _quantize_to_grid(measured_df, tree.ranges)
    node_ends = {0: shards}
    for _ in range((shards - 1).bit_length()):
        splits = _find_median_splits(points_df, node_ends, len(dimensions))
        for split in splits:
            node_ends |= {
                split.shard: split.upper_shard,
                split.upper_shard: node_ends[split.shard],
            }
        tree = replace(tree, levels=(*tree.levels, splits))
        points_df = checkpoint_to_shared_dir(_apply_splits(points_df, splits))
    placements_df = _assign_slots(points_df, num_lanes).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
    return Sharding(tree, placements_df)


def write_shards(documents_df: DataFrame, tree: KdTree, output_path: str) -> None:
    """Write `document` and `slot` to a new Parquet partition `shard=<n>` per non-empty shard."""
    sharded_df = tree.place(documents_df).sortWithinPartitions("shard", "slot")
    sharded_df.write.parquet(output_path, partitionBy="shard")


def _measure_documents(
    documents_df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    def to_numeric(dimension: Column) -> Column:
        if not isinstance(
            documents_df.select(dimension).schema[0].dataType, NumericType
        ):
            dimension = when(dimension.isNotNull(), F.hash(dimension))
        # Halve the values so that the difference between any two cannot overflow.
        value = dimension.cast("double") / 2
        return when(F.abs(value) < math.inf, value)

    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return documents_df.select(
        struct("*").alias("document"),
        col("doc_id").cast("bigint").alias("doc_id"),
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        array(*map(to_numeric, dimensions.values())).alias("values"),
    )


def _min_max_aggregates(name: str, length: int) -> list[Column]:
    """Return a [min, max] aggregate for each element of an array column."""
    return [array(F.min(col(name)[i]), F.max(col(name)[i])) for i in range(length)]


def _quantize_to_grid(
    measured_df: DataFrame, ranges: tuple[tuple[float, float], ...]
) -> DataFrame:
    """Assign rows to the root node, adding their grid `cells` and the tie-breaking hash `tie`."""

    def to_cell(value: Column, low: float, high: float) -> Column:
        normalized = least(
            greatest((value - low) / (high - low or 1.0), lit(0.0)), lit(1.0)
        )
        return when(value.isNull(), 0).otherwise(
            1 + floor(normalized * (_FIELD_SIZE - 2))
        )

    cells = [to_cell(col("values")[i], *bounds) for i, bounds in enumerate(ranges)]
    id_hash = pmod(xxhash64("doc_id"), lit(_FIELD_SIZE))
    tie_breaker = col("text_crc32") % _FIELD_SIZE * _FIELD_SIZE + id_hash
    # Always 0, as sizes are positive. A literal 0 would turn the root join into a nested loop join.
    root_shard = least("size", lit(0)).cast("int")
    new_columns = {"cells": array(*cells), "tie": tie_breaker, "shard": root_shard}
    return measured_df.withColumns(new_columns).drop("values")


def _split_coordinate() -> Column:
    """Return a row's coordinate along its node's split `dimension`."""
    return get("cells", "dimension") * _FIELD_SIZE**2 + col("tie")


def _find_median_splits(
    points_df: DataFrame, node_ends: dict[int, int], num_dimensions: int
) -> tuple[Split, ...]:
    """Split each non-empty multi-shard node. A node covers the range [shard, node_ends[shard])."""
    node_stats_df = points_df.groupBy("shard").agg(
        F.sum("size"), *_min_max_aggregates("cells", num_dimensions)
    )
    searches = []
    midpoints = {shard: (shard + end) // 2 for shard, end in node_ends.items()}
    for shard, size, *ranges in node_stats_df.collect():
        if midpoints[shard] > shard:
            widths = [high - low for low, high in ranges]
            widest_dim = widths.index(max(widths))
            low, high = (cell * _FIELD_SIZE**2 for cell in ranges[widest_dim])
            target_offset = max(
                1, size * (midpoints[shard] - shard) // (node_ends[shard] - shard)
            )
            searches.append(
                _MedianSearch(
                    shard, widest_dim, low, high + _FIELD_SIZE**2 - 1, target_offset
                )
            )

    splits = []
    while searches:
        narrowed = _narrow_searches(points_df, searches)
        searches = []
        for search, size in narrowed:
            if search.low < search.high:
                searches.append(search)
                continue
            # Assign the document that straddles the median to the side holding most of its bytes.
            bound = search.low if 2 * search.wanted >= size else search.low - 1
            splits.append(
                Split(search.shard, search.dimension, bound, midpoints[search.shard])
            )
    return tuple(sorted(splits))


def _narrow_searches(
    points_df: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[_MedianSearch, int]]:
    """Return each search narrowed to its median's histogram bucket, with the bucket's byte size."""
    schema = "shard int, dimension int, low bigint, high bigint, wanted bigint"
    searches_df = broadcast(create_small_df(points_df.sparkSession, searches, schema))
    bucket = expr(f"(place - low) div ((high - low) div {HISTOGRAM_BUCKETS} + 1)")
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("size")
    median_buckets_df = (
        points_df.join(searches_df, "shard")
        .withColumn("place", _split_coordinate())
        .filter(col("place").between(col("low"), col("high")))
        .groupBy("shard", "dimension", "wanted", bucket.alias("bucket"))
        .agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            F.sum("size").alias("size"),
        )
        .withColumn("wanted", col("wanted") - preceding_bytes)
        .filter(col("wanted").between(1, col("size")))
        .select("size", *_MedianSearch._fields)
    )
    return [
        (_MedianSearch(*search), size) for size, *search in median_buckets_df.collect()
    ]


def _apply_splits(points_df: DataFrame, splits: tuple[Split, ...]) -> DataFrame:
    """Apply one level of splits, routing each row to its child node."""
    schema = "shard int, dimension int, bound bigint, upper_shard int"
    splits_df = broadcast(create_small_df(points_df.sparkSession, splits, schema))
    shard = when(_split_coordinate() > col("bound"), col("upper_shard")).otherwise(
        col("shard")
    )
    return (
        points_df.join(splits_df, "shard", "left")
        .withColumn("shard", shard)
        .select(*points_df.columns)
    )


def _assign_slots(points_df: DataFrame, num_lanes: int) -> DataFrame:
    """Add `slot`: the row's index within its lane plus the lane's offset within its shard."""
    points_df = points_df.withColumn("mix", xxhash64("text_crc32", "doc_id"))
    points_df = points_df.withColumn("lane", pmod("mix", lit(num_lanes)))
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        points_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", lane_offset.alias("start"))
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy("mix", "doc_id", "cells")
    numbered_df = points_df.withColumn("turn", row_number().over(lane_window)).join(
        offsets_df, ["shard", "lane"]
    )
    return numbered_df.withColumn("slot", col("start") + col("turn") - 1)
