"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words that a mask selects from a span of text and ignores the rest
(Ma, Tromp and Li, "PatternHunter", 2002). The masks used here are lossless: wherever the allowed
substitutions fall in a window, at least one mask placement avoids them all. Joining both sides on
their seeds therefore finds every overlap. Each hit is then verified against its context words.
"""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketspark.llm.batches import select_id_and_text, split_text_batches
from marketspark.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    build_filter,
    filter_size_bytes,
)
from marketspark.llm.words import (
    to_list_array,
    lengths_to_offsets,
    tokenize_words,
    sequence_hashes,
)
from marketspark.operators.skew import lookup_join
from marketspark.session import checkpoint_to_shared_dir

# Five masks of six words each, jointly lossless for 13-word windows with up to 3 substitutions.
MASKS = ("1111011", "10101111", "110010111", "1110100011", "11000110011")

# Seeds that occur more often than this in the benchmark get a context word added to their join key.
MAX_PLAIN_SEED_USES = 8

_PREFILTER_ERROR_RATE = 1e-12
_SEEDS_PER_BATCH = 20_000
_SEEDS = "id bigint, seed bigint, position bigint, width bigint, around array<int>"


def _steps(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    An overlap is `window` consecutive words of a benchmark item that appear in a document with at
    most `substitutions` of them replaced. A shorter item must match in full, with at most the same
    fraction replaced. Items with fewer than `min_item_words` words are still reported, but such
    short phrases are too common to count as evidence of contamination.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = MASKS
    min_item_words: int = 6

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _steps(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return lossless masks for an item whose windows are `width` words long."""
        if width >= self.window:
            return self.masks
        if not (max_subs := width * self.substitutions // self.window):
            return ("1" * width,)
        # Split positions round-robin into max_subs + 2 groups, so at least two have no substitution.
        # All widths with the same max_subs share the masks of the shortest such width.
        positions = range(-(-max_subs * self.window // self.substitutions))
        n_groups = max_subs + 2
        pairs = combinations(range(n_groups), 2)
        masks = (
            "".join("01"[pos % n_groups in pair] for pos in positions) for pair in pairs
        )
        return tuple(sorted({mask.strip("0") for mask in masks}))

    def allowed(self, width: Column) -> Column:
        """Return the maximum number of substitutions in a window of `width` words."""
        return floor(width * self.substitutions / self.window)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return one row per alignment at which a `benchmark` item (item_id, text) overlaps a document.

    The columns are `doc_id`, `item_id`, the document span covered by the matching windows
    (`start_word` up to `end_word`), `item_start_word`, the minimum `substitutions` of any window,
    and whether the item is long enough to count as evidence (`is_evidence`).

    Matching ignores case and punctuation. Null and empty texts never match. Duplicate input rows
    yield each alignment once, and null ids are reported like any other id.

    A Bloom filter of the benchmark seeds drops nearly all non-matching seeds before the shuffle.
    """
    items = select_id_and_text(benchmark.select(col("item_id").alias("doc_id"), "text"))
    masks = {width: scheme.masks_for(width) for width in range(1, scheme.window + 1)}
    item_seeds = checkpoint_to_shared_dir(
        items.mapInArrow(partial(_generate_seeds, scheme, masks, None), _SEEDS)
    )
    n_seeds, widths = item_seeds.agg(count("*"), collect_set("width")).first()
    n_bytes = min(filter_size_bytes(n_seeds, _PREFILTER_ERROR_RATE), MAX_FILTER_BYTES)
    bloom_filter = build_filter(item_seeds.select("seed"), n_seeds, n_bytes)

    required_masks = {width: masks[width] for width in widths}
    doc_seeds = select_id_and_text(documents).mapInArrow(
        partial(_generate_seeds, scheme, required_masks, bloom_filter), _SEEDS
    )
    hits = seed_hits(doc_seeds, item_seeds, scheme)
    return (
        _verify_hits(hits, scheme)
        .groupBy("doc_id", "item_id", "shift")
        .agg(
            F.min("start").alias("start_word"),
            F.max("end").alias("end_word"),
            F.min(col("start") - col("shift")).alias("item_start_word"),
            F.min("swaps").alias("substitutions"),
            (F.max(col("end") - col("start")) >= scheme.min_item_words).alias(
                "is_evidence"
            ),
        )
        .drop("shift")
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop documents with evidence of contamination. Matching is by text, so ids may be null."""
    hashed_docs = documents.select(xxhash64("text").alias("doc_id"), "text")
    overlaps = find_overlaps(hashed_docs, benchmark, scheme).filter("is_evidence")
    contaminated_hashes = overlaps.select(col("doc_id").alias("content")).distinct()
    rows = documents.select(xxhash64("text").alias("content"), struct("*").alias("row"))
    return lookup_join(
        rows, contaminated_hashes, "content", "row.doc_id", "left_anti"
    ).select("row.*")


def seed_hits(trained: DataFrame, tested: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Join document seeds (`trained`) to benchmark seeds (`tested`) to find candidate overlaps.

    A common phrase would pair every item and document containing it, so the join key of a frequent
    seed also includes a context word. An overlap matches in all but a few words, so at least one
    match is outside the item's most frequent context words. Their keys can be pruned losslessly.
    """
    seed_counts = tested.groupBy("seed").count()
    frequent_seeds = seed_counts.filter(
        col("count") > MAX_PLAIN_SEED_USES
    ).withColumnRenamed("count", "uses")

    def add_join_keys(seeds: DataFrame) -> DataFrame:
        def hash_with_context(word: Column, offset: Column) -> Column:
            return when(word != 0, xxhash64("seed", offset, word))

        context_keys = array_compact(transform("around", hash_with_context))
        keys = when(isnull("uses"), array("seed")).otherwise(context_keys)
        return lookup_join(seeds, frequent_seeds, "seed", "id", "left").withColumn(
            "key", explode(keys)
        )

    items = checkpoint_to_shared_dir(add_join_keys(tested))
    seed_window = Window.partitionBy("id", "position", "seed", "around").orderBy(
        desc("count"), "key"
    )
    min_matches = col("width") - scheme.allowed(col("width"))
    items = (
        lookup_join(items, items.groupBy("key").count(), "key", "id")
        .withColumn("rank", dense_rank().over(seed_window))
        .filter(isnull("uses") | (col("rank") >= min_matches))
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("id", "position", "around")}
        )
        .select("key", "width", "item_id", "item_position", "item_around")
    )
    hits = lookup_join(add_join_keys(trained.drop("width")), items, "key", "id")
    return hits.withColumnRenamed("id", "doc_id")


def _generate_seeds(
    scheme: SeedScheme,
    masks: Mapping[int, tuple[str, ...]],
    known: BloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds that pass the Bloom filter `known`, with their context words.

    If `known` is None, the texts are benchmark items and each uses only the `masks` for its width.
    The `around` array is centred on the seed's first word, with zeros for positions outside the text.
    """
    context_offsets = np.arange(1 - scheme.window, scheme.window)
    for batch in split_text_batches(batches):
        words = tokenize_words(batch["text"])
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.lengths)
        nonzero_hashes = (hashes | 1).astype(np.int32)
        widths = np.minimum(words.lengths, scheme.window)
        for mask in sorted(set().union(*masks.values())):
            seeds = sequence_hashes(hashes, _steps(mask)) + np.uint64(
                zlib.crc32(mask.encode())
            )
            if known:
                candidates = known.passing(seeds)
            else:
                uses_mask = np.isin(
                    widths,
                    [
                        width
                        for width, width_masks in masks.items()
                        if mask in width_masks
                    ],
                )
                candidates = np.flatnonzero(uses_mask[words.rows()])
            for start in range(0, len(candidates), _SEEDS_PER_BATCH):
                indices = candidates[start : start + _SEEDS_PER_BATCH]
                rows = np.searchsorted(offsets, indices, side="right") - 1
                context_indices = indices[:, None] + context_offsets
                in_bounds = (context_indices >= offsets[rows, None]) & (
                    context_indices < offsets[rows + 1, None]
                )
                context = nonzero_hashes.take(context_indices, mode="clip") * in_bounds
                columns = {
                    "id": batch["doc_id"].take(rows),
                    "seed": seeds[indices].view(np.int64),
                    "position": indices - offsets[rows],
                    "width": widths[rows],
                    "around": to_list_array(
                        context.ravel(), np.full(len(indices), len(context_offsets))
                    ),
                }
                yield pa.record_batch(columns).filter(
                    indices + len(mask) <= offsets[rows + 1]
                )


def _verify_hits(hits: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return the windows around each hit that are overlaps, with their `start`, `end` and `swaps`.

    Uses column expressions because verification runs in the same task as seed generation, where
    a second Python step would need a second worker.
    """
    window = scheme.window
    window_offset = col("first")
    width = col("width")

    def mismatch_cost(doc_word: Column, item_word: Column) -> Column:
        # A window that extends beyond either text costs more than any scheme allows.
        return when((doc_word == 0) | (item_word == 0), window + 1).otherwise(
            (doc_word != item_word).cast("int")
        )

    offsets = range(window)
    substitutions = sum(
        when(width > i, col("costs")[window_offset + i]).otherwise(0) for i in offsets
    )
    start = col("position") - (window - 1) + window_offset
    return (
        hits.withColumn("costs", zip_with("around", "item_around", mismatch_cost))
        .withColumn("first", explode(lit(list(offsets))))
        .filter(substitutions <= scheme.allowed(width))
        .select(
            "doc_id",
            "item_id",
            (col("position") - col("item_position")).alias("shift"),
            start.alias("start"),
            (start + width).alias("end"),
            substitutions.cast("bigint").alias("swaps"),
        )
    )
