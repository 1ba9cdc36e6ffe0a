"""Build the word shingle set of each distinct text, sorted by document frequency.

Texts are deduplicated and hash-partitioned into blocks. Each block counts its shingles locally and
receives corpus-wide counts for those that occur in more than one text. A shingle is therefore
shuffled once per block, however common it is, and texts are shuffled only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64

from marketspark.llm.batches import release_memory, split_text_batches
from marketspark.llm.key_counts import MAX_FAN_OUT, ShuffleStage
from marketspark.llm.prefix_filter import choose_min_matches, ceil_fraction
from marketspark.llm.words import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    sequence_hashes,
    spaced_words,
)

_MAX_BUFFERED_TEXTS = 16
_SETS_SCHEMA = """digest binary, first_id bigint, copies bigint, node bigint, size bigint,
    shingles array<bigint>, probe_slack bigint, index_slack bigint, matches bigint"""


def text_digest() -> Column:
    """Return the SHA-256 of the `text` column, aliased as `digest`."""
    return unhex(sha2("text", 256)).alias("digest")


def build_shingle_sets(
    documents_df: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    n_blocks: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return one row per distinct `text` in `documents_df` (doc_id, text), with these columns.

    digest, first_id, copies: the text's digest, minimum doc_id and row count.
    node, size: a unique id for the text and its number of distinct shingles.
    shingles: the shingles that also occur in other texts, rarest first.
    probe_slack, index_slack: how many of these may be missing from a smaller and a larger matching
        text, respectively.
    matches: the prefix overlap required of a candidate match. If the text has too few shared
        shingles to reach `threshold`, this is 0 and `shingles` is empty.
    """
    stage = ShuffleStage.first(n_blocks, max_fan_out)
    shingler = _Shingler(threshold, shingle_words, stage)
    blocks = (
        documents_df.mapInArrow(
            _combine_duplicates, "text string, first_id bigint, copies bigint"
        )
        .select(
            "*", text_digest(), pmod(xxhash64("text"), lit(n_blocks)).alias("block")
        )
        .repartition("block")
        .groupBy("block", "digest", "text")
        .agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
        .groupBy("block")
    )
    block_counts_df = blocks.applyInArrow(
        lambda block: shingler.count(block), stage.columns
    )
    cogrouped = blocks.cogroup(stage.answers(block_counts_df).groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, shared_counts: shingler.order(block, shared_counts), _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _Shingler:
    """Executor-side logic for counting and sorting the shingles in a block of texts."""

    threshold: Fraction
    shingle_words: int
    hop: ShuffleStage

    def count(self, block: pa.Table) -> pa.Table:
        """Return count requests with the block's shingle keys and local document frequencies."""
        keys, counts = np.unique(
            self.hop.keys_of(self._shingles(block)[0]), return_counts=True
        )
        return self.hop.questions(block["block"][0].as_py(), keys, counts)

    def order(self, block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        """Return the block's `build_shingle_sets` rows, given its shared keys' corpus counts."""
        shingles, sizes = self._shingles(block)
        frequencies = self.hop.totals(self.hop.keys_of(shingles), shared_counts)

        # Minimum overlap: t * size if the other set is no larger, 2t / (1 + t) * size if no smaller.
        num_shared = segment_sums(frequencies > 1, sizes)
        probe_slack = num_shared - ceil_fraction(sizes, self.threshold)
        index_slack = num_shared - ceil_fraction(
            sizes, 2 * self.threshold / (1 + self.threshold)
        )
        can_match = (probe_slack >= 0) & (sizes > 0)

        offsets = lengths_to_offsets(sizes)
        min_matches = np.zeros_like(sizes)
        sorted_shingles = [shingles[:0]]
        for row in np.flatnonzero(can_match):
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.lexsort((shingles[row_slice], frequencies[row_slice]))[
                -num_shared[row] :
            ]
            sorted_shingles.append(shingles[row_slice][order])
            min_matches[row] = choose_min_matches(
                frequencies[row_slice][order], probe_slack[row]
            )
        return pa.table(
            {name: block[name] for name in ("digest", "first_id", "copies")}
            | {
                "node": block["block"].to_numpy() << 32
                | pc.rank(block["digest"]).cast("int64"),
                "size": sizes,
                "shingles": to_list_array(
                    np.concatenate(sorted_shingles), num_shared * can_match
                ),
                "probe_slack": probe_slack,
                "index_slack": index_slack,
                "matches": min_matches,
            }
        )

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = spaced_words(pc.ascii_lower(block["text"].combine_chunks()))
        release_memory()
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.lengths + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.rows()] = words.hashes()
        hashes = sequence_hashes(padded, range(self.shingle_words)).view(np.int64)
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        shingle_sets = [
            np.unique_counts(hashes[start : start + n]).values
            for start, n in zip(offsets, counts)
        ]
        return np.concatenate(shingle_sets), np.array(
            [len(shingle_set) for shingle_set in shingle_sets]
        )


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicate texts map-side, buffering the most frequent to emit them once per task."""
    buffered = []
    for batch in split_text_batches(batches):
        ones = np.ones(len(batch), np.int64)
        batch_table = pa.table(
            {"text": batch["text"], "first_id": batch["doc_id"], "copies": ones}
        )
        merged = (
            pa.concat_tables([*buffered, batch_table])
            .group_by("text", use_threads=False)
            .aggregate([("first_id", "min"), ("copies", "sum")])
            .rename_columns(batch_table.column_names)
            .sort_by([("copies", "descending")])
        )
        buffered = [merged[:_MAX_BUFFERED_TEXTS]]
        yield from filter(len, merged[_MAX_BUFFERED_TEXTS:].to_batches())
    for table in buffered:
        yield from table.to_batches()
