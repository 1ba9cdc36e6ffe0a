"""Extract word and stem features, and select the terms that indicate the positive class."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketspark.llm.batches import split_text_batches
from marketspark.llm.words import Words, tokenize_words

# A term is either a whole word or a stem: a word prefix whose length is given by the kind.
WHOLE_WORD = 0
TERM_KINDS = (WHOLE_WORD, 4, 5, 6, 7)
# A term's usage (length-normalized term frequency) saturates at 1 + num_words / WORDS_PER_USE
# occurrences.
WORDS_PER_USE = 100

# Number of feature hashing buckets. Hashing bounds the model size without dropping any terms.
TERM_BUCKETS = 1 << 22

_USAGE_SCHEMA = "kind int, bucket bigint, texts double, marked double, used double"


def extract_terms(vocabulary: pa.Array, kind: int) -> pa.Array:
    """Return each word's term of the given kind, or null if the word is shorter than the stem."""
    if kind == WHOLE_WORD:
        return vocabulary
    is_long_enough = pc.greater_equal(pc.utf8_length(vocabulary), kind)
    return pc.if_else(
        is_long_enough, pc.utf8_slice_codeunits(vocabulary, 0, kind), None
    )


def hash_to_buckets(terms: pa.Array) -> pa.Array:
    """Return the hash bucket of each term, preserving nulls."""
    hashes = Words(
        terms.fill_null(""), np.arange(len(terms)), np.array([len(terms)])
    ).hashes()
    is_null = terms.is_null().to_numpy(zero_copy_only=False)
    return pa.array((hashes % TERM_BUCKETS).astype(np.int64), mask=is_null)


def compute_term_usage(
    words: Words, vocab_term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and usage in (0, 1] for each distinct term of each text.

    `vocab_term_ids` maps each vocabulary word to its term id, or to null to skip the word.
    """
    term_ids = vocab_term_ids.fill_null(-1).to_numpy()[words.codes]
    packed_pairs, counts = np.unique(
        (words.rows() << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    rows = packed_pairs >> 32
    usage = np.minimum(counts / (1 + words.lengths[rows] / WORDS_PER_USE), 1)
    return rows, packed_pairs & 0xFFFFFFFF, usage


def find_marker_terms(
    examples_df: DataFrame, min_precision: float, min_use: float
) -> pa.Table:
    """Return the `kind`, `bucket` and `precision` of terms that occur mainly in positive texts.

    `examples_df` has a `text` and a `target`, the probability of class 1 (positive). A marker term
    must occur in at least three positive texts, and its usage in them must total at least
    `min_use` and account for at least `min_precision` of its overall usage. Terms are evaluated
    independently, so no tie-breaking is needed.
    """
    # Round the sums so that task completion order cannot affect borderline comparisons.
    rounded_sums = (
        F.round(F.sum(name), 6).alias(name) for name in ("texts", "marked", "used")
    )
    positive_usage = col("marked")
    total_usage = col("used")
    return (
        examples_df.select("text", col("target").cast("double"))
        .mapInArrow(_aggregate_term_usage, _USAGE_SCHEMA)
        .groupBy("kind", "bucket")
        .agg(*rounded_sums)
        .filter(
            (F.round("texts") >= 3)
            & (positive_usage >= min_use)
            & (positive_usage >= min_precision * total_usage)
        )
        .select(
            "kind", "bucket", (positive_usage / (total_usage + 1)).alias("precision")
        )
        .toArrow()
    )


def _aggregate_term_usage(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = tokenize_words(batch["text"])
        targets = batch["target"].to_numpy()
        for kind in TERM_KINDS:
            buckets = hash_to_buckets(
                extract_terms(words.vocabulary, kind)
            ).dictionary_encode()
            rows, term_ids, usage = compute_term_usage(words, buckets.indices)
            metrics = {
                "texts": targets[rows],
                "marked": usage * targets[rows],
                "used": usage,
            }
            num_buckets = len(buckets.dictionary)
            yield pa.record_batch(
                {
                    "kind": np.full(num_buckets, kind, np.int32),
                    "bucket": buckets.dictionary,
                }
                | {
                    name: np.bincount(term_ids, values, num_buckets).astype(float)
                    for name, values in metrics.items()
                }
            )
