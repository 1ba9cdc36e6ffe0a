"""Select the documents most similar to a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed word unigrams and bigrams. A
document's importance weight is its likelihood under the target model divided by its likelihood
under the raw model. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights (Xie et al., "Data selection for language models
via importance resampling", 2023).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from marketspark.llm.batches import (
    select_id_and_text,
    map_texts,
    aggregate_bucket_counts,
)
from marketspark.llm.words import (
    lengths_to_offsets,
    tokenize_words,
    segment_sums,
    sequence_hashes,
)
from marketspark.operators.numbering import add_running_counts
from marketspark.session import checkpoint_to_shared_dir

BUCKETS = 10_000
# All bigrams of a repeated word share this bucket, so word repetition is learned as one feature.
_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray


def fit_importance_model(
    raw_df: DataFrame, target_df: DataFrame, n_buckets: int = BUCKETS
) -> ImportanceModel:
    """Fit the model from the n-gram counts of the `text` column in both corpora.

    The target model is smoothed towards the raw model, so an empty target gives uniform weights.
    Null texts are treated as empty, and duplicate rows are counted each time.
    """

    def count_corpus_ngrams(corpus_df: DataFrame) -> np.ndarray:
        def count_batch_ngrams(batch: pa.RecordBatch) -> list[tuple[str, np.ndarray]]:
            ngrams, _ = _ngram_buckets(batch["text"], n_buckets)
            return [("ngrams", np.bincount(ngrams.ravel(), minlength=n_buckets))]

        texts_df = corpus_df.select(col("text").cast("string")).dropna()
        return aggregate_bucket_counts(texts_df, count_batch_ngrams, n_buckets).get(
            "ngrams", np.zeros(n_buckets)
        )

    raw_counts = count_corpus_ngrams(raw_df) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = count_corpus_ngrams(target_df) + n_buckets * raw_probs
    return ImportanceModel(np.log(target_counts / target_counts.sum() / raw_probs))


def log_importance_weight(text: Column | str, model: ImportanceModel) -> Column:
    """Return the log importance weight of the full text, or 0 if it is null or blank."""

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams, lengths = _ngram_buckets(texts, len(model.log_ratios))
        return pa.array(segment_sums(model.log_ratios[ngrams].sum(axis=0), lengths))

    return map_texts(text, compute_log_weights, "double")


def importance_resample(
    documents: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction `share` of the rows (rounded up) by weight, without replacement.

    Returns `doc_id`, `log_weight`, `draw` (the 1-based sampling rank) and a `selected` flag for each
    row. The noise is a hash of the seed, id and text, so sampling is deterministic across reruns
    and task retries. Null and blank texts rank last. Duplicate rows get consecutive ranks, and other
    ties are broken by ascending id.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weighted_df = checkpoint_to_shared_dir(
        select_id_and_text(documents).select(
            "doc_id",
            log_importance_weight("text", model).alias("log_weight"),
            (-log(-log(uniform))).alias("gumbel"),
            (~col("text").rlike(r"\S")).alias("is_blank"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    keyed_df = weighted_df.withColumn("lowered_key", -col("log_weight") - col("gumbel"))
    sort_cols = ["is_blank", "lowered_key", "doc_id", "row_no"]
    ranked_df, totals = add_running_counts(keyed_df, sort_cols, {"draw": lit(True)})
    k = math.ceil(round(share * totals["draw"], 6))
    return ranked_df.select(
        "doc_id", "log_weight", "draw", (col("draw") <= k).alias("selected")
    )


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket of each word, and the word count of each text.

    The last word of a text forms a bigram with the end of the text.
    """
    words = tokenize_words(texts, with_punctuation=True)
    unigrams = words.hashes()
    bigrams = sequence_hashes(unigrams, (0, 1))
    is_repeated = unigrams == np.roll(unigrams, -1)
    last_indices = lengths_to_offsets(words.lengths)[1:][words.lengths > 0] - 1
    bigrams[last_indices], is_repeated[last_indices] = ~unigrams[last_indices], False
    ngrams = (np.stack([unigrams, bigrams]) % np.uint64(n_buckets - 1)).view(
        np.int64
    ) + 1
    ngrams[1, is_repeated] = _REPEATED_WORD_BUCKET
    return ngrams, words.lengths
