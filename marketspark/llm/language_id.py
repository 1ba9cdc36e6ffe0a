"""Language identification that models each text as a mixture of languages.

Each language is a distribution over the byte n-grams of words. Expectation-maximisation (EM)
estimates the proportion of a text's words in each language, and a penalised likelihood selects the
number of languages (after Lui, Lau and Baldwin, "Automatic detection and language identification
of multilingual documents", 2014).
"""

import string
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketspark.llm.batches import BATCH_BYTES, map_texts, aggregate_bucket_counts
from marketspark.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    to_list_array,
    positions_in_segments,
    segment_sums,
    spaced_words,
    utf8_bytes,
)

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 5
BUCKET_BITS = 18
MAX_LANGUAGES = 200
EM_STEPS = 8
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.01
# Floor on a word's likelihood relative to its most likely language, to allow for loanwords.
BACKOFF_WEIGHT = 1e-4

RESULT_TYPE = "struct<lang:string, score:double, mixture:array<struct<lang:string, share:double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. `log_probs` has one row per language and one column per bucket."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    is_known: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the model from the n-gram counts of `text`, grouped by `lang`.

    Rows with a null in either column, or with no letters, are ignored. Duplicate rows are counted
    each time.
    """
    labelled_df = documents.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    if documents.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    counts = aggregate_bucket_counts(labelled_df, _count_ngrams, 2**BUCKET_BITS)
    languages = tuple(sorted(counts))
    count_matrix = np.array([counts[language] for language in languages]).reshape(
        -1, 2**BUCKET_BITS
    )
    probs = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING / 2**BUCKET_BITS)
    return LanguageModel(
        languages, log_probs.astype(np.float32), count_matrix.any(axis=0)
    )


def identify_language(
    text: Column | str, model: LanguageModel, penalty: float = 8.0
) -> Column:
    """Return a struct of the text's main `lang`, a `score`, and its `mixture` of language shares.

    The score, from 0 to 1, is the product of the main language's share, the probability that the
    words attributed to it are in that language, and the fraction of the text's n-grams seen in
    training. Each additional language must raise the log-likelihood by more than `penalty` plus
    half the log of the word count.

    Null texts and texts with no letters return `und` with score 0, as do all texts if the model has
    no languages. Ties between languages are broken alphabetically.
    """
    batch_bytes = BATCH_BYTES * 4 // max(4, len(model.languages))
    return map_texts(
        text,
        lambda texts: _identify_batch(texts, model, penalty),
        RESULT_TYPE,
        batch_bytes,
    )


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `documents` whose language score is at least `min_score`.

    If the model has no languages, warn and keep every row that contains a letter, so that missing
    labels never cause a whole corpus to be dropped.
    """
    if not model.languages:
        warnings.warn(
            "the language model has no language, so it rejects none", stacklevel=2
        )
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(identify_language("text", model)["score"] >= min_score)


def tokenize_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lower-case runs of letters and their combining marks."""

    def extract_letter_runs(words: pa.Array) -> pa.Array:
        # Regex replacement is slow, and most words only need surrounding punctuation trimmed.
        words = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
        has_non_letter = pc.match_substring_regex(words, r"\PL")
        split_words = pc.replace_substring_regex(
            words.filter(has_non_letter), r"(\pL[\pL\pM]*)|\PL", r"\1 "
        )
        return pc.replace_with_mask(words, has_non_letter, split_words)

    return spaced_words(texts).rewritten(extract_letter_runs)


def _char_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram buckets of the space-padded words and the n-gram count per word."""
    data, sizes = utf8_bytes(
        pc.binary_join_element_wise(" ", vocabulary.cast("string"), " ", "")
    )
    positions = positions_in_segments(sizes)
    packed_ngrams = np.zeros(len(data), np.uint64)
    for lag in range(MAX_NGRAM_LENGTH):
        packed_ngrams = packed_ngrams << 8 | np.roll(data, lag)
        buckets = packed_ngrams[positions >= lag] * GOLDEN_RATIO_64 >> 64 - BUCKET_BITS
        yield buckets.view(np.int64), np.maximum(sizes - lag, 0)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    for language in batch["lang"].unique():
        words = tokenize_letter_words(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        for buckets, ngrams_per_word in _char_ngram_buckets(words.vocabulary):
            yield language.as_py(), np.bincount(
                buckets, np.repeat(word_counts, ngrams_per_word), 2**BUCKET_BITS
            )


def _word_likelihoods(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods shaped (languages, words) and each word's fraction of known n-grams.

    Likelihoods are relative to each word's most likely language.
    """
    log_likelihoods = n_known = n_total = 0
    for buckets, ngrams_per_word in _char_ngram_buckets(vocabulary):
        log_likelihoods = log_likelihoods + segment_sums(
            model.log_probs.take(buckets, axis=1), ngrams_per_word
        )
        n_known = n_known + segment_sums(model.is_known[buckets], ngrams_per_word)
        n_total = n_total + ngrams_per_word
    # Each n-gram order covers the whole word, so average over the orders to avoid overcounting.
    relative_likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_LENGTH
    )
    return np.maximum(relative_likelihoods, BACKOFF_WEIGHT), n_known / n_total


def _fit_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on `shares`, shaped (languages, texts), and return them with each text's log-likelihood.

    A language whose share is initialised to zero stays excluded from the mixture.
    """
    for _ in range(steps):
        joint = likelihoods * np.repeat(shares, lengths, axis=1)
        joint /= joint.sum(axis=0)
        shares = segment_sums(joint, lengths) / lengths.astype(np.float32)
    marginal_likelihoods = (likelihoods * np.repeat(shares, lengths, axis=1)).sum(
        axis=0
    )
    return shares, segment_sums(np.log(marginal_likelihoods, dtype=np.float64), lengths)


def _select_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily add languages by descending unconstrained share while the gain exceeds the penalty."""
    uniform_shares = np.ones((len(likelihoods), len(lengths)), np.float32)
    unconstrained_shares, _ = _fit_mixtures(
        likelihoods, lengths, uniform_shares, EM_STEPS
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    best_shares, best_loglik = _fit_mixtures(
        likelihoods, lengths, uniform_shares * (ranks == 0), steps=0
    )

    is_active = np.ones(len(lengths), bool)
    for rank in range(1, len(likelihoods)):
        active_indices = np.flatnonzero(is_active)
        if not len(active_indices):
            break
        active_likelihoods = likelihoods.compress(np.repeat(is_active, lengths), axis=1)
        initial_shares = (unconstrained_shares * (ranks <= rank)).take(
            active_indices, axis=1
        )
        shares, loglik = _fit_mixtures(
            active_likelihoods, lengths[active_indices], initial_shares, EM_STEPS // 2
        )
        is_better = (
            loglik - best_loglik[active_indices]
            > penalty + np.log(lengths[active_indices]) / 2
        )
        is_active[active_indices] = is_better
        best_shares[:, is_active], best_loglik[is_active] = (
            shares[:, is_better],
            loglik[is_better],
        )
    return best_shares / best_shares.sum(axis=0, dtype=np.float64)


def _main_language_confidence(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the probability that the words attributed to each text's main language are in it."""
    main_language = shares.argmax(axis=0)
    joint = likelihoods * np.repeat(shares.astype(np.float32), lengths, axis=1)
    responsibilities = joint[
        np.repeat(main_language, lengths), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    log_evidence = segment_sums(np.log(likelihoods) * responsibilities, lengths)
    odds = np.exp(log_evidence - log_evidence.max(axis=0))
    return odds[main_language, np.arange(len(main_language))] / odds.sum(axis=0)


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    languages = pa.array([UNDETERMINED_LANGUAGE, *model.languages])
    shares = np.zeros((len(texts), len(languages)))
    scores = np.zeros(len(texts))
    words = tokenize_letter_words(texts)
    if model.languages and len(words.codes):
        has_words = words.lengths > 0
        lengths = words.lengths[has_words]
        vocab_likelihoods, vocab_coverage = _word_likelihoods(words.vocabulary, model)
        likelihoods = vocab_likelihoods.take(words.codes, axis=1)
        mixtures = _select_mixtures(likelihoods, lengths, penalty)
        coverage = segment_sums(vocab_coverage[words.codes], lengths) / lengths
        shares[has_words, 1:] = mixtures.T
        scores[has_words] = (
            _main_language_confidence(likelihoods, lengths, mixtures) * coverage
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    in_mixture = sorted_shares > 0
    mixture_fields = [languages.take(order[in_mixture]), sorted_shares[in_mixture]]
    components = pa.StructArray.from_arrays(mixture_fields, ["lang", "share"])
    score = (scores * sorted_shares[:, 0]).clip(0, 1).round(5)
    return pa.StructArray.from_arrays(
        [
            languages.take(order[:, 0]),
            score,
            to_list_array(components, in_mixture.sum(axis=1)),
        ],
        ["lang", "score", "mixture"],
    )
