"""Tests for toxicity scoring. All abusive texts are synthetic test data."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketspark.llm.label_model import fit_label_model
from marketspark.llm.optimisation import sigmoid
from marketspark.llm.terms import TERM_KINDS, hash_to_buckets
from marketspark.llm.toxicity import fit_toxicity_model, toxicity_score
from marketspark.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    create_documents_df,
    words,
)

LISTED_TERMS = ["idiot", "moron", "stupid", "worthless", "trash", "vermin"]
UNLISTED = [f"grozk{suffix}" for suffix in ("a", "en", "ul", "ith", "or")]


def generate_text_with_terms(rng: Random, terms: list[str], n_words: int = 120) -> str:
    tokens = words(rng, n_words) + (
        rng.choices(terms, k=2 + n_words // 40) if terms else []
    )
    rng.shuffle(tokens)
    return " ".join(tokens)


def test_label_model_recovers_precisions_and_correlated_labeling_functions_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.02, 0.05, 0.1, 0.2, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes[:, 4] = np.where(
        rng.random(len(true_labels)) < 0.95, votes[:, 3], votes[:, 4]
    )

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    missing_labels = np.full(len(counts), np.nan)
    initial_probs = sigmoid(2.0 * patterns.sum(axis=1) - 4)
    model = fit_label_model(patterns, counts, missing_labels, initial_probs)
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.precisions == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.06
    )
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.posterior(np.array([[0, 0, 0, 1, 1]], bool)) < 0.15


def test_partial_labels_keep_two_toxic_clusters_in_one_class():
    # Labelled text count per vote pattern. Each pattern has 30 times as many unlabelled texts.
    pattern_counts = {
        "0000000": 3000,
        "0001111": 110,
        "1111100": 30,
        "1101100": 26,
        "1101111": 25,
    }
    pattern_counts |= {
        "1011100": 18,
        "0001110": 16,
        "1111111": 13,
        "1101110": 12,
        "0101111": 9,
    }
    patterns = np.array([list(map(int, votes)) for votes in pattern_counts], bool)
    counts = np.array(list(pattern_counts.values()))
    is_toxic = patterns.any(axis=1)
    labels = np.r_[np.full(len(pattern_counts), np.nan), is_toxic]
    votes = np.r_[patterns, patterns]
    model = fit_label_model(
        votes, np.r_[30 * counts, counts], labels, sigmoid(2 * votes.sum(1) - 4)
    )
    assert model.posterior(patterns) == pytest.approx(is_toxic.astype(float), abs=0.02)


def test_classifier_learns_unlisted_terms_without_labels(spark):
    rng = Random(1)
    toxic = [
        " ".join(
            generate_text_with_terms(rng, terms, 60)
            for terms in (LISTED_TERMS, UNLISTED)
        )
        for _ in range(80)
    ]
    corpus = toxic + [generate_text_with_terms(rng, []) for _ in range(400)]
    model = fit_toxicity_model(create_documents_df(spark, enumerate(corpus)))
    held_out = [
        generate_text_with_terms(rng, terms)
        for terms in (LISTED_TERMS, UNLISTED, [])
        for _ in range(20)
    ]
    scores = evaluate_on_texts(spark, toxicity_score("text", model), held_out)
    assert min(scores[:40]) > 0.5
    assert max(scores[40:]) < 0.1


def test_classifier_learns_language_not_covered_by_labeling_functions_from_labels(
    spark,
):
    rng = Random(2)
    corpus = [
        generate_text_with_terms(rng, UNLISTED if doc_id % 8 == 0 else [])
        for doc_id in range(600)
    ]
    rows = [*enumerate(corpus + EDGE_CASE_TEXTS), (0, corpus[0]), (None, corpus[8])]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)]
    label_rows += [(0, 0), (300, None), (None, 1), (9_999, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity_model(
        create_documents_df(spark, rows), labels_df, max_examples=300
    )

    toxic = [
        generate_text_with_terms(rng, UNLISTED, n_words)
        for n_words in (10, 100, 1_000, 100_000)
    ]
    clean = [
        generate_text_with_terms(rng, [], n_words) for n_words in (10, 100, 100_000)
    ] + EDGE_CASE_TEXTS
    clean.append(f"{generate_text_with_terms(rng, [], 5_000)} {UNLISTED[0]}")
    scores = evaluate_on_texts(spark, toxicity_score("text", model), toxic + clean)
    assert min(scores[:4]) > 0.7
    assert max(scores[4:]) < 0.1


def test_model_fitted_on_empty_corpus_returns_low_scores(spark):
    labels_df = create_small_df(spark, [], "doc_id bigint, toxic int")
    model = fit_toxicity_model(create_documents_df(spark, []), labels_df)
    assert (
        max(
            evaluate_on_texts(
                spark, toxicity_score("text", model), ["plain words", None]
            )
        )
        < 0.1
    )


def reference_score(text: str, model) -> float:
    """Compute the toxicity score by summing the text's term weights in a plain loop."""
    term_index = {
        (term["kind"], term["bucket"]): idx
        for idx, term in enumerate(model.terms.to_pylist())
    }
    logit, tokens = model.bias, text.split()
    for kind in TERM_KINDS:
        terms = pa.array(
            [word[: kind or None] for word in tokens if len(word) >= kind], "string"
        )
        for bucket, count in Counter(hash_to_buckets(terms).to_pylist()).items():
            if (idx := term_index.get((kind, bucket))) is not None:
                frequency = min(count / (1 + len(tokens) / 100), 1)
                logit += (
                    frequency * model.weights[idx]
                    + model.weights[idx + len(term_index)]
                )
    return float(sigmoid(np.array(logit)))


def test_model_retains_all_toxic_terms_and_scores_match_reference(spark):
    rng = Random(3)
    toxic_terms = [f"{n}q" for n in range(6_000)]
    toxic = [
        " ".join([*toxic_terms[n % 200 :: 200], *words(rng, 9)]) for n in range(800)
    ]
    corpus = toxic + [generate_text_with_terms(rng, [], 40) for _ in range(800)]
    labels_df = create_small_df(
        spark, [(n, int(n < 800)) for n in range(1600)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(create_documents_df(spark, enumerate(corpus)), labels_df)
    assert set(hash_to_buckets(pa.array(toxic_terms)).to_pylist()) <= set(
        model.terms["bucket"].to_pylist()
    )

    texts = [
        generate_text_with_terms(rng, terms, n_words)
        for terms in (toxic_terms, LISTED_TERMS, [])
        for n_words in (5, 300)
    ]
    expected = [reference_score(text, model) for text in texts]
    assert evaluate_on_texts(
        spark, toxicity_score("text", model), texts
    ) == pytest.approx(expected)
