from collections import Counter
from random import Random

import numpy as np
import pytest

from marketspark.llm.importance_resampling import (
    ImportanceModel,
    fit_importance_model,
    importance_resample,
    log_importance_weight,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    create_documents_df,
    prose,
    words,
)
from tests.support import values


def test_selects_unlabelled_texts_similar_to_target(spark, many_tasks):
    random = Random(1)
    good_texts = [prose(random, 300) for _ in range(240)]
    spam_texts = ["$$$ ".join(words(random, 100)) for _ in range(30)]
    repetitive_texts = [" ".join(sorted(words(random, 10) * 10)) for _ in range(30)]
    raw_df = create_documents_df(
        spark, enumerate(good_texts + spam_texts + repetitive_texts)
    )
    model = fit_importance_model(raw_df, raw_df.filter("doc_id < 160"))
    resampled = importance_resample(raw_df, model, share=0.8).collect()
    assert sorted(row.draw for row in resampled) == list(range(1, 301))
    assert sum(row.selected for row in resampled) == 240
    assert sum(row.selected for row in resampled if 160 <= row.doc_id < 240) >= 78


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    # Each word contributes two n-grams, so a two-word text has 3x the weight of a one-word text.
    model = ImportanceModel(np.full(10, np.log(3) / 2))
    input_df = create_documents_df(spark, enumerate(["one", "two words"] * 10_000))
    baseline, repartitioned, reseeded = (
        values(importance_resample(df, model, 0.05, seed).filter("selected"), "doc_id")
        for df, seed in ((input_df, 1), (input_df.repartition(3), 1), (input_df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(doc_id % 2 for (doc_id,) in baseline)[1] == pytest.approx(
        745, abs=45
    )


def test_long_text_is_weighted_without_truncation(spark):
    weights = evaluate_on_texts(
        spark,
        log_importance_weight("text", ImportanceModel(np.ones(10))),
        ["a b " * 10**6],
    )
    assert weights == [4e6]


def test_edge_case_rows_are_ranked_once_with_blank_texts_last(spark):
    input_df = create_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (20, "twice"), (20, "twice"), (None, "no id")],
    )
    model = fit_importance_model(input_df, input_df.limit(0))
    resampled = importance_resample(input_df, model, share=0.7).collect()
    assert [row.log_weight for row in resampled] == pytest.approx([0] * 10, abs=1e-9)
    assert sorted(row.draw for row in resampled) == list(range(1, 11))
    assert {row.doc_id for row in resampled if not row.selected} == {0, 1, 2}


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert importance_resample(
        empty_df, fit_importance_model(empty_df, empty_df), 0.5
    ).isEmpty()


def test_weights_match_exact_ngram_counts_and_ties_rank_consecutively(spark):
    random, n_buckets = Random(5), 1 << 20
    texts = [
        " ".join(random.choices("abcdef", k=random.randint(1, 30))) for _ in range(40)
    ]
    texts.append(texts[0])

    def extract_ngrams(text: str) -> list[str]:
        bigrams = zip(text.split(), [*text.split()[1:], "end"])
        return text.split() + ["stutter" if a == b else f"{a} {b}" for a, b in bigrams]

    raw_counts, target_counts = (
        Counter(sum(map(extract_ngrams, corpus), [])) for corpus in (texts, texts[1:9])
    )

    def log_ratio(ngram: str) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return np.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    input_df = create_documents_df(
        spark, [(index % 40, text) for index, text in enumerate(texts)]
    )
    model = fit_importance_model(
        input_df, input_df.filter("doc_id BETWEEN 1 AND 8"), n_buckets
    )
    duplicate, first, *others = values(importance_resample(input_df, model, 0.5))
    expected = [sum(map(log_ratio, extract_ngrams(text))) for text in texts[:40]]
    assert [row[1] for row in (first, *others)] == pytest.approx(expected)
    assert first[2] == duplicate[2] + 1
