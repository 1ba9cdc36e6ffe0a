from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketspark.llm import language_id
from marketspark.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_identified_languages,
    tokenize_letter_words,
)
from marketspark.session import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    evaluate_on_texts,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import values


def fit_model(spark, rows):
    labelled_df = create_small_df(spark, rows, "text string, lang string")
    return fit_language_model(with_conflicting_columns(labelled_df))


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    rows = [(prose(random, 200, language), language) for language in [*SYLLABLES] * 10]
    return fit_model(
        spark, [*rows, rows[0], (None, "aa"), ("unlabelled", None), ("123", "digits")]
    )


def test_identifies_language_of_unseen_texts(spark, model):
    random, languages = Random(2), [*SYLLABLES] * 20
    texts = [prose(random, 8, language) for language in languages]
    predictions = evaluate_on_texts(spark, identify_language("text", model), texts)
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang for row in predictions] == languages
    assert all(len(row.mixture) == 1 and row.score > 0.8 for row in predictions)


def test_identifies_languages_and_shares_of_mixed_texts(spark, model):
    random = Random(3)
    mixtures = [
        {"bb": 70, "aa": 30},
        {"aa": 100, "cc": 60, "bb": 40},
        {"cc": 90_000, "aa": 10_000},
    ]
    texts = [
        " ".join(prose(random, n, lang) for lang, n in reversed(m.items()))
        for m in mixtures
    ]
    for word_counts, row in zip(
        mixtures, evaluate_on_texts(spark, identify_language("text", model), texts)
    ):
        shares = [count / sum(word_counts.values()) for count in word_counts.values()]
        assert [component.lang for component in row.mixture] == list(word_counts)
        assert [component.share for component in row.mixture] == pytest.approx(
            shares, abs=0.04
        )
        assert (row.lang, row.score) == (
            row.mixture[0].lang,
            pytest.approx(shares[0], abs=0.05),
        )


def test_single_loanword_does_not_add_language_to_mixture(spark, model):
    text = f"{prose(Random(4), 100)} schüberkeit"
    [row] = evaluate_on_texts(spark, identify_language("text", model), [text])
    assert [tuple(component) for component in row.mixture] == [("aa", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_on_texts(
        spark, identify_language("text", model), [None, "", "12 ?!", "\u0301 😀 _"]
    )
    assert [tuple(row) for row in predictions] == [("und", 0.0, [])] * 4


def test_filter_keeps_only_texts_with_dominant_known_language(spark, model):
    random = Random(5)
    multilingual_text = " ".join(prose(random, 30, language) for language in SYLLABLES)
    texts = [
        prose(random, 40),
        None,
        "только чужие буквы здесь",
        multilingual_text,
        prose(random, 5, "cc"),
    ]
    input_df = create_documents_df(spark, [*enumerate(texts), (None, texts[0])])
    filtered_df = filter_identified_languages(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert values(filtered_df, "doc_id") == [(None,), (0,), (4,)]


def test_ties_are_broken_alphabetically(spark):
    model = fit_model(spark, [("same words", "zz"), ("same words", "mm")])
    [row] = evaluate_on_texts(spark, identify_language("text", model), ["same words"])
    assert (row.lang, row.score) == ("mm", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    [row] = evaluate_on_texts(
        spark, identify_language("text", fit_model(spark, [])), ["some words"]
    )
    assert (row.lang, row.score) == ("und", 0.0)


def test_tokenizes_letter_sequences_with_combining_marks():
    texts = [
        "(Plain), WORDS!",
        "l'e\u0301te\u0301 a1b",
        "!\u0301x ... 12",
        "",
        "«漢字»\u00a0ü_ö",
    ]
    tokens = tokenize_letter_words(pa.array(texts))
    expected = "plain words l e\u0301te\u0301 a b x 漢字 ü ö".split()
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == expected
    assert tokens.lengths.tolist() == [2, 4, 1, 0, 3]


def test_mixtures_match_exhaustive_grid_search(spark, model):
    random = Random(9)
    mixtures = [
        random.sample([60, *random.choices([0, 1, 25], k=2)], 3) for _ in range(30)
    ]
    texts = [
        " ".join(map(partial(prose, random), word_counts, SYLLABLES))
        for word_counts in mixtures
    ]
    grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)])
        / 100
    )

    for text, prediction in zip(
        texts, evaluate_on_texts(spark, identify_language("text", model), texts)
    ):
        likelihoods, _ = language_id._word_likelihoods(pa.array(text.split()), model)
        penalties = (grid > 0).sum(axis=1) * (8 + np.log(len(text.split())) / 2)
        best_shares = grid[
            (np.log(grid @ likelihoods).sum(axis=1) - penalties).argmax()
        ]
        expected = {
            language: share
            for language, share in zip(model.languages, best_shares)
            if share
        }
        assert dict(prediction.mixture) == pytest.approx(expected, abs=0.015)
    assert evaluate_on_texts(spark, identify_language("text", model), []) == []
