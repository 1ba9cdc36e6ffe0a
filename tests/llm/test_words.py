import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.llm.batches import split_text_batches
from marketspark.llm.words import (
    Words,
    lengths_to_offsets,
    tokenize_words,
    sequence_hashes,
    spaced_words,
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    offsets = lengths_to_offsets(words.lengths)
    return [flat_words[start:end] for start, end in zip(offsets, offsets[1:])]


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\x85\u00a0é\x00"), min_size=1))
def test_splits_words_only_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert to_word_lists(spaced_words(pa.array(texts))) == expected


def test_tokenize_words_normalises_case_punctuation_and_unicode_form():
    texts = pa.array(["Café, (NO.1)!", "cafe\u0301 no 1", "漢字ok", "..."])
    composed, decomposed, cjk, punctuation_only = to_word_lists(tokenize_words(texts))
    assert composed == decomposed
    assert (cjk, punctuation_only) == (["漢", "字", "ok"], [])
    punctuated = tokenize_words(pa.array(["a$$ B."]), with_punctuation=True)
    assert to_word_lists(punctuated) == [["a", "$$", "b", "."]]


def test_word_hashes_are_context_independent_and_sequence_hashes_are_order_sensitive():
    hashes_a, hashes_b = (
        spaced_words(pa.array([text])).hashes() for text in ("ab ba a a\x00", "x ba ab")
    )
    assert len(set(hashes_a)) == 4
    assert (hashes_a[0], hashes_a[1]) == (hashes_b[2], hashes_b[1])
    assert sequence_hashes(hashes_a, (0, 1))[0] != sequence_hashes(hashes_b, (0, 1))[1]


def test_batches_are_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * size for size in (6, 6, 0, 30, 1)]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_text_batches([batch], max_bytes=10)
    ]
    assert list(np.concatenate(chunks)) == batch["text"].to_pylist()
    assert [len(chunk) for chunk in chunks] == [2, 2, 1]
