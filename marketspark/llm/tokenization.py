"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketspark.llm.words import Words, to_list_array, lengths_to_offsets, spaced_words

MAX_CACHED_WORDS = 500_000

_WORDS_PER_CALL = 256
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_MARKS = "[!-&(-/:;?]"
# Used to detect whether a tokenizer's ids depend on whitespace, case or trailing punctuation.
_PROBE_TEXT = (
    " One TWO,  Ünë three.\n4\t\tfive's \r\n six\x0b(seven)\x0ceight?! nine$$ "
)


def _split_normalized_words(texts: pa.Array) -> Words:
    """Apply `spaced_words`, then lowercase Latin words and split off their trailing punctuation."""

    def normalize(words: pa.Array) -> pa.Array:
        is_latin_word = pc.match_substring_regex(words, f"^{_LETTERS}{_MARKS}*$")
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"{_MARKS}+", r" \0"
        )
        return pc.if_else(is_latin_word, normalized, words)

    return spaced_words(texts).rewritten(normalize)


class WordCache:
    """LRU cache of `encode` results, holding at most `max_words` words."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        max_words: int,
    ) -> None:
        self._encode, self._max_words = encode, max_words
        self._known = pa.array([], "string")
        self._results = pa.array([], result_type)

    def results_for(self, words: pa.Array) -> pa.Array:
        """Return the result for each of the distinct `words`, encoding only the cache misses."""
        # Hash the batch's words and probe with the cached ones to keep the hash table small.
        batch_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        is_hit = batch_indices >= 0
        result_indices = np.full(len(words), -1)
        result_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        is_new = result_indices < 0
        result_indices[is_new] = len(self._known) + np.arange(is_new.sum())
        new_results = self._encode(words.filter(is_new))
        results = pa.concat_arrays([self._results, new_results]).take(result_indices)
        self._known, self._results = (
            pa.concat_arrays([current, cached.filter(~is_hit)])[: self._max_words]
            for current, cached in ((words, self._known), (results, self._results))
        )
        return results


class TextEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that discards whitespace gives a word the same ids in any context. Each distinct
    word is then encoded once and cached, which is several times faster. If the tokenizer also
    ignores case and splits off punctuation, normalizing leaves even fewer distinct words.
    `max_words` limits the cache size and never affects the ids.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's internal cache outlives it, so a reused worker would leak memory on every job.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._split = next(
            filter(self._is_blind_to, (_split_normalized_words, spaced_words)), None
        )
        self._memory = WordCache(self._ids_by_word, pa.list_(pa.uint32()), max_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts`, and the token count of each text."""
        if self._split is None:
            ids_per_text = [
                np.array(self._ids(text.as_py()), np.uint32) for text in texts
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )

        words = self._split(texts.cast("string"))
        return words.expanded(self._memory.results_for(words.vocabulary))

    def _is_blind_to(self, split: Callable[[pa.Array], Words]) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        words = split(pa.array([probe]))
        ids_per_word = map(self._ids, words.vocabulary.take(words.codes).to_pylist())
        return self._ids(probe) == list(chain.from_iterable(ids_per_word))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_word(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using token start offsets to map the ids back to each word."""
        batch_starts = np.arange(0, len(words), _WORDS_PER_CALL)
        lines = pc.binary_join(
            to_list_array(words, np.diff(batch_starts, append=len(words))), " "
        )
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = array("I"), array("q")
        for line, line_start in zip(
            lines.to_pylist(), word_starts[batch_starts].tolist()
        ):
            encoded = self._tokenizer.encode(line, add_special_tokens=False)
            ids.fromlist(encoded.ids)
            token_starts.fromlist([line_start + start for start, _ in encoded.offsets])
        counts = np.diff(np.searchsorted(token_starts, word_starts))
        return to_list_array(np.asarray(ids, np.uint32), counts)


def broadcast_encoder[D, E](
    spark: SparkSession, definition: D, factory: Callable[[D], E] = TextEncoder
) -> Callable[[], E]:
    """Return a function that tasks call to get their worker's encoder and reuse its word cache.

    The encoder is created lazily and stored in a broadcast value, which a worker retains for as
    long as its tasks use it. A replacement worker builds a new encoder that produces the same ids.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> E:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = factory(state["definition"])
        return state["encoder"]

    return get_encoder
