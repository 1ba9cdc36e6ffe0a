"""Vectorized word tokenization of text batches, and 64-bit hashing of words and word sequences."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scripts that are written without spaces. Each of their characters counts as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts, in text order.

    Attributes:
        vocabulary: the distinct words, so that string operations run once per word.
        codes: the vocabulary index of each token.
        lengths: the number of tokens in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash for each token that depends only on the word itself."""
        data, sizes = utf8_bytes(self.vocabulary)
        byte_hashes = mix64((positions_in_segments(sizes) << 8 | data).view(np.uint64))
        return mix64(segment_sums(byte_hashes, sizes))[self.codes]

    def expanded(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each token with its word's list; return the flat values and per-text counts."""
        token_lists = word_lists.take(self.codes)
        text_offsets = token_lists.offsets.to_numpy()[lengths_to_offsets(self.lengths)]
        return token_lists.values.to_numpy(), np.diff(text_offsets).astype(np.int64)

    def rewritten(self, rewrite: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply `rewrite` to each word and split the results on whitespace again."""
        parts = spaced_words(rewrite(self.vocabulary))
        return Words(
            parts.vocabulary, *self.expanded(to_list_array(parts.codes, parts.lengths))
        )


def spaced_words(texts: pa.Array) -> Words:
    """Split `texts` on ASCII whitespace, without normalization."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = tokens.value_lengths().to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(encoded.dictionary, codes[is_word], segment_sums(is_word, lengths))


def tokenize_words(texts: pa.Array, with_punctuation: bool = False) -> Words:
    """Tokenize `texts` into lowercase, NFKD-normalized runs of letters and digits.

    If `with_punctuation` is set, each run of other visible characters is also a token.
    """
    unspaced = f"[{UNSPACED_SCRIPTS}]"
    non_word = r"[^\pL\pN\pM]+"
    pattern = (
        f"({unspaced}|{non_word})" if with_punctuation else f"({unspaced})|{non_word}"
    )

    def normalize(words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(pc.utf8_normalize(words, "NFKD"))
        return pc.replace_substring_regex(words, pattern, r" \1 ")

    return spaced_words(texts).rewritten(normalize)


def sequence_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the token hashes at the given `offsets` from each position into a single hash.

    Positions past the end count as zero. Callers must drop sequences that cross a text boundary.
    """
    combined = np.zeros_like(hashes)
    for offset in offsets:
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted
        combined *= GOLDEN_RATIO_64
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. It is a bijection with full avalanche."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `strings` and the byte length of each string."""
    sizes = pc.binary_length(strings).to_numpy()
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8), sizes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end of the last one."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment along the last axis. Empty segments sum to zero."""
    is_nonempty = lengths > 0
    reduced = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], axis=-1
    )
    sums = np.zeros((*values.shape[:-1], len(lengths)), reduced.dtype)
    sums[..., is_nonempty] = reduced
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
