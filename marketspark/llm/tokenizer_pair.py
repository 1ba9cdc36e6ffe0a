"""Apply two tokenizers to the same texts and track the byte offsets of their tokens.

A token cannot span two bytes that are never adjacent in any vocabulary entry. Texts are therefore
split into segments at such positions, and each distinct segment is encoded once and cached. This
gives the same ids as encoding whole texts and is several times faster.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketspark.llm.tokenization import MAX_CACHED_WORDS, WordCache
from marketspark.llm.words import Words, to_list_array, lengths_to_offsets, utf8_bytes

# A segment may start at one of these bytes unless it follows whitespace. Splitting there does not
# change what a byte-level tokenizer's pre-tokenization regex matches on either side.
_SEGMENT_START_BYTES = b" \n.,"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x80\x81\x9a"

# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model
# overrides that setting. Callers add the leading space themselves.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"

_PROBE_TEXT = " One TWO,  Ünë three.\n\n4\t five's\xa0 (six)... 漢字 <s>,7.5 "
_SEGMENTS_PER_CALL = 2048
_ID_LIST_TYPE = pa.list_(pa.uint32())


class Tokens(NamedTuple):
    """One tokenizer's ids for a text, and the byte offset at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray


class _ByteTokenizer(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array


def read_tokenizer_definitions(*paths: str) -> list[tuple[str, bytes]]:
    """Read each vocabulary file's suffix and content, so executors can build the tokenizers."""
    return [(Path(path).suffix, Path(path).read_bytes()) for path in paths]


class TokenizerPair:
    """Two lossless BPE tokenizers, each either byte-level (`.json`) or a SentencePiece model."""

    def __init__(
        self,
        definitions: Sequence[tuple[str, bytes]],
        max_segments: int = MAX_CACHED_WORDS,
    ) -> None:
        self._tokenizers = [
            (
                _load_byte_level_tokenizer(content)
                if suffix == ".json"
                else _load_sentencepiece_tokenizer(content)
            )
            for suffix, content in definitions
        ]
        self._token_lengths = [
            pc.binary_length(t.token_bytes).to_numpy() for t in self._tokenizers
        ]
        self._can_part = np.zeros((256, 256), bool)
        self._can_part[ord("!") :, list(_SEGMENT_START_BYTES)] = True
        for tokenizer in self._tokenizers:
            data, lengths = utf8_bytes(tokenizer.token_bytes)
            inner_offsets = np.setdiff1d(
                np.arange(len(data)), lengths_to_offsets(lengths)
            )
            self._can_part[data[inner_offsets - 1], data[inner_offsets]] = False
        result_type = pa.struct({"a": _ID_LIST_TYPE, "b": _ID_LIST_TYPE})
        self._memory = WordCache(self._encoded_segments, result_type, max_segments)

        (probe_tokens,) = self.encode(pa.array([_PROBE_TEXT]))
        expected_ids = [
            tokenizer.encode([_PROBE_TEXT])[0] for tokenizer in self._tokenizers
        ]
        if (
            probe_tokens is None
            or [tokens.ids.tolist() for tokens in probe_tokens] != expected_ids
        ):
            raise ValueError(
                "both tokenizers must keep every byte and split at white space"
            )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets at which UTF-8 `data` can be split without changing any token."""
        candidates = np.flatnonzero(self._can_part.any(axis=0)[data[2:]]) + 2
        last_bytes = data[candidates - 1]
        second_last_bytes = data[candidates - 2]
        may_be_space = (last_bytes > 0x7F) & np.isin(
            second_last_bytes, list(_WIDE_SPACE_BYTES)
        )
        return candidates[self._can_part[last_bytes, data[candidates]] & ~may_be_space]

    def encode(self, texts: pa.Array) -> list[tuple[Tokens, Tokens] | None]:
        """Return both tokenizers' tokens for each text, or None if either fails to round-trip it."""
        data, lengths = utf8_bytes(texts)
        text_offsets = lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self.cuts(data)] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, *map(pa.py_buffer, (segment_offsets, data))
        )
        dict_encoded = segments.dictionary_encode()
        segment_counts = np.diff(segment_offsets.searchsorted(text_offsets))
        words = Words(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy(), segment_counts
        )

        tokens_per_tokenizer = []
        id_lists = self._memory.results_for(words.vocabulary).flatten()
        for segment_ids, token_lengths in zip(id_lists, self._token_lengths):
            ids, counts = words.expanded(segment_ids)
            ids_per_text = np.split(ids, lengths_to_offsets(counts)[1:-1])
            tokens_per_tokenizer.append(
                [
                    Tokens(text_ids, token_lengths.take(text_ids).cumsum())
                    for text_ids in ids_per_text
                ]
            )
        return [
            (a, b) if a.ends[-1:].sum() == length else None
            for a, b, length in zip(*tokens_per_tokenizer, lengths)
        ]

    def _encoded_segments(self, segments: pa.Array) -> pa.StructArray:
        """Return both id lists for each segment. Both are empty if either fails to round-trip."""
        ids_per_tokenizer, is_lossless = [], np.ones(len(segments), bool)
        batch_starts = range(0, len(segments), _SEGMENTS_PER_CALL)
        for encode, token_bytes in self._tokenizers:
            encoded_batches = (
                encode(segments.slice(start, _SEGMENTS_PER_CALL).to_pylist())
                for start in batch_starts
            )
            ids = pa.chunked_array(
                [pa.array(batch, _ID_LIST_TYPE) for batch in encoded_batches],
                _ID_LIST_TYPE,
            )
            ids = ids.combine_chunks()
            pieces = to_list_array(
                token_bytes.take(ids.values), ids.value_lengths().to_numpy()
            )
            round_trips = pc.equal(
                pc.binary_join(pieces, b""), segments.cast(pa.binary())
            )
            is_lossless &= round_trips.to_numpy(zero_copy_only=False)
            ids_per_tokenizer.append(ids)
        valid_ids = [
            pc.if_else(is_lossless, ids, pa.scalar([], _ID_LIST_TYPE))
            for ids in ids_per_tokenizer
        ]
        return pa.StructArray.from_arrays(valid_ids, ["a", "b"])


def _load_byte_level_tokenizer(content: bytes) -> _ByteTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The model's internal cache outlives it, so a reused worker would leak memory on every job.
    tokenizer.model._resize_cache(0)

    # Vocabulary entries store printable bytes as is and map the rest, in order, to U+0100 onwards.
    printable = list(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)).difference(printable)), 0x100)
    )
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        entry.translate(codepoint_to_byte).encode("latin-1", "replace")
        for entry in entries
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _ByteTokenizer(encode, pa.array(token_bytes))


def _load_sentencepiece_tokenizer(content: bytes) -> _ByteTokenizer:
    model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX_PROTO)

    def token_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("▁", " ").encode()

    token_bytes = pa.array(
        map(token_to_bytes, range(model.get_piece_size())), pa.binary()
    )
    return _ByteTokenizer(lambda texts: model.encode(texts, num_threads=1), token_bytes)
