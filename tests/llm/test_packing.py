import math
import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketspark.llm.packing import (
    assemble_sequences,
    pack_documents,
    sum_of_squares_packing,
)
from marketspark.llm.queries import default_tokenizer
from marketspark.llm.tokenization import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose


def reference_packing(sizes: list[int], capacity: int) -> list[int]:
    """Return each item's offset, recomputing the sum of squares for every candidate bin."""
    gaps, offsets = [], []
    for size in sizes:
        candidates = sorted({gap for gap in gaps if gap >= size})
        if not candidates or len(gaps) < math.ceil(sum(sizes) / capacity):
            candidates.append(capacity)
        gap_counts = [
            Counter(gaps) - Counter([gap]) + Counter([gap - size]) for gap in candidates
        ]
        costs = [
            sum(n * n for gap, n in counts.items() if gap) for counts in gap_counts
        ]
        best = costs.index(min(costs))
        gaps = list(gap_counts[best].elements())
        offsets.append(capacity - candidates[best])
    return offsets


@pytest.mark.parametrize("seed", range(5))
def test_packing_minimises_sum_of_squares_for_each_item(seed):
    sizes = np.random.default_rng(seed).integers(1, 21, 200)
    assert sum_of_squares_packing(sizes, 20)[1].tolist() == reference_packing(
        sizes.tolist(), 20
    )


def test_packing_bin_count_is_near_optimal():
    sizes = np.random.default_rng(1).lognormal(6.3, 1, 5_000).astype(int) % 4096 + 1
    bins, _ = sum_of_squares_packing(np.sort(sizes)[::-1], 4096)
    assert bins.max() + 1 <= 1.002 * math.ceil(sizes.sum() / 4096)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer(vocabulary):
    path = Path(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = Random(1)
    fragments = [
        *"aB Σ İ'sß1.\n\t\x1c\x85\u00a0\u0301\u0344\u2028😀漢\x00  ",
        "<|endoftext|>",
        "e\u0301",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = TextEncoder(path.read_text("utf-8")).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.mark.parametrize("max_words", [0, 7, 10_000])
def test_encoder_ids_are_independent_of_word_cache_size(max_words):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rng = Random(3)
    encoder = TextEncoder(tokenizer.to_str(), max_words)
    word_pool = prose(rng, 60).split()
    for n_words in (5, 0, 40, 1, 40, 200, 3):
        texts = [" ".join(rng.choices(word_pool, k=n_words)) for _ in range(3)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = Random(2), 64
    texts = [prose(rng, rng.randint(1, 40)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(rng, 5_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    pieces_df = pack_documents(
        create_documents_df(spark, rows), default_tokenizer(), 1, capacity, 20_000
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, ids[start : start + capacity].tobytes()] += 1

    def read_piece(piece) -> bytes:
        return sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]

    assert (
        Counter(
            (p.doc_id, p.piece, p.start, read_piece(p)) for p in pieces_df.collect()
        )
        == expected
    )
    assert max(map(len, sequences.values())) == 4 * capacity


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        create_documents_df(spark, []), default_tokenizer(), 1
    ).isEmpty()
