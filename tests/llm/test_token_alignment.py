import hashlib
import re
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from marketspark.llm import queries
from marketspark.llm.token_alignment import (
    Fragment,
    align_tokens,
    format_aligned_groups,
    link_counts,
)
from marketspark.llm.tokenizer_pair import TokenizerPair, read_tokenizer_definitions
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import values

TEXT_FRAGMENTS = [
    *"the It 's 'll ' . , ... _. ². !' 12 3.5 é ß à 漢字 😀".split(),
    *"<s> </s> <unk> <0x41> <|endoftext|>".split(),
    *" \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\ufffd",
    *[" ", " ", "  ", " " * 20, "\n\n"],
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=30).map("".join)


def get_default_tokenizers() -> list[str]:
    return [queries.default_tokenizer(name) for name in queries.ALIGNED_TOKENIZER_FILES]


@cache
def pair() -> TokenizerPair:
    return TokenizerPair(
        read_tokenizer_definitions(*get_default_tokenizers()), max_segments=50
    )


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_file, b_file = get_default_tokenizers()
    a_tokenizer = Tokenizer.from_file(a_file)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_file)


def reference_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return the aligned token groups from encoding the whole text with each tokenizer library."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = plain_tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if re.fullmatch("<0x..>", p)
            else p.replace("▁", " ").encode()
        )
        for p in map(b_tokenizer.id_to_piece, b_ids)
    ]
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    assert "".join(a_encoding.tokens) == byte_level.pre_tokenize_str(f" {text}")[0][0]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in pairwise(sorted(a_ends.keys() & b_ends.keys()))
    ]


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def as_lists(fragment: Fragment) -> list[list[int]]:
    return [array.tolist() for array in fragment]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_segment_encoding_matches_whole_text_encoding(texts):
    for text, tokens in zip(
        texts, pair().encode(pa.array([f" {text}" for text in texts]))
    ):
        expected = [sum(side, []) for side in zip(*reference_token_groups(text))]
        assert [side.ids.tolist() for side in tokens] == expected


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.data())
def test_fragment_composition_is_associative_for_any_split(text, data):
    (tokens,), size = pair().encode(pa.array([text])), len(text.encode())
    boundaries = [0, *sorted(data.draw(st.integers(0, size)) for _ in range(2)), size]
    x, y, z = (Fragment.of(*tokens, *span) for span in pairwise(boundaries))
    whole = Fragment.of(*tokens, 0, size)
    identity = Fragment.of(*tokens, 0, 0)
    assert as_lists(x.then(y).then(z)) == as_lists(x.then(y.then(z))) == as_lists(whole)
    assert as_lists(reduce(Fragment.then, [identity, y, identity])) == as_lists(y)


@pytest.fixture(scope="module")
def odd_rows():
    rng = Random(5)
    long_text = prose(rng, 900, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=120)) for _ in range(12)),
        *(
            " ",
            "a ▁ that cannot be told from a space",
            long_text,
            f"{long_text} ▁ {long_text}",
        ),
        f"{long_text} {'漢字' * 300} {long_text}",
    ]
    return [
        *enumerate(texts),
        (21, long_text),
        (None, long_text),
        (None, long_text[::-1]),
    ]


@pytest.mark.parametrize("chunk_bytes, fan_in", [(1 << 20, 16), (37, 8), (1, 200)])
def test_aligned_groups_are_independent_of_chunking(
    spark, odd_rows, chunk_bytes, fan_in
):
    aligned_df = align_tokens(
        create_documents_df(spark, odd_rows),
        *get_default_tokenizers(),
        chunk_bytes,
        fan_in,
    )
    expected = [(doc_id, reference_token_groups(text)) for doc_id, text in odd_rows]
    actual = values(
        aligned_df.select("doc_id", format_aligned_groups().alias("groups"))
    )
    assert Counter(actual) == Counter(
        (doc_id, serialize_groups(groups)) for doc_id, groups in expected
    )

    expected_links = Counter(
        (a[-1], b[-1]) for _, groups in expected for a, b in groups
    )
    assert values(link_counts(aligned_df)) == sorted(
        (*link, n) for link, n in expected_links.items()
    )


def reference_summaries(rows) -> list[tuple]:
    groups_by_doc = {doc_id: reference_token_groups(text) for doc_id, text in rows}
    counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(len(groups), len(groups)),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in groups_by_doc.items()
    ]


def test_sample_corpus_summaries_match_reference(spark, sample_market):
    rows = values(queries.read_table(spark, sample_market, "documents"), "doc_id text")
    assert values(
        queries.tokenizer_alignment(spark, sample_market)
    ) == reference_summaries(rows)


@pytest.mark.parametrize("texts", [[], [None, "", "▁"], ["12", "32", None]], ids=str)
def test_handles_empty_tables_empty_texts_and_tied_counts(spark, tmp_path, texts):
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    summaries_df = queries.tokenizer_alignment(spark, str(tmp_path))
    assert values(summaries_df) == reference_summaries(enumerate(texts))


def test_rejects_tokenizer_that_drops_bytes():
    with pytest.raises(ValueError, match="keep every byte"):
        TokenizerPair(
            read_tokenizer_definitions(
                queries.default_tokenizer(), get_default_tokenizers()[1]
            )
        )
