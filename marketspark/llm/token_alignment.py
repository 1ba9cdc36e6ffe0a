"""Align two tokenizers' output for the same texts, to transfer labels or logits between models.

A shared boundary is a byte offset where both tokenizers end a token, and the tokens between two
shared boundaries form a group. Any byte range yields a `Fragment`, and merging fragments is
associative. Very long documents are therefore tokenized in chunks across many tasks, and their
fragments are merged by a tree reduction with one shuffle stage per level.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketspark.llm.batches import (
    select_id_and_text,
    release_memory,
    split_text_batches,
)
from marketspark.llm.tokenization import broadcast_encoder
from marketspark.llm.tokenizer_pair import (
    TokenizerPair,
    Tokens,
    read_tokenizer_definitions,
)
from marketspark.llm.words import to_list_array
from marketspark.session import checkpoint_to_shared_dir, new_run_dir

CHUNK_BYTES = 32 * 1024
FAN_IN = 16

# Token ids and group sizes are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 2 * 1024**2
# The data compresses well, so use small row groups to limit how much a reader decompresses at once.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 1024**2)}

_CHUNK_KEY_SCHEMA = "doc_id bigint, row_no bigint, chunk bigint"
_CHUNKS_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, depth int, text string, start bigint, end bigint"
)
_FRAGMENTS_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"
)

_TokenizerPairProvider = Callable[[], TokenizerPair]


class Fragment(NamedTuple):
    """The tokens that end within a byte range, and their group sizes.

    The first entry of each sizes array counts the open prefix: the tokens up to the first shared
    boundary, whose group may have started in an earlier range. The last entry counts the open
    suffix after the last boundary, and the entries in between count complete groups. A range with
    no shared boundary has a single entry that is both prefix and suffix.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens, start: int, end: int) -> Self:
        """Build the fragment for bytes `start` to `end`. An empty range gives the merge identity."""
        end_counts = np.zeros(end - start + 1, np.uint8)
        range_tokens = []
        for tokens in (a, b):
            first, last = tokens.ends.searchsorted((start, end), "right")
            range_tokens.append(
                Tokens(tokens.ids[first:last], tokens.ends[first:last] - start)
            )
            end_counts[range_tokens[-1].ends] += 1
        sizes = []
        for ids, ends in range_tokens:
            group_offsets = np.concatenate(
                ([0], np.flatnonzero(end_counts[ends] == 2) + 1, [len(ids)])
            )
            sizes.append(group_offsets[1:] - group_offsets[:-1])
        return cls(range_tokens[0].ids, range_tokens[1].ids, *sizes)

    def then(self, other: Self) -> Self:
        """Merge with the next range's fragment, combining this open suffix with its open prefix."""

        def merge_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.concatenate((left[:-1], left[-1:] + right[:1], right[1:]))

        return Fragment(
            np.concatenate((self.a_ids, other.a_ids)),
            np.concatenate((self.b_ids, other.b_ids)),
            merge_sizes(self.a_sizes, other.a_sizes),
            merge_sizes(self.b_sizes, other.b_sizes),
        )


class AlignedGroups(NamedTuple):
    """A whole document's token ids, and the number of tokens in each consecutive group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def links(self) -> np.ndarray:
        """Return each group's last A token and last B token, packed as `a_id << 32 | b_id`."""
        a_ids = self.a_ids[self.a_sizes.cumsum(dtype=np.int64) - 1]
        return (
            a_ids.astype(np.int64) << 32
            | self.b_ids[self.b_sizes.cumsum(dtype=np.int64) - 1]
        )


def align_tokens(
    documents: DataFrame,
    a_file: str,
    b_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each row's `doc_id` and four `AlignedGroups` arrays as binary `TOKEN_DTYPE` columns.

    Both tokenizers encode the text with a leading space and treat special-token strings as plain
    text. A text has no tokens if it is null or empty, or if it does not round-trip through both
    tokenizers. Duplicate rows and null ids are aligned like any others, and empty input gives
    empty output. `chunk_bytes` and `fan_in` tune how long texts are processed and never affect
    the result.

    The result is written to the shared directory, so it can be reread without tokenizing again.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "chunks take at least one byte, and are composed at least two at a time"
        )
    spark = documents.sparkSession
    pair = broadcast_encoder(
        spark, read_tokenizer_definitions(a_file, b_file), TokenizerPair
    )
    to_fragments = partial(_tokenize_chunks, pair)

    text = col("text")
    texts_df = select_id_and_text(documents).withColumn("text", concat(lit(" "), text))
    is_long = octet_length(text) > chunk_bytes
    end = when(text != " ", octet_length(text)).otherwise(0)
    zero_columns = dict.fromkeys(("row_no", "chunk", "start"), lit(0).cast("bigint"))
    short_df = texts_df.where(~is_long).withColumns(zero_columns | {"end": end})

    long_df = texts_df.where(is_long).withColumn(
        "row_no", monotonically_increasing_id()
    )
    chunks_df = checkpoint_to_shared_dir(
        long_df.mapInArrow(
            partial(_split_into_chunks, pair, chunk_bytes, fan_in), _CHUNKS_SCHEMA
        )
    )
    # Each document enters the tree reduction at the depth that its chunk count requires.
    merged_df = chunks_df.limit(0).mapInArrow(to_fragments, _FRAGMENTS_SCHEMA)
    for depth in range(chunks_df.agg(F.max("depth")).first()[0] or 0, 0, -1):
        leaves_df = chunks_df.where(col("depth") == depth).repartition(
            "row_no", "chunk"
        )
        level_df = merged_df.union(
            leaves_df.mapInArrow(to_fragments, _FRAGMENTS_SCHEMA)
        )
        siblings_df = level_df.withColumn("parent", expr(f"chunk div {fan_in}"))
        merged_df = siblings_df.groupBy("row_no", "parent").applyInArrow(
            _merge_fragments, _FRAGMENTS_SCHEMA
        )

    # A whole text starts and ends on a shared boundary, so its prefix is a complete group and its
    # empty suffix can be dropped.
    trimmed_sizes = {
        name: expr(f"left({name}, length({name}) - {TOKEN_DTYPE.itemsize})")
        for name in AlignedGroups._fields[2:]
    }
    roots_df = (
        short_df.mapInArrow(to_fragments, _FRAGMENTS_SCHEMA)
        .union(merged_df)
        .withColumns(trimmed_sizes)
    )
    aligned_df = roots_df.select(
        "doc_id",
        *(coalesce(name, lit(b"")).alias(name) for name in AlignedGroups._fields),
    )
    output_path = new_run_dir(spark, "alignment")
    aligned_df.write.options(**_PARQUET_OPTIONS).parquet(output_path)
    return spark.read.schema(aligned_df.schema).parquet(output_path)


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return the vocabulary mapping: each linked (`a_id`, `b_id`) pair and its `count`.

    Two tokens are linked when they end at the same byte. One is then a suffix of the other, so the
    row count is bounded by the vocabularies' size in bytes, regardless of corpus size.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = np.concatenate(
                [
                    groups.links()
                    for groups in _decode_rows(AlignedGroups, batch.columns)
                ]
            )
            pairs, counts = np.unique(links, return_counts=True)
            yield pa.record_batch(
                {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "n": counts}
            )
            release_memory()

    partial_counts_df = aligned_df.select(*AlignedGroups._fields).mapInArrow(
        count_links, "a_id long, b_id long, n long"
    )
    return partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("n").alias("count"))


def link_agreement(counts_df: DataFrame) -> Column:
    """Return a struct column scoring an aligned row's links against a `link_counts` result.

    `n_links` is the row's number of links, `n_best` is how many of them have the highest count for
    their B token (ties included), and `count_sum` is the sum of all the links' counts. Unseen pairs
    have a count of 0.

    The counts are broadcast, which is safe because their size is bounded by the vocabularies.
    """
    table = counts_df.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    a_ids, b_ids, counts = (
        table[name].to_numpy() for name in ("a_id", "b_id", "count")
    )
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    # Append a sentinel larger than any pair so that `searchsorted` always returns a valid index.
    sorted_pairs = np.append(a_ids << 32 | b_ids, np.iinfo(np.int64).max)
    broadcast_lookup = counts_df.sparkSession.sparkContext.broadcast(
        (sorted_pairs, counts == max_counts[b_ids], counts)
    )

    def compute_agreement(groups: AlignedGroups) -> tuple[int, int, int]:
        (pairs, is_best, pair_counts), links = broadcast_lookup.value, groups.links()
        indices = pairs.searchsorted(links)
        indices = indices[pairs[indices] == links]
        return len(links), is_best[indices].sum(), pair_counts[indices].sum()

    field_names = ("n_links", "n_best", "count_sum")
    return _map_groups(
        compute_agreement, pa.struct(dict.fromkeys(field_names, pa.int64()))
    )


def format_aligned_groups() -> Column:
    """Format an aligned row's groups as a string of decimal ids, such as `a1,a2|b1;a3|b2,b3`."""
    return _map_groups(_format_groups, pa.string())


def _format_groups(groups: AlignedGroups) -> str:
    def join_values(
        values: pa.Array, sizes: np.ndarray | list[int], separator: str
    ) -> pa.Array:
        return pc.binary_join(to_list_array(values.cast(pa.string()), sizes), separator)

    a_strings = join_values(pa.array(groups.a_ids), groups.a_sizes, ",")
    b_strings = join_values(pa.array(groups.b_ids), groups.b_sizes, ",")
    group_strings = pc.binary_join_element_wise(a_strings, b_strings, "|")
    return join_values(group_strings, [len(group_strings)], ";")[0].as_py()


def _map_groups(
    func: Callable[[AlignedGroups], object], result_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def map_rows(*columns: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            map(func, _decode_rows(AlignedGroups, columns)),
            result_type,
            size=len(columns[0]),
        )

    return map_rows(*AlignedGroups._fields)


def _decode_rows[R](
    row_type: Callable[..., R], columns: Iterable[pa.Array]
) -> Iterator[R | None]:
    """Deserialize each row of the binary columns into a `row_type` of arrays, or None if null."""
    for values in zip(*columns):
        arrays = (np.frombuffer(value.as_buffer(), TOKEN_DTYPE) for value in values)
        yield row_type(*arrays) if values[0].is_valid else None


def _fragments_to_columns(fragments: list[Fragment | None]) -> dict[str, pa.Array]:
    return {
        name: pa.array(
            [
                fragment and fragment[i].astype(TOKEN_DTYPE).tobytes()
                for fragment in fragments
            ],
            pa.binary(),
        )
        for i, name in enumerate(Fragment._fields)
    }


def _split_into_chunks(
    pair: _TokenizerPairProvider,
    chunk_bytes: int,
    fan_in: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each text into ranges of `chunk_bytes`, with enough context to tokenize them exactly.

    A span that is longer than a chunk and has no safe split point stays within one range.
    """
    for batch in split_text_batches(batches, _BATCH_BYTES):
        for doc_id, text, row_no in zip(
            batch["doc_id"], batch["text"], batch["row_no"]
        ):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            split_points = np.concatenate(([0], pair().cuts(data), [len(data)]))
            offsets = np.append(np.arange(0, len(data), chunk_bytes), len(data))
            prev_splits = split_points[split_points.searchsorted(offsets, "right") - 1]
            next_splits = split_points[split_points.searchsorted(offsets)]
            is_valid = next_splits - prev_splits <= chunk_bytes
            offsets, prev_splits, next_splits = (
                offsets[is_valid],
                prev_splits[is_valid],
                next_splits[is_valid],
            )
            n_chunks, depth = len(offsets) - 1, 1
            while fan_in**depth < n_chunks:
                depth += 1
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(doc_id, n_chunks),
                    "row_no": pa.repeat(row_no, n_chunks),
                    "chunk": np.arange(n_chunks),
                    "depth": np.full(n_chunks, depth, np.int32),
                    "text": [
                        data[start:end].tobytes().decode()
                        for start, end in zip(prev_splits, next_splits[1:])
                    ],
                    "start": offsets[:-1] - prev_splits[:-1],
                    "end": offsets[1:] - prev_splits[:-1],
                }
            )


def _tokenize_chunks(
    pair: _TokenizerPairProvider, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each chunk into a fragment, or nulls if its text does not round-trip."""
    for batch in split_text_batches(chunks, _BATCH_BYTES):
        byte_ranges = zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        encoded = zip(pair().encode(batch["text"]), byte_ranges)
        fragment_columns = _fragments_to_columns(
            [
                tokens and Fragment.of(*tokens, *byte_range)
                for tokens, byte_range in encoded
            ]
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "row_no", "chunk")}
            | fragment_columns
        )


def _merge_fragments(siblings: pa.Table) -> pa.Table:
    """Merge adjacent fragments into their parent, which is null if any of them is null."""
    siblings = siblings.sort_by("chunk")
    fragments = list(_decode_rows(Fragment, siblings.select(Fragment._fields).columns))
    parent = reduce(Fragment.then, fragments) if all(fragments) else None
    parent_key = siblings.select(["doc_id", "row_no", "parent"])[:1].rename_columns(
        {"parent": "chunk"}
    )
    return pa.table(
        dict(zip(parent_key.column_names, parent_key.columns))
        | _fragments_to_columns([parent])
    )
