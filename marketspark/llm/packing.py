"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
so as to minimize the sum of N(g) squared (Csirik et al., "On the sum-of-squares algorithm for bin
packing", 2006). This keeps gaps of every size available, so most sequences end up exactly full.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently,
longest piece first. A group fills thousands of sequences and leaves about one partially filled.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketspark.llm.batches import (
    select_id_and_text,
    release_memory,
    split_text_batches,
)
from marketspark.llm.tokenization import broadcast_encoder
from marketspark.llm.words import lengths_to_offsets, positions_in_segments

GROUP_BYTES = 16 * 1024**2
# Added to each row's text size to bound the row count of groups with very short texts.
_ROW_OVERHEAD_BYTES = 64
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack into sequences of `capacity` tokens.

    Only documents that exceed `capacity` are split, into full-length pieces and a remainder.
    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length`, `ids` (little-endian uint32), `sequence_id` and `offset` (token offset in
    the sequence).

    Null text is treated as empty and yields only `end_id`. Duplicate rows and null ids are packed
    like any other row. Ties in piece length are broken by id, so the output is deterministic.
    """
    documents_df = select_id_and_text(documents_df)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_encoder = broadcast_encoder(documents_df.sparkSession, tokenizer_json)
    total_bytes = (
        documents_df.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    n_groups = math.ceil(total_bytes / group_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids, lengths = get_encoder().encode(batch["text"])
            token_ids = np.insert(token_ids, lengths_to_offsets(lengths)[1:], end_id)
            yield _split_into_pieces(batch["doc_id"], token_ids, lengths + 1, capacity)

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        release_memory()
        bin_ids, offsets = sum_of_squares_packing(group["length"].to_numpy(), capacity)
        return (
            group.drop_columns("group")
            .append_column(
                "sequence_id", [bin_ids * n_groups + group["group"][0].as_py()]
            )
            .append_column("offset", [offsets])
        )

    return (
        documents_df.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("group", pmod(xxhash64("doc_id", "piece", "ids"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
        )
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def sum_of_squares_packing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin id and offset within the bin.

    The standard algorithm keeps opening bins to maintain a range of gaps even when few items
    remain. To avoid this, once the bin count reaches the lower bound for the total size, a new bin
    is opened only if the item fits nowhere else. Ties go to the tightest fit.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing a bin from each gap. A new bin has gap `capacity`.
    penalty = 4 * len(sizes) + 8
    removal_cost = np.full(capacity + 1, 2 * penalty, np.int32)
    # Change in the sum of squares from adding a bin to each gap. Full bins are not counted.
    insertion_cost = np.ones(capacity + 1, np.int32)
    insertion_cost[0] = 0

    n_bins = 0
    min_bins = math.ceil(sizes.sum() / capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        removal_cost[capacity] = 0 if n_bins < min_bins else penalty
        new_gap = int(
            (removal_cost[size:] + insertion_cost[: capacity + 1 - size]).argmin()
        )
        old_gap = new_gap + size
        if old_gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[old_gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[gap])
            removal_cost[gap] = 1 - 2 * count if count else 2 * penalty
            insertion_cost[gap] = 2 * count + 1
        bin_ids[i], offsets[i] = bin_id, capacity - old_gap
    return bin_ids, offsets


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // capacity)
    rows = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = positions_in_segments(n_pieces)
    sizes = np.minimum(lengths[rows] - piece_indices * capacity, capacity)
    little_endian = token_ids.astype("<u4", copy=False)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(sizes)),
        pa.py_buffer(little_endian),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": sizes,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
                pa.binary()
            ),
        }
    )
