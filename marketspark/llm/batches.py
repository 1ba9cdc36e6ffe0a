"""Helpers for running NumPy code over a text column in batches of a few megabytes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, lit, struct

BATCH_BYTES = 4 * 1024**2
MAX_BUFFERED_VECTORS = 16


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not retain it across tasks.

    Arrow has its own memory pool, while NumPy and the tokenizer allocate from the libc heap.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Group whole texts into slices. Only a slice's last text can push it over `max_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains at most roughly `max_bytes` of `text`."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
            release_memory()


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(result_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            batch_fn(texts[row_slice])
            for row_slice in _slice_by_bytes(texts, max_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return map_texts_udf((col(text) if isinstance(text, str) else text).cast("string"))


def aggregate_bucket_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
    n_buckets: int,
) -> dict[str, np.ndarray]:
    """Sum, by name, the count vectors of length `n_buckets` that `count_fn` returns per batch.

    Each task pre-aggregates its own vectors. The amount of data collected to the driver depends on
    the number of names and buckets, not on the number of rows.
    """

    def flush_totals(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            name, vector = totals.popitem()
            nonzero_buckets = np.flatnonzero(vector)
            names = pa.repeat(name, len(nonzero_buckets))
            yield pa.record_batch(
                {"name": names, "bucket": nonzero_buckets, "n": vector[nonzero_buckets]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in split_text_batches(batches):
            for name, vector in count_fn(batch):
                totals[name] = totals.get(name, 0) + vector.astype(np.int64)
                if len(totals) > MAX_BUFFERED_VECTORS:
                    yield from flush_totals(totals)
        yield from flush_totals(totals)

    sums = (
        df.mapInArrow(aggregate_partition, "name string, bucket bigint, n bigint")
        .groupBy("name", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("name")
        .agg(collect_list(struct("bucket", "n")).alias("counts"))
        .toArrow()
    )
    vectors = {}
    for name, counts in zip(sums["name"].to_pylist(), sums["counts"]):
        bucket_ids, bucket_counts = (
            field.to_numpy() for field in counts.values.flatten()
        )
        vectors[name] = np.bincount(bucket_ids, bucket_counts, n_buckets)
    return vectors
