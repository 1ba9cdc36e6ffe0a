"""Idempotent consumption of the tick topic, which may redeliver a message at any time.

Each consumer records the seq of every processed message in a ledger table, committed atomically
with its other changes. A batch only reads the hour partitions and seq range it spans, so the
deduplication check scales with batch size while remaining exact for redeliveries of any age.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.times import micros_between
from marketspark.operators.messages import deduplicate_messages
from marketspark.session import tallied
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table, partition_by_hour
from marketspark.streaming.target import MicroBatch, StreamTarget

type Updates = Callable[[DataFrame], Mapping[Table, DataFrame]]


def get_ledger_table(consumer: str) -> Table:
    """Return the table that tracks the messages `consumer` has processed."""
    columns = "seq bigint, received_at timestamp_ntz"
    return Table(f"{consumer}_ledger", columns, slot=partition_by_hour("received_at"))


def read_processed_seqs(
    store: TableStore, ledger: Table, messages: DataFrame
) -> DataFrame:
    """Read the processed `seq` values within the hours and seq range spanned by `messages`."""
    if not store.holds(ledger):
        return store.read(ledger).select("seq")
    aggregates = collect_set(ledger.partition()), F.min("seq"), F.max("seq")
    hours, min_seq, max_seq = messages.agg(*aggregates).first()
    return (
        store.read(ledger, hours)
        .filter(col("seq").between(min_seq, max_seq))
        .select("seq")
    )


def consume_messages(
    messages: DataFrame,
    target: StreamTarget,
    consumer: str,
    build_updates: Updates,
    with_redelivered: bool = False,
) -> StreamingQuery:
    """Start a query that deduplicates each batch and upserts the output of `build_updates`.

    Messages that `consumer` processed in an earlier batch are dropped or, if `with_redelivered`
    is set, passed through with `is_new` false. Metrics are collected in the same pass that parses
    the batch: the counts of new messages `accepted` and `rejected`, and the `max_lag` of accepted
    messages in microseconds.
    """
    ledger = get_ledger_table(consumer)
    is_new = col("is_new")
    is_accepted = is_new & isnull("reason")
    aggregates = {
        "accepted": count_if(is_accepted),
        "rejected": count_if(is_new & ~is_accepted),
        "max_lag": F.max(
            when(is_accepted, micros_between("event_time", "received_at"))
        ),
    }

    def process_batch(batch: MicroBatch) -> None:
        processed_df = read_processed_seqs(batch.store, ledger, batch.rows).withColumn(
            "is_new", lit(False)
        )
        flagged_df = (
            deduplicate_messages(batch.rows)
            .join(processed_df, "seq", "left")
            .fillna(True, "is_new")
        )
        with tallied(flagged_df, **aggregates) as (batch_df, metrics):
            new_df = batch_df.filter(is_new)
            batch.upsert(
                {
                    **build_updates(batch_df if with_redelivered else new_df),
                    ledger: new_df,
                },
                metrics,
            )

    return target.start(messages.drop("message_key"), process_batch)
