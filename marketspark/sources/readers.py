"""Batch and streaming readers for declared tables and the Kafka tick topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketspark.functions.times import instant_to_utc
from marketspark.sources.files import is_file
from marketspark.sources.table import Table

# Approximate micro-batch size limits, so a backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 1024**3
MAX_MESSAGES_PER_BATCH = 500_000_000

# A Kafka message's seq is offset * MAX_SHARDS + partition, so partition IDs must be below this.
MAX_SHARDS = 1 << 16


def read_files(
    spark: SparkSession, table: Table, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV (with header) files using the schema of `table`."""
    return spark.read.load(
        location, format=file_format, schema=table.columns, header=True
    )


def stream_files(
    spark: SparkSession,
    table: Table,
    location: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files. The streaming counterpart of `read_files`."""
    if is_file(spark, location):
        # The file source only accepts directories and globs, so express a single file as a glob.
        directory, separator, name = location.rpartition("/")
        location = f"{directory}{separator}{{{name}}}"
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    return spark.readStream.load(
        location, format=file_format, schema=table.columns, header=True, **rate_limit
    )


def stream_tick_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream tick messages from a topic's earliest offset. Requires Spark's Kafka connector."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", MAX_MESSAGES_PER_BATCH)
        .load()
    )
    return messages_from_kafka(records)


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the tick message schema.

    Producers key messages by symbol, so each symbol stays in one partition and its offsets
    reflect arrival order.
    """
    return records.select(
        (col("offset") * MAX_SHARDS + col("partition")).alias("seq"),
        col("partition").alias("shard"),
        instant_to_utc("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )
