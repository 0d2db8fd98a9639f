"""Streaming sources of queue records and their intake limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.schemas import EVENT_LOG_SCHEMA

# Intake cap per queue partition and the micro-batch interval.
RECORDS_PER_SECOND_PER_PARTITION = 1_000
BATCH_INTERVAL_SECONDS = 10


def max_records_per_batch(partitions: int, rate: int = RECORDS_PER_SECOND_PER_PARTITION,
                          interval_seconds: int = BATCH_INTERVAL_SECONDS) -> int:
    """The total records a micro-batch may take: rate x interval x partitions."""
    return rate * interval_seconds * partitions


def archive_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived queue records in ``folder`` as a stream, with an explicit schema.

    Files are picked up in arrival order; ``max_files_per_trigger`` bounds
    how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def queue_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str | None = None, partitions: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Records of the subscribed queue topics as ``topic, partition, offset, key, value, ts``.

    ``starting_offsets`` is the JSON of a saved ledger (see
    ``streaming.ledger.starting_offsets``) or ``latest``; a checkpoint, once it
    exists, takes precedence. Records that expired before they were read stop the
    query; pass ``failOnDataLoss`` in ``options`` to go on without them. With ``partitions`` the intake is capped at
    1,000 records per second per partition over a 10 s interval.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets or "latest"))
    if partitions:
        reader = reader.option("maxOffsetsPerTrigger", max_records_per_batch(partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )
