"""Streams over a stored backlog in micro-batches of bounded size.

The source hands out ranges of offsets, at most so many per queue partition and
micro-batch, whatever the others have left. Spark then reads the records of these
ranges from the archive, with filters around the ranges, so that it skips the files
and row groups outside them. Replays cut the archive in the same way at the
borders of its own batches.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from reelpulse.streaming.sources import BATCH_INTERVAL_SECONDS, RECORDS_PER_SECOND_PER_PARTITION

# Records of one micro-batch of a replay. It is cached while the tasks run.
REPLAYED_RECORDS = 50_000_000
# Filters that choose the files of a micro-batch. Up to so many ranges, each has its own.
MOST_FILTERS = 32
RANGE_SCHEMA = "topic string, partition int, fromOffset bigint, untilOffset bigint"


class OffsetRanges(DataSource):
    """Options: ``starts`` and ``ends`` as JSON (topic: partition: offset), and ``most`` offsets per partition."""

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return RANGE_SCHEMA

    def streamReader(self, schema) -> "OffsetRangeReader":
        return OffsetRangeReader(json.loads(self.options["starts"]), json.loads(self.options["ends"]),
                                 int(self.options["most"]))


class OffsetRangeReader(DataSourceStreamReader):
    def __init__(self, starts: dict, ends: dict, most: int):
        self.starts, self.ends, self.most = starts, ends, most
        self.position = starts

    def initialOffset(self) -> dict:
        return self.starts

    def latestOffset(self) -> dict:
        return {topic: {partition: max(at, min(at + self.most, self.ends.get(topic, {}).get(partition, at)))
                        for partition, at in own.items()} for topic, own in self.position.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges = [(topic, int(partition), start[topic][partition], until)
                  for topic, own in end.items() for partition, until in own.items() if until != start[topic][partition]]
        if any(first > until for _, _, first, until in ranges):
            raise ValueError("the checkpoint is ahead of the start positions; use a new checkpoint folder")
        self.position = end
        return [InputPartition(ranges)] if ranges else []

    def read(self, partition: InputPartition):
        yield from partition.value


def _nested(rows: DataFrame, offset: str) -> str:
    """Offsets per topic and partition as JSON; one row per queue partition is collected."""
    found: dict[str, dict[str, int]] = {}
    for row in rows.select("topic", "partition", offset).collect():
        found.setdefault(row["topic"], {})[str(int(row["partition"]))] = row[offset]
    return json.dumps(found)


def _range_stream(spark: SparkSession, positions: DataFrame, most: int) -> DataFrame:
    spark.dataSource.register(OffsetRanges)
    return (spark.readStream.format("offset_ranges").option("starts", _nested(positions, "fromOffset"))
            .option("ends", _nested(positions, "untilOffset")).option("most", most).load())


def throttled_ranges(spark: SparkSession, positions: DataFrame, rate: int = RECORDS_PER_SECOND_PER_PARTITION,
                     interval_seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """A stream of the ranges to read, with at most ``rate * interval_seconds`` offsets of a partition per micro-batch.

    ``positions`` has one row per queue partition: ``topic``, ``partition``,
    ``fromOffset`` to start at and ``untilOffset`` to stop before. Every start of
    the stream needs a new checkpoint, as the positions tell where to go on.
    """
    return _range_stream(spark, positions, rate * interval_seconds)


def records_in(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """The archived records of one micro-batch of ranges.

    A queue may have thousands of partitions, so their ranges are joined. Files
    are skipped by a few filters, each of which spans neighbouring ranges.
    """
    found = sorted(ranges.select("topic", "partition", "fromOffset", "untilOffset").collect())
    if not found:
        return log.where(F.lit(False))
    size = -(-len(found) // MOST_FILTERS)
    spans = []
    for at in range(0, len(found), size):
        topics, partitions, first, until = zip(*found[at:at + size])
        spans.append(F.col("topic").between(topics[0], topics[-1])
                     & F.col("partition").between(min(partitions), max(partitions))
                     & (F.col("offset") >= min(first)) & (F.col("offset") < max(until)))
    # one row per queue partition, so it can be broadcast
    known = F.broadcast(log.sparkSession.createDataFrame(found, "_topic string, _partition int, _from long, _until long"))
    return log.where(reduce(Column.__or__, spans)).join(
        known, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
        & (F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_until")), "left_semi")


def batch_ranges(spark: SparkSession, log: DataFrame, most_records: int = REPLAYED_RECORDS) -> DataFrame:
    """A stream of runs of archived batches that hold about ``most_records`` records each."""
    found = log.agg(F.count(F.lit(1)).alias("records"), F.min("batch_id").alias("fromOffset"),
                    (F.max("batch_id") + 1).alias("untilOffset")).first()
    records, first, until = found
    span = 0 if first is None else until - first
    positions = spark.createDataFrame([("batches", 0, first or 0, until or 0)], RANGE_SCHEMA)
    return _range_stream(spark, positions, max(1, -(-span * most_records // max(records, 1))))


def batches_in(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """The archived records of one run of batches."""
    row = ranges.first()
    return log.where(F.lit(False) if row is None else F.col("batch_id").between(row["fromOffset"], row["untilOffset"] - 1))
