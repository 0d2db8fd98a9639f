"""The offset ledger: per queue partition, the range of the last batch processed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.archive import ledger_id
from reelpulse.schemas import OFFSETS_SCHEMA
from reelpulse.sources.store import SEED, CommitLog, LayeredTable


def batch_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): ``[fromOffset, untilOffset)`` of its last batch.

    Within one micro-batch several archived batches may arrive; the range is
    taken from the last ``batch_id`` holding records of the partition, and
    repeated records do not change it.
    """
    per_batch = records.groupBy("topic", "partition", "batch_id").agg(
        F.min("offset").alias("fromOffset"), (F.max("offset") + 1).alias("untilOffset"))
    last = per_batch.groupBy("topic", "partition").agg(
        F.max_by(F.struct("fromOffset", "untilOffset"), F.col("batch_id")).alias("r"))
    partition = F.col("partition").cast("bigint")
    return last.select(
        ledger_id(F.col("topic"), partition).alias("id"), "topic", partition.alias("partition"),
        F.col("r.fromOffset").alias("fromOffset"), F.col("r.untilOffset").alias("untilOffset"))


class OffsetLedger:
    """Saves partition ranges after all tasks of a batch have stored their rows."""

    name = "offsets"

    def __init__(self, log: CommitLog, root: str):
        self.log = log
        self.table = LayeredTable(log, root, self.name, OFFSETS_SCHEMA)

    @classmethod
    def create(cls, spark, root: str, seed: DataFrame | None = None) -> "OffsetLedger":
        """Open the ledger under ``root``; a new one starts with the rows of ``seed``."""
        ledger = cls(CommitLog(spark, f"{root.rstrip('/')}/{cls.name}"), root)
        if ledger.log.number() is None:
            rows = {} if seed is None else {cls.name: ledger.table.write(SEED, seed.withColumn(
                "partition", F.col("partition").cast("bigint")))}
            ledger.log.add(SEED, {}, rows)
        return ledger

    def save(self, records: DataFrame, batch_id: int) -> None:
        """Set the ranges of the partitions that the batch has records of; others keep theirs."""
        if not self.log.has(batch_id):
            self.log.add(batch_id, {}, {self.name: self.table.write(batch_id, batch_ranges(records))})

    def start_partitions(self, ends: DataFrame) -> None:
        """Give partitions without a saved row their present end as position.

        ``ends`` has ``topic``, ``partition`` and ``untilOffset``, one row for each
        partition of the subscribed topics. Without a row of its own, a partition
        that stays idle would start at a later end after the next restart, and
        what had arrived in between would be lost.
        """
        partition = F.col("partition").cast("bigint")
        rows = ends.select(ledger_id(F.col("topic"), partition).alias("id"), "topic", partition.alias("partition"),
                           F.col("untilOffset").alias("fromOffset"), "untilOffset")
        new = rows.join(self.read(), "id", "left_anti")
        number = self.log.number() + 1
        self.log.add(number, {}, {self.name: self.table.write(number, new)})

    def read(self) -> DataFrame:
        return self.table.read()


def starting_offsets(ledger: DataFrame, topics: list[str] | None = None,
                     partitions: dict[str, int] | None = None) -> str:
    """``startingOffsets`` for a queue source from saved ledger rows.

    Pass the subscribed ``topics`` to leave out others the ledger knows, and
    ``partitions`` (topic: number of partitions) to list every partition, as the
    source demands; those without a saved row start at the newest record (-1).
    If nothing is saved the stream starts at ``latest``. Only the ledger, one
    row per partition, is collected.
    """
    topics = topics or (list(partitions) if partitions else None)
    rows = ledger if not topics else ledger.where(F.col("topic").isin(list(topics)))
    saved: dict[str, dict[str, int]] = {}
    for row in rows.select("topic", "partition", "untilOffset").collect():
        saved.setdefault(row["topic"], {})[str(int(row["partition"]))] = int(row["untilOffset"])
    if not saved:
        return "latest"
    for topic, count in (partitions or {}).items():
        own = saved.setdefault(topic, {})
        for partition in range(count):
            own.setdefault(str(partition), -1)
    return json.dumps(saved)
