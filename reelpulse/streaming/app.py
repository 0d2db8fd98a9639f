"""The streaming application: enrich each micro-batch once, feed the tasks, save offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.operators.decode import decode_events
from reelpulse.operators.enrich import enrich_events
from reelpulse.sources import fs
from reelpulse.sources.store import SEED, positions_of
from reelpulse.sources.tables import spread_for_cpu, spread_part_for_cpu
from reelpulse.streaming.dimensions import DimensionCache
from reelpulse.streaming.ledger import OffsetLedger
from reelpulse.streaming.tasks import Task

# The columns that the app itself needs to save positions and to leave out stored records.
POSITION_COLUMNS = ("topic", "partition", "offset", "batch_id")
_PASSTHROUGH = ("topic", "partition", "offset", "batch_id", "ts")


class StreamingApp:
    """One streaming query over queue records running ``tasks`` per micro-batch.

    The records may carry the archived ``batch_id``; records straight from the
    queue get the stream's own batch id. ``keep_raw`` keeps the payload text in
    the cached batch for tasks that need fields outside the typed decode. Each
    micro-batch is decoded and enriched once, persisted, given to every task in
    order, and only then is the offset ledger saved. A task error fails the batch
    and the query, so no batch is skipped.

    A restart with the same checkpoint replays the last batch under its number,
    and tasks that have it skip it. A restart with a new checkpoint reads from the
    positions of the ledger; tasks that had stored more than the ledger tells
    then take only the records above the positions that they cover.

    A source may also stream where to find the records instead of the records;
    ``fetch`` then gets each micro-batch and returns its records.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, dimensions: DimensionCache,
                 tasks: list[Task], checkpoint: str, ledger: OffsetLedger | None = None,
                 now: int | None = None, tz: str = "UTC", trigger: dict | None = None,
                 keep_raw: bool = False, fetch: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.records = records
        self.dimensions = dimensions
        self.tasks = tasks
        self.checkpoint = checkpoint
        self.ledger = ledger
        self.now = now
        self.tz = tz
        self.trigger = trigger or {"processingTime": "10 seconds"}
        self.keep_raw = keep_raw or any(getattr(task, "needs_raw", False) for task in tasks)
        self.fetch = fetch
        self.batches_seen: list[int] = []
        self.first_number: int | None = None

    def _first_number(self) -> int:
        """Number that the tables know this checkpoint's batch 0 by.

        A stream counts its batches from 0 again with every new checkpoint, and
        tables skip the numbers they have. So a new checkpoint goes on after the
        highest number in any table, and keeps that start in its own folder.
        """
        kept = f"{self.checkpoint}/first-number"
        known = fs.child_dirs(self.spark, kept)
        if known:
            return int(known[0])
        logs = [owner.log for owner in (*self.tasks, self.ledger) if hasattr(owner, "log")]
        first = 1 + max((log.number() for log in logs if log.number() is not None), default=SEED)
        fs.write_marker(self.spark, f"{kept}/{first}/_SUCCESS")
        return first

    def _columns_read(self, enriched: DataFrame) -> DataFrame:
        """``enriched`` with the columns that some task reads, so that only these are worked out and cached."""
        read = [getattr(task, "columns_read", None) for task in self.tasks]
        if not read or None in read:
            return enriched
        return enriched.select(*dict.fromkeys([*POSITION_COLUMNS, *[name for names in read for name in names]]))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.first_number is None:
            self.first_number = self._first_number()
        batch_id += self.first_number
        batch = self.fetch(batch) if self.fetch else batch
        records = batch if "batch_id" in batch.columns else batch.withColumn("batch_id", F.lit(batch_id))
        records = spread_part_for_cpu(records) if self.fetch else spread_for_cpu(records)
        videos, n_videos, topics, n_topics = self.dimensions.current()
        decoded = decode_events(records, keep_raw=self.keep_raw, passthrough=_PASSTHROUGH)
        enriched = enrich_events(decoded, videos, topics, now=self.now, tz=self.tz,
                                 video_rows=n_videos, topic_rows=n_topics)
        enriched = self._columns_read(enriched).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            positions = positions_of(enriched)
            for task in self.tasks:
                log = getattr(task, "log", None)
                task.run(log.not_covered(enriched, positions) if log else enriched, batch_id, self.now, positions)
            if self.ledger is not None:
                self.ledger.save(enriched, batch_id)
            self.batches_seen.append(batch_id)
        finally:
            enriched.unpersist()

    def start(self, query_name: str | None = None) -> StreamingQuery:
        writer = (self.records.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint)
                  .trigger(**self.trigger))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def run_available(self) -> None:
        """Process everything available now, then stop (used for replays and tests)."""
        self.trigger = {"availableNow": True}
        query = self.start()
        query.awaitTermination()

    def run_backlog(self) -> None:
        """Like ``run_available``, in as many micro-batches as a capped source cuts the backlog into."""
        self.trigger = {"processingTime": "0 seconds"}
        query = self.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
