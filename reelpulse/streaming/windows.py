"""Streamed event-time reports: de-duplication, sliding windows, sessions, windowed plays.

Each query consumes queue records in micro-batches through ``foreachBatch``;
every batch appends a compact, pre-aggregated slice under its own batch folder
(replays overwrite the same folder), and the final result is read from the
accumulated slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import non_empty
from reelpulse.operators.decode import decode_events
from reelpulse.operators.sequences import gap_sessions, prefix_max_before
from reelpulse.sources import fs
from reelpulse.sources.tables import spread_for_cpu

_PREFIX = "batch="
_PASSTHROUGH = ("topic", "partition", "offset", "batch_id", "ts")


#: client times, in milliseconds, that can be shown as timestamps: years 1 to 9999, less a day
SHOWN_TIMES = (-62_135_510_400_000, 253_402_214_399_999)


class BatchSlices:
    """Per-batch output folders under one path; a batch counts once complete."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, before: int | None = None) -> list[str]:
        out = []
        for folder in fs.child_dirs(self.spark, self.path):
            if folder.startswith(_PREFIX) and fs.exists(self.spark, f"{self.path}/{folder}/_SUCCESS"):
                if before is None or int(folder[len(_PREFIX):]) < before:
                    out.append(f"{self.path}/{folder}")
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.path}/{_PREFIX}{batch_id:019d}/_SUCCESS")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/{_PREFIX}{batch_id:019d}")

    def read(self, before: int | None = None) -> DataFrame:
        folders = self._folders(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def run_record_stream(records: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed every available micro-batch of ``records`` to ``handle`` and stop."""
    query = (records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _decoded(batch: DataFrame) -> DataFrame:
    return decode_events(spread_for_cpu(batch), passthrough=_PASSTHROUGH)


# First arrivals of each distinct payload ------------------------------------

_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()), T.StructField("payload_hash", T.StringType()),
])


class FirstArrivals:
    """Keeps the earliest record, by (ts, topic, partition, offset), of every distinct payload.

    Payloads are compared byte for byte through their SHA-256, which keys the
    de-duplication without carrying payload text through the joins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.slices = BatchSlices(spark, f"{root}/first_arrivals", _RECORD_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.slices.is_committed(batch_id):
            return
        rows = batch.where(non_empty(F.col("value"))).withColumn("payload_hash", F.sha2(F.col("value"), 256))
        record = F.struct(*[F.col(c) for c in ("topic", "partition", "offset", "key", "value", "ts", "batch_id")])
        first = rows.groupBy("payload_hash").agg(
            F.min_by(record, F.struct("ts", "topic", "partition", "offset")).alias("r"))
        seen = self.slices.read(before=batch_id).select("payload_hash")
        new = first.join(seen, "payload_hash", "left_anti").select("r.*", "payload_hash")
        self.slices.write(batch_id, new)

    def result(self) -> DataFrame:
        return self.slices.read().drop("payload_hash")


# Distinct devices in sliding windows by arrival time -------------------------

_SLIDING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("uuid", T.StringType()), T.StructField("events", T.LongType()),
])


class SlidingDevices:
    """Devices and events in ``length`` windows sliding every ``slide`` by arrival time.

    Each batch stores (window, device, events) pre-aggregated, so the final
    distinct count merges compact slices instead of raw events.
    """

    def __init__(self, spark: SparkSession, root: str, length: str = "5 minutes", slide: str = "1 minute"):
        self.slices = BatchSlices(spark, f"{root}/sliding_devices", _SLIDING_SCHEMA)
        self.length, self.slide = length, slide

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.slices.is_committed(batch_id):
            return
        rows = _decoded(batch).where(~F.col("corrupt") & non_empty(F.col("uuid")))
        windowed = rows.groupBy(F.window("ts", self.length, self.slide).alias("w"), "uuid").agg(
            F.count(F.lit(1)).alias("events"))
        self.slices.write(batch_id, windowed.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uuid", "events"))

    def result(self) -> DataFrame:
        return self.slices.read().groupBy("window_start", "window_end").agg(
            F.count_distinct("uuid").alias("devices"), F.sum("events").cast("bigint").alias("events"))


# Activity sessions per device -------------------------------------------------

_SESSION_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("uuid", T.StringType()),
    T.StructField("rectime", T.LongType()), T.StructField("play", T.BooleanType()),
])

SESSION_GAP_MS = 1_800_000


class DeviceSessions:
    """Sessions of each device that end after a gap of more than 30 minutes.

    Batches store the readable events (one per queue position); the result
    collapses events of one device and instant, then cuts sessions where the
    gap to the previous instant exceeds the limit, hour by hour with the hour
    boundaries stitched, so a busy device is not sorted in one task. Late
    events land in their session, since sessions are cut over all stored
    events. Client times that no timestamp can show count as missing.
    """

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS):
        self.slices = BatchSlices(spark, f"{root}/session_events", _SESSION_SCHEMA)
        self.gap_ms = gap_ms

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.slices.is_committed(batch_id):
            return
        rows = _decoded(batch).where(
            ~F.col("corrupt") & non_empty(F.col("uuid")) & F.col("rectime").between(*SHOWN_TIMES))
        self.slices.write(batch_id, rows.select(
            "topic", "partition", "offset", "uuid", "rectime",
            (F.col("kafkaTopic") == F.lit("movie_play")).alias("play")).dropDuplicates(
            ["topic", "partition", "offset"]))

    def result(self) -> DataFrame:
        events = self.slices.read().dropDuplicates(["topic", "partition", "offset"])
        instants = events.groupBy("uuid", "rectime").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("play")).alias("plays"))
        numbered = gap_sessions(instants, "uuid", "rectime", self.gap_ms)
        sessions = numbered.groupBy("uuid", "session").agg(
            F.min("rectime").alias("_start"), F.max("rectime").alias("_end"),
            F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"))
        return sessions.select(
            "uuid", F.timestamp_millis(F.col("_start")).alias("session_start"),
            F.timestamp_millis(F.col("_end") + F.lit(self.gap_ms)).alias("session_end"), "events", "plays")


# Plays per category in event-time windows with a watermark --------------------

_PLAYS_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()), T.StructField("cid", T.StringType()),
    T.StructField("plays", T.LongType()),
])
_MAX_SCHEMA = T.StructType([T.StructField("max_rectime", T.LongType())])


class WindowedPlays:
    """Plays per category in tumbling event-time windows, dropping rows behind the watermark.

    The watermark of an archived batch is the greatest client time of the
    earlier batches minus ``delay_ms``; a row at or below it is dropped. Within
    a micro-batch the archived batches are ordered by ``batch_id``, so the
    result equals processing them one at a time. Client times that no timestamp
    can show count as missing and do not move the watermark.
    """

    def __init__(self, spark: SparkSession, root: str, enrich: Callable[[DataFrame], DataFrame],
                 window_ms: int = 600_000, delay_ms: int = 3_600_000, package: str = "tv.app"):
        self.counts = BatchSlices(spark, f"{root}/window_plays", _PLAYS_SCHEMA)
        self.maxima = BatchSlices(spark, f"{root}/window_watermark", _MAX_SCHEMA)
        self.enrich = enrich
        self.window_ms, self.delay_ms, self.package = window_ms, delay_ms, package

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.counts.is_committed(batch_id) and self.maxima.is_committed(batch_id):
            return
        rows = self.enrich(batch).where(
            ~F.col("corrupt") & (F.col("kafkaTopic") == F.lit("movie_play"))
            & (F.col("pkg") == F.lit(self.package)) & F.col("rectime").between(*SHOWN_TIMES)
        ).select("batch_id", "rectime", "cid").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = self.maxima.read(before=batch_id).select(F.max("max_rectime")).scalar()
            per_batch = rows.groupBy("batch_id").agg(F.max("rectime").alias("_m"))
            # One row per archived batch in this micro-batch: the greatest client
            # time of the earlier ones gives each batch its watermark.
            marks = prefix_max_before(per_batch, "batch_id", "_m").select(
                "batch_id", F.greatest(F.col("max_before"), before).alias("_seen"))
            kept = rows.join(marks, "batch_id").where(
                F.col("_seen").isNull() | (F.col("rectime") > F.col("_seen") - F.lit(self.delay_ms)))
            start = F.col("rectime") - F.pmod(F.col("rectime"), F.lit(self.window_ms))
            counts = kept.groupBy(start.alias("window_start"), "cid").agg(
                F.count(F.lit(1)).cast("bigint").alias("plays"))
            self.counts.write(batch_id, counts)
            self.maxima.write(batch_id, rows.select(F.max("rectime").alias("max_rectime")))
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        totals = self.counts.read().groupBy("window_start", "cid").agg(F.sum("plays").cast("bigint").alias("plays"))
        return totals.select(
            F.timestamp_millis(F.col("window_start")).alias("window_start"),
            F.timestamp_millis(F.col("window_start") + F.lit(self.window_ms)).alias("window_end"),
            "cid", "plays")
