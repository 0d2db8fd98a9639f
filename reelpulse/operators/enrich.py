"""Enrichment: resolve the content id, overlay catalogue fields, stamp the day.

A catalogue hit overwrites the event's fields even with NULL, while a miss
leaves the event unchanged; the test is on the matched key, never on
``coalesce``. The video lookup runs first and the collection lookup second,
so the collection's ``specialType`` wins for ``specId``. Both are left joins
on unique keys, so the row count of the input is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import day_of_millis, non_empty, now_millis, path_segments
from reelpulse.operators.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast

VIDEO_SET_COLUMNS = ("cid", "specId", "name", "actor", "area", "cat", "director", "year", "mark", "nameId")
TOPIC_SET_COLUMNS = ("topicCid", "specId", "topicTitle", "topicType")

ENRICHED_COLUMNS = (
    "topic", "partition", "offset", "batch_id", "kafkaTopic", "pkg", "uuid", "rectime", "date",
    "entry1", "nameId", "name", "cid", "specId", "actor", "area", "cat", "director", "year", "mark",
    "topicId", "topicCid", "topicTitle", "topicType", "channel", "ip", "bdModel", "region", "city",
    "verCode", "isVip", "duration", "playPerc", "page", "prevPage", "session", "corrupt",
)


def lookup_id(kafka_topic: Column, entry1_id: Column, name_id: Column) -> Column:
    """The video id to look up, NULL when there is none.

    A ``click`` with a non-empty ``entry1Id`` uses the last segment of that
    path (after dropping trailing empty segments, none left meaning no lookup);
    every other event uses ``nameId``. Empty ids are never looked up.
    """
    from_path = F.try_element_at(path_segments(entry1_id), F.lit(-1))
    chosen = F.when((kafka_topic == F.lit("click")) & non_empty(entry1_id), from_path).otherwise(name_id)
    return F.when(non_empty(chosen), chosen)


def with_lookup_id(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn(
        "lookupId", lookup_id(F.col("kafkaTopic"), F.col("entry1Id"), F.col("nameId")))


def enrich_video(events: DataFrame, videos: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 video_rows: int | None = None) -> DataFrame:
    """Overlay video fields where ``lookupId`` is a catalogue ``uuid``."""
    v = videos.select(
        F.col("uuid").alias("_v_key"), F.col("cid").alias("_v_cid"),
        F.col("specialType").alias("_v_specId"), F.col("title").alias("_v_name"),
        *[F.col(c).alias(f"_v_{c}") for c in ("actor", "area", "cat", "director", "year", "mark")],
    )
    v = sized_broadcast(v, broadcast_rows, video_rows)
    joined = events.join(v, events["lookupId"] == v["_v_key"], "left")
    hit = F.col("_v_key").isNotNull()
    out = joined.withColumn("videoHit", hit)
    for c in ("cid", "name"):
        out = out.withColumn(c, F.when(hit, F.col(f"_v_{c}")).otherwise(F.col(c)))
    for c in ("specId", "actor", "area", "cat", "director", "year", "mark"):
        base = F.col(c) if c in events.columns else F.lit(None)
        out = out.withColumn(c, F.when(hit, F.col(f"_v_{c}")).otherwise(base.cast(_VIDEO_TYPES[c])))
    out = out.withColumn("nameId", F.when(hit, F.col("lookupId")).otherwise(F.col("nameId")))
    return out.drop(*[c for c in out.columns if c.startswith("_v_")])


_VIDEO_TYPES = {"specId": "bigint", "actor": "string", "area": "string", "cat": "string",
                "director": "string", "year": "bigint", "mark": "string"}


def enrich_topic(events: DataFrame, topics: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 topic_rows: int | None = None) -> DataFrame:
    """Overlay collection fields where ``topicId`` is a catalogue ``topicId``."""
    t = topics.select(
        F.col("topicId").alias("_t_key"), F.col("cid").alias("_t_topicCid"),
        F.col("specialType").alias("_t_specId"), F.col("title").alias("_t_topicTitle"),
        F.col("template").alias("_t_topicType"),
    )
    t = sized_broadcast(t, broadcast_rows, topic_rows)
    key = F.when(non_empty(events["topicId"]), events["topicId"])
    joined = events.join(t, key == t["_t_key"], "left")
    hit = F.col("_t_key").isNotNull()
    out = joined.withColumn("topicHit", hit)
    out = out.withColumn("specId", F.when(hit, F.col("_t_specId")).otherwise(F.col("specId")))
    for c in ("topicCid", "topicTitle", "topicType"):
        base = F.col(c) if c in events.columns else F.lit(None).cast("string")
        out = out.withColumn(c, F.when(hit, F.col(f"_t_{c}")).otherwise(base))
    return out.drop(*[c for c in out.columns if c.startswith("_t_")])


def stamp_event_date(events: DataFrame, now: int | None = None, tz: str = "UTC") -> DataFrame:
    """``date`` = the ``yyyyMMdd`` day of ``rectime``, or of ``now`` when missing.

    The clock fallback is not written back to ``rectime``; corrupt rows get no day.
    """
    t = F.coalesce(F.col("rectime"), now_millis(now))
    return events.withColumn("date", F.when(~F.col("corrupt"), day_of_millis(t, tz)))


def enrich_events(decoded: DataFrame, videos: DataFrame, topics: DataFrame, now: int | None = None,
                  tz: str = "UTC", broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  video_rows: int | None = None, topic_rows: int | None = None) -> DataFrame:
    """Decoded events with the lookup id, catalogue overlays and event day.

    Keeps every decoded column and adds ``lookupId``, ``videoHit``,
    ``topicHit``, ``specId``, ``actor``, ``area``, ``cat``, ``director``,
    ``year``, ``mark``, ``topicCid``, ``topicTitle``, ``topicType`` and ``date``.
    """
    with_id = with_lookup_id(decoded)
    enriched = enrich_video(with_id, videos, broadcast_rows, video_rows)
    enriched = enrich_topic(enriched, topics, broadcast_rows, topic_rows)
    return stamp_event_date(enriched, now, tz)
