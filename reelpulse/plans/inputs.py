"""Shared inputs of the jobs: decoded and enriched events, catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import sources
from reelpulse.operators.decode import decode_events
from reelpulse.operators.dimensions import require_keys, topic_dim_load, video_dim_load
from reelpulse.operators.enrich import enrich_events
from reelpulse.operators.joins import DEFAULT_BROADCAST_ROWS

# Jobs over the archive replay history, so the clock that dates events without
# a client time is a fixed reading by default; reruns then give the same rows.
# Live streams pass the current time instead.
ARCHIVE_CLOCK_MS = 1_700_000_000_000


def decoded_events(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """``decode_events`` over the whole archive, keeping ``ts`` for time reports."""
    records = sources.tables.spread_for_cpu(sources.event_log(spark, root))
    return decode_events(records, keep_raw=keep_raw,
                         passthrough=("topic", "partition", "offset", "batch_id", "ts"))


def videos(spark: SparkSession, root: str, check: bool = False) -> DataFrame:
    dim = video_dim_load(sources.video_feed(spark, root))
    return require_keys(dim, "video") if check else dim


def topics(spark: SparkSession, root: str, check: bool = False) -> DataFrame:
    dim = topic_dim_load(sources.topic_feed(spark, root))
    return require_keys(dim, "collection") if check else dim


def enriched_events(spark: SparkSession, root: str, now: int | None = ARCHIVE_CLOCK_MS,
                    tz: str = "UTC", broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    keep_raw: bool = False) -> DataFrame:
    """Every archived record decoded and enriched; corrupt rows kept and flagged.

    A catalogue has at most one row per feed line, so the feeds' row counts
    (read from Parquet footers) bound the catalogue sizes for the broadcast
    decision without an extra pass over the data.
    """
    return enrich_events(decoded_events(spark, root, keep_raw=keep_raw), videos(spark, root),
                         topics(spark, root), now=now, tz=tz, broadcast_rows=broadcast_rows,
                         video_rows=sources.video_feed(spark, root).count(),
                         topic_rows=sources.topic_feed(spark, root).count())


def readable_events(spark: SparkSession, root: str, now: int | None = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Enriched events without the corrupt records."""
    from pyspark.sql import functions as F

    return enriched_events(spark, root, now=now).where(~F.col("corrupt"))
