"""Streamed event-time reports over the archived queue records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import sources
from reelpulse.operators.decode import decode_events
from reelpulse.operators.enrich import enrich_events
from reelpulse.operators.dimensions import topic_dim_load, video_dim_load
from reelpulse.plans.inputs import ARCHIVE_CLOCK_MS
from reelpulse.plans.jobs import run_folder
from reelpulse.sources.tables import spread_for_cpu
from reelpulse.streaming import windows
from reelpulse.streaming.sources import archive_stream


def _stream(spark: SparkSession, root: str):
    return archive_stream(spark, root, file_glob="event_log.parquet")


def stream_dedup_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Streamed removal of re-sent payloads, keeping each payload's first arrival."""
    folder = run_folder(spark, "stream_dedup_payloads")
    job = windows.FirstArrivals(spark, folder)
    windows.run_record_stream(_stream(spark, root), job.handle, f"{folder}/checkpoint")
    return job.result()


def stream_active_devices_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Streamed distinct devices in 5-minute windows sliding every minute."""
    folder = run_folder(spark, "stream_active_devices_sliding")
    job = windows.SlidingDevices(spark, folder)
    windows.run_record_stream(_stream(spark, root), job.handle, f"{folder}/checkpoint")
    return job.result()


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Streamed activity sessions per device, cut after 30 idle minutes."""
    folder = run_folder(spark, "stream_session_windows")
    job = windows.DeviceSessions(spark, folder)
    windows.run_record_stream(_stream(spark, root), job.handle, f"{folder}/checkpoint")
    return job.result()


def stream_windowed_plays(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Streamed plays per category in 10-minute event-time windows with a one-hour watermark."""
    folder = run_folder(spark, "stream_windowed_plays")
    videos = video_dim_load(sources.video_feed(spark, root))
    topics = topic_dim_load(sources.topic_feed(spark, root))
    n_videos, n_topics = sources.video_feed(spark, root).count(), sources.topic_feed(spark, root).count()

    def enrich(batch: DataFrame) -> DataFrame:
        decoded = decode_events(spread_for_cpu(batch), passthrough=("topic", "partition", "offset", "batch_id"))
        return enrich_events(decoded, videos, topics, now=now, video_rows=n_videos, topic_rows=n_topics)

    job = windows.WindowedPlays(spark, folder, enrich)
    windows.run_record_stream(_stream(spark, root), job.handle, f"{folder}/checkpoint")
    return job.result()
