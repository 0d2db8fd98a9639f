"""The core jobs: decode, catalogue loads, enrichment and the three reports
that the streaming tasks maintain, computed over the whole archive at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import sources
from reelpulse.operators import decode as decode_ops
from reelpulse.operators.enrich import ENRICHED_COLUMNS
from reelpulse.operators.metrics import content_clicks, home_clicks
from reelpulse.operators.users import USER_RECORD_COLUMNS, user_records
from reelpulse.plans.inputs import ARCHIVE_CLOCK_MS, enriched_events, topics, videos
from reelpulse.plans.jobs import run_folder
from reelpulse.schemas import PAYLOAD_COLUMNS

DECODED_COLUMNS = ("topic", "partition", "offset", "batch_id", *PAYLOAD_COLUMNS, "corrupt")


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every archived record with its payload parsed into typed columns."""
    return decode_ops.decode_events(sources.event_log(spark, root)).select(*DECODED_COLUMNS)


def malformed_events(spark: SparkSession, root: str) -> DataFrame:
    """Records whose payload cannot be decoded, with the raw text and why.

    They are written to a quarantine folder of their own and read back from it.
    """
    rows = decode_ops.malformed_events(sources.event_log(spark, root))
    folder = f"{run_folder(spark, 'malformed_events')}/quarantine"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def video_dim_load(spark: SparkSession, root: str) -> DataFrame:
    """The video catalogue, one current row per video id; fails when empty."""
    return videos(spark, root, check=True)


def topic_dim_load(spark: SparkSession, root: str) -> DataFrame:
    """The collection catalogue, one current row per topic id; fails when empty."""
    return topics(spark, root, check=True)


def enrich_event_stream(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Decoded events with the content id resolved, catalogue fields and event day."""
    return enriched_events(spark, root, now=now).select(*ENRICHED_COLUMNS)


def home_clicks_daily(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Featured-section clicks and visitors per day and category, whole archive."""
    return home_clicks(enriched_events(spark, root, now=now))


def content_clicks_daily(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Events and visitors per day, category, title and content id, whole archive."""
    return content_clicks(enriched_events(spark, root, now=now))


def user_records_batch(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """One activity record per device over the whole archive."""
    return user_records(enriched_events(spark, root, now=now), now=now).select(*USER_RECORD_COLUMNS)
