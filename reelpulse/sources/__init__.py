"""Readers for the queue archive, the catalogue feeds and the stored tables."""

from reelpulse.sources.tables import (
    TABLES,
    read_table,
    event_log,
    video_feed,
    topic_feed,
    offset_ledger,
    user_store,
    home_store,
    content_store,
    feed_from_text,
)

__all__ = [
    "TABLES",
    "read_table",
    "event_log",
    "video_feed",
    "topic_feed",
    "offset_ledger",
    "user_store",
    "home_store",
    "content_store",
    "feed_from_text",
]
