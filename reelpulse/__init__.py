"""Clickstream analytics for a video app, built on Spark DataFrames.

Events arrive as JSON payloads on a message queue (or in an archive of it).
The library decodes them, enriches them from the video and curated-collection
catalogues, and maintains daily view and visitor counts per category and per
title, a lifetime activity record per device and the consumer offset ledger.
The same DataFrame operators run in batch jobs and inside Structured
Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
