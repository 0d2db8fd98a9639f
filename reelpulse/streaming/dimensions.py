"""Catalogues held across micro-batches and reloaded on a timer.

The cache is consulted at the start of each micro-batch, so a reload takes
effect from the next batch on every executor (the joins read the persisted
copy, nothing is pinned in a broadcast variable). A failed reload, or one that
yields no keys, keeps the previous copy.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from reelpulse.operators.dimensions import EmptyDimensionError

log = logging.getLogger(__name__)

DEFAULT_REFRESH_SECONDS = 600


class DimensionCache:
    """Video and collection catalogues with a refresh interval."""

    def __init__(self, load_videos: Callable[[], DataFrame], load_topics: Callable[[], DataFrame],
                 refresh_seconds: float = DEFAULT_REFRESH_SECONDS, clock: Callable[[], float] = time.time):
        self._load_videos = load_videos
        self._load_topics = load_topics
        self.refresh_seconds = refresh_seconds
        self._clock = clock
        self.loaded_at: float | None = None
        self.attempted_at: float | None = None
        self.videos: DataFrame | None = None
        self.topics: DataFrame | None = None
        self.video_rows = 0
        self.topic_rows = 0
        self.reloads = 0
        self.failures = 0

    def _load(self):
        """Load, cache and count both catalogues; the count doubles as the emptiness check."""
        loaded = []
        try:
            for load, what in ((self._load_videos, "video"), (self._load_topics, "collection")):
                frame = load().persist(StorageLevel.MEMORY_AND_DISK)
                loaded.append(frame)
                rows = frame.count()
                if rows == 0:
                    raise EmptyDimensionError(f"the {what} catalogue yielded no keys")
                loaded.append(rows)
        except Exception:
            for frame in loaded:
                if not isinstance(frame, int):
                    frame.unpersist()
            raise
        return tuple(loaded)

    def current(self):
        """``(videos, video_rows, topics, topic_rows)`` for the next micro-batch."""
        now = self._clock()
        due = self.attempted_at is None or now - self.attempted_at >= self.refresh_seconds
        if due:
            self.attempted_at = now
            try:
                videos, n_v, topics, n_t = self._load()
            except Exception:
                if self.videos is None:
                    raise
                self.failures += 1
                log.exception("catalogue reload failed; keeping the copy loaded at %s", self.loaded_at)
            else:
                old = (self.videos, self.topics)
                self.videos, self.video_rows, self.topics, self.topic_rows = videos, n_v, topics, n_t
                self.loaded_at = now
                self.reloads += 1
                for frame in old:
                    if frame is not None:
                        frame.unpersist()
        return self.videos, self.video_rows, self.topics, self.topic_rows

    def close(self) -> None:
        for frame in (self.videos, self.topics):
            if frame is not None:
                frame.unpersist()
