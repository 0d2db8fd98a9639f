"""Finds a job by its name, and tells which columns no expected table can state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelpulse.plans import core, jobs, reports, streams


def job(name: str) -> Callable[..., DataFrame]:
    """The job called ``name``, a function of ``(spark, root)``."""
    for module in (core, reports, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Columns holding wall-clock readings, which no fixed expected table can state.
_CLOCK = ("addtime", "uptime")
UNFIXED_COLUMNS: dict[str, tuple[str, ...]] = {
    "home_click_job": _CLOCK,
    "content_click_job": _CLOCK,
    "exact_home_clicks": _CLOCK,
    "exact_content_clicks": _CLOCK,
    "daily_counts_backfill": _CLOCK,
}
