"""Join helpers: broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue rows are a few hundred bytes; two million rows stay well inside
# one executor's broadcast budget. Larger sides are joined by shuffle, where
# adaptive execution still splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The row count is measured (one pass over the side), unless the caller
    already knows it, so the hint never rests on a guess.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df
