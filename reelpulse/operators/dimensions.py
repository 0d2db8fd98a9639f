"""Catalogue dimensions: one current row per key, the last feed line winning.

The feeds are JSON lines. Lines that are empty, not JSON or not objects are
skipped, as are lines without a key. Each key keeps the values of its latest
line (``max_by`` over the line order), which Spark aggregates partially on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import lenient_bigint, non_empty
from reelpulse.operators.decode import CORRUPT_FIELD, JSON_OPTIONS, is_one_json_value

VIDEO_FIELDS: tuple[tuple[str, str], ...] = (
    ("uuid", "string"),
    ("cid", "string"),
    ("specialType", "bigint"),
    ("title", "string"),
    ("actor", "string"),
    ("area", "string"),
    ("cat", "string"),
    ("director", "string"),
    ("year", "bigint"),
    ("mark", "string"),
)
TOPIC_FIELDS: tuple[tuple[str, str], ...] = (
    ("topicId", "string"),
    ("cid", "string"),
    ("specialType", "bigint"),
    ("title", "string"),
    ("template", "string"),
)


class EmptyDimensionError(RuntimeError):
    """A catalogue load produced no keys (wrong format, empty or unreadable file)."""


def load_dimension(feed: DataFrame, fields, key: str,
                   order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Parse a JSON-lines feed (``line`` plus ``order`` columns) into a keyed table."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in fields]
                          + [T.StructField(CORRUPT_FIELD, T.StringType())])
    parsed = feed.select(
        *[F.col(c) for c in order],
        F.when(is_one_json_value(F.col("line")), F.from_json(F.col("line"), schema, JSON_OPTIONS)).alias("j"),
    )
    readable = parsed.where(
        F.col("j").isNotNull() & F.col(f"j.{CORRUPT_FIELD}").isNull() & non_empty(F.col(f"j.{key}")))
    typed = readable.select(
        *[F.col(c) for c in order],
        *[(lenient_bigint(F.col(f"j.{n}")) if kind == "bigint" else F.col(f"j.{n}")).alias(n)
          for n, kind in fields],
    )
    others = [n for n, _ in fields if n != key]
    latest = typed.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{n}").alias(n) for n in others])


def video_dim_load(feed: DataFrame, order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Video catalogue keyed by ``uuid`` (the video id events refer to)."""
    return load_dimension(feed, VIDEO_FIELDS, "uuid", order)


def topic_dim_load(feed: DataFrame, order: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Curated-collection catalogue keyed by ``topicId``."""
    return load_dimension(feed, TOPIC_FIELDS, "topicId", order)


def require_keys(dim: DataFrame, what: str) -> DataFrame:
    """Fail instead of silently enriching nothing when a catalogue is empty."""
    if dim.isEmpty():
        raise EmptyDimensionError(f"the {what} catalogue yielded no keys")
    return dim
