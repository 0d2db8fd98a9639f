"""Scalar column functions.

Every function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the segments of a navigation path such as "精选|&row9".
PATH_SEPARATOR = "|&"
# Separator between the parts of a composite key before it is hashed.
KEY_SEPARATOR = "[@!@]"

_PATH_SEPARATOR_RE = r"\|&"
_DAY_MS = 86_400_000
# Client clocks can be wildly wrong; only instants between years 1 and 9999
# have a yyyyMMdd rendering.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c) -> Column:
    """NULL or the empty string; white space is not empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def non_empty(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def path_segments(c) -> Column:
    """Split a navigation path on ``|&``, dropping trailing empty segments.

    Leading empty segments are kept (``'|&a'`` gives ``['', 'a']``); a path made
    only of separators, an empty path and NULL give an empty array.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"(\|&)+\z", "")
    return (F.when(c.isNull() | (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _PATH_SEPARATOR_RE, -1)))


def composite_key(*cols) -> Column:
    """Join key parts with ``[@!@]``; a NULL part becomes the text ``null``."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_col(c), F.lit("null")) for c in cols])


def surrogate_id(key) -> Column:
    """Lower-case hex MD5 of the UTF-8 key text."""
    return F.md5(_col(key))


def distinct_concat(a, b) -> Column:
    """Merge two comma-separated lists into one sorted list of distinct tokens.

    NULL when either side is NULL or empty; empty tokens are dropped, tokens are
    compared as exact text (no trimming) and sorted as text; an empty result is
    NULL. The function is commutative.
    """
    a, b = _col(a), _col(b)
    tokens = F.filter(F.concat(F.split(a, ",", -1), F.split(b, ",", -1)), lambda x: x != F.lit(""))
    merged = F.array_join(F.array_sort(F.array_distinct(tokens)), ",")
    return F.when(is_empty(a) | is_empty(b), F.lit(None).cast("string")).otherwise(
        F.nullif(merged, F.lit("")))


_INTEGER_TEXT = r"^-?[0-9]+\z"


def lenient_bigint(text) -> Column:
    """A JSON integer, or a string holding one, as bigint; anything else NULL.

    ``text`` is the field as decoded with a string schema, where numbers arrive
    as their JSON text.
    """
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def lenient_boolean(text) -> Column:
    """``true``/``1`` are true, ``false``/``0`` false (quoted or not), else NULL."""
    text = _col(text)
    return (F.when(text.isin("true", "1"), F.lit(True))
            .when(text.isin("false", "0"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def day_of_millis(ms, tz: str = "UTC") -> Column:
    """The ``yyyyMMdd`` day of an epoch-millisecond instant in time zone ``tz``.

    The UTC path is plain integer arithmetic, so it neither depends on the
    session time zone nor overflows on absurd client clocks; instants outside
    years 1-9999 have no day.
    """
    ms = _col(ms)
    in_range = ms.between(_MIN_MS, _MAX_MS)
    if tz.upper() in ("UTC", "GMT", "Z", "+00:00"):
        local_ms = ms
    else:
        local_ms = F.unix_micros(F.from_utc_timestamp(F.timestamp_millis(ms), tz)) / F.lit(1000)
        local_ms = local_ms.cast("bigint")
    days = F.floor(local_ms / F.lit(_DAY_MS)).cast("int")
    return F.when(in_range, F.date_format(F.date_from_unix_date(days), "yyyyMMdd"))


def now_millis(now: int | None = None) -> Column:
    """A literal clock reading in epoch ms, the current time when not given."""
    return F.lit(int(now) if now is not None else int(time.time() * 1000)).cast("bigint")


def encode_events(df, exclude: tuple[str, ...] = ()) -> Column:
    """Serialise each row to JSON text; NULL fields are left out."""
    cols = [c for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


_HOUR_MS = 3_600_000


def utc_day(ts) -> Column:
    """The UTC calendar day (DATE) of a timestamp, whatever the session time zone."""
    ms = F.unix_millis(_col(ts))
    return F.date_from_unix_date(F.floor(ms / F.lit(_DAY_MS)).cast("int"))


def utc_day_text(ts) -> Column:
    """The UTC day of a timestamp as ``yyyyMMdd``."""
    return day_of_millis(F.unix_millis(_col(ts)))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(_HOUR_MS)))


def utc_hour_of_day(ts) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_millis(_col(ts)) / F.lit(_HOUR_MS)), F.lit(24)).cast("int")
