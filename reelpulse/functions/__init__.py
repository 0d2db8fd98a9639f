"""Column expressions shared by the operators; all run inside the JVM."""

from reelpulse.functions.scalars import (
    PATH_SEPARATOR,
    KEY_SEPARATOR,
    composite_key,
    day_of_millis,
    distinct_concat,
    encode_events,
    is_empty,
    lenient_bigint,
    lenient_boolean,
    non_empty,
    now_millis,
    path_segments,
    surrogate_id,
    utc_day,
    utc_day_text,
    utc_hour,
    utc_hour_of_day,
)
from reelpulse.functions.sql import register_sql_functions

__all__ = [
    "PATH_SEPARATOR",
    "KEY_SEPARATOR",
    "composite_key",
    "day_of_millis",
    "distinct_concat",
    "encode_events",
    "is_empty",
    "lenient_bigint",
    "lenient_boolean",
    "non_empty",
    "now_millis",
    "path_segments",
    "surrogate_id",
    "utc_day",
    "utc_day_text",
    "utc_hour",
    "utc_hour_of_day",
    "register_sql_functions",
]
