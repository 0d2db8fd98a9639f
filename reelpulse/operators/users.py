"""Per-device activity records.

One ``groupBy`` on the device id computes first and last time, action
counters, active days and the profile of the earliest event. Every aggregate
here (``min``, ``max``, ``count_if``, ``collect_set`` of days, ``min_by``)
combines partially on the map side, so a device id shared by many boxes is
reduced in every task before the shuffle instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import lenient_bigint, lenient_boolean, non_empty, now_millis, surrogate_id
from reelpulse.schemas import USER_ACTIONS, USER_RECORDS_SCHEMA

# Profile columns copied from the earliest event, with their event source.
_PROFILE_SOURCES = (
    ("pkg", "pkg"), ("channel", "channel"), ("ip", "ip"), ("bdModel", "bdModel"),
    ("country", "country"), ("province", "region"), ("city", "city"), ("verCode", "verCode"),
    ("isVip", "isVip"),
)
# What ``user_records`` reads of an enriched event besides its queue position.
USER_EVENT_COLUMNS = ("kafkaTopic", "uuid", "rectime", "date", "corrupt", *[source for _, source in _PROFILE_SOURCES])
USER_RECORD_COLUMNS = tuple(f.name for f in USER_RECORDS_SCHEMA.fields)


def user_activity(events: DataFrame, actions=USER_ACTIONS, now: int | None = None) -> DataFrame:
    """Readable events of the tracked actions (any package), with ``t`` and a device key.

    ``t`` is ``rectime`` or the clock when it is missing; a missing device id
    becomes the text ``null``, so all such events share one record.
    """
    return events.where(~F.col("corrupt") & F.col("kafkaTopic").isin(list(actions))).withColumns({
        "uuid": F.coalesce(F.col("uuid"), F.lit("null")),
        "t": F.coalesce(F.col("rectime"), now_millis(now)),
    })


def _profile_text(name: str):
    return F.coalesce(F.col(f"_p.{name}"), F.lit("null"))


def _order_key():
    return F.struct("t", "topic", "partition", "offset")


def user_records(events: DataFrame, now: int | None = None, extra_keys: tuple[str, ...] = (),
                 with_positions: bool = False) -> DataFrame:
    """One record per device (and per ``extra_keys``, such as ``batch_id``).

    firstTime/lastTime are the least and greatest event time; click,
    movieClick and moviePlay count actions; activeDates lists the distinct
    non-empty days sorted as text; the profile comes from the event with the
    least (t, topic, partition, offset), a missing text reading as ``null``
    (``verCode`` stays NULL) and a missing VIP flag as false. With
    ``with_positions`` the VIP flag of the latest event is added as
    ``latestVip``, and the places of the earliest and latest event in that order
    as ``firstAt`` and ``lastAt``.
    """
    active = user_activity(events, now=now)
    profile = F.struct(*[F.col(src).alias(dst) for dst, src in _PROFILE_SOURCES])
    aggs = [
        F.min("t").alias("firstTime"),
        F.max("t").alias("lastTime"),
        F.count_if(F.col("kafkaTopic") == F.lit("click")).alias("click"),
        F.count_if(F.col("kafkaTopic") == F.lit("movie_click")).alias("movieClick"),
        F.count_if(F.col("kafkaTopic") == F.lit("movie_play")).alias("moviePlay"),
        F.collect_set(F.when(non_empty(F.col("date")), F.col("date"))).alias("_days"),
        F.min_by(profile, _order_key()).alias("_p"),
    ]
    if with_positions:
        aggs += [F.max_by(F.col("isVip"), _order_key()).alias("_latestVip"),
                 F.min(_order_key()).alias("firstAt"), F.max(_order_key()).alias("lastAt")]
    grouped = active.groupBy(*extra_keys, "uuid").agg(*aggs)
    cols = [
        *extra_keys,
        surrogate_id(F.col("uuid")).alias("id"),
        _profile_text("pkg").alias("pkg"),
        F.col("uuid"),
        *[_profile_text(c).alias(c) for c in ("channel", "ip", "bdModel", "country", "province", "city")],
        F.col("_p.verCode").alias("verCode"),
        F.coalesce(F.col("_p.isVip"), F.lit(False)).alias("isVip"),
        "firstTime", "lastTime",
        F.nullif(F.array_join(F.array_sort(F.col("_days")), ","), F.lit("")).alias("activeDates"),
        "click", "movieClick", "moviePlay",
    ]
    if with_positions:
        cols += [F.coalesce(F.col("_latestVip"), F.lit(False)).alias("latestVip"), "firstAt", "lastAt"]
    return grouped.select(*cols)


# Attributes that devices report but their activity records don't hold, and what stands for a missing one.
DEVICE_ATTRIBUTES = (
    ("eth0Mac", "string", "null"), ("dpi", "bigint", -1), ("cpuCnt", "bigint", -1), ("cpuName", "string", "null"),
    ("touch", "boolean", False), ("largeMem", "bigint", -1), ("limitMem", "bigint", -1), ("screen", "string", None),
    ("verName", "string", None), ("bdCpu", "string", None), ("deviceName", "string", None),
)


def device_attributes(events: DataFrame, now: int | None = None) -> DataFrame:
    """Hardware and software of each device, from the event that gives its record the profile.

    ``events`` are decoded events with the payload text in ``value``. The
    attributes all come from the device's earliest event, even where a later one
    has more of them.
    """
    schema = ", ".join(f"{name} string" for name, _, _ in DEVICE_ATTRIBUTES)
    active = user_activity(events, now=now).select(
        "uuid", "t", "topic", "partition", "offset", F.from_json("value", schema).alias("_a"))
    first = active.groupBy("uuid").agg(F.min_by("_a", _order_key()).alias("_a"))
    read = {"string": F.col, "bigint": lenient_bigint, "boolean": lenient_boolean}
    columns = []
    for name, kind, missing in DEVICE_ATTRIBUTES:
        value = read[kind](f"_a.{name}")
        columns.append((value if missing is None else F.coalesce(value, F.lit(missing).cast(kind))).alias(name))
    return first.select(surrogate_id(F.col("uuid")).alias("id"), "uuid", *columns)
