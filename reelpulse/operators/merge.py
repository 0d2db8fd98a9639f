"""Keyed merges of a batch's rows into stored rows.

A merge is a full outer equi-join on the key with per-column rules: keep the
stored value, add, overwrite, or take the union of day lists. Which side is
present is tested with explicit marker columns, so a stored NULL is kept as
NULL rather than mistaken for a missing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import now_millis
from reelpulse.schemas import USER_RECORDS_SCHEMA

_S, _D = "_in_state", "_in_delta"


def _outer(state: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    s = state.withColumn(_S, F.lit(True)).alias("s")
    d = delta.withColumn(_D, F.lit(True)).alias("d")
    return s.join(d, F.col(f"s.{key}") == F.col(f"d.{key}"), "full_outer")


def _in_state() -> Column:
    return F.coalesce(F.col(f"s.{_S}"), F.lit(False))


def _in_delta() -> Column:
    return F.coalesce(F.col(f"d.{_D}"), F.lit(False))


def _keep(name: str) -> Column:
    """Stored value when the key is stored (even NULL), else the batch's."""
    return F.when(_in_state(), F.col(f"s.{name}")).otherwise(F.col(f"d.{name}")).alias(name)


def _add(name: str) -> Column:
    return (F.coalesce(F.col(f"s.{name}"), F.lit(0)) + F.coalesce(F.col(f"d.{name}"), F.lit(0))).alias(name)


def sum_batches(delta: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add up per-batch count rows (``uv``, ``amount``) of each id."""
    return delta.groupBy("id", *key_cols).agg(
        F.sum("uv").cast("bigint").alias("uv"), F.sum("amount").cast("bigint").alias("amount"))


def merge_daily_counts(state: DataFrame, delta: DataFrame, key_cols: list[str],
                       now: int | None = None) -> DataFrame:
    """Additive upsert of daily counts.

    New ids are inserted with ``addtime`` = ``uptime`` = now (the wall clock
    unless given); for stored ids ``uv`` and ``amount`` are added and
    ``uptime`` set to now; untouched rows are unchanged. ``delta`` holds one
    row per id.
    """
    clock = now_millis(now)
    joined = _outer(state, delta)
    return joined.select(
        _keep("id"), *[_keep(c) for c in key_cols], _add("uv"), _add("amount"),
        F.when(_in_state(), F.col("s.addtime")).otherwise(clock).alias("addtime"),
        F.when(_in_delta(), clock).otherwise(F.col("s.uptime")).alias("uptime"),
    )


def visitor_key(uuid: Column) -> Column:
    """A visitor as a struct, so a missing device id is one visitor of its own."""
    return F.struct(uuid.alias("uuid"))


def merge_days(a: Column, b_days: Column | None) -> Column:
    """Sorted distinct union of a comma-joined day list and an array of days.

    A NULL side counts as empty and an empty result is NULL.
    """
    stored = F.split(F.coalesce(a, F.lit("")), ",", -1)
    empty = F.array().cast("array<string>")
    merged = F.filter(F.concat(stored, empty if b_days is None else F.coalesce(b_days, empty)),
                      lambda x: x != F.lit(""))
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(merged)), ","), F.lit(""))


_USER_COLUMNS = [f.name for f in USER_RECORDS_SCHEMA.fields]
_USER_KEEP = ("pkg", "uuid", "channel", "ip", "bdModel", "country", "province", "city", "verCode", "firstTime")
_COUNTERS = ("click", "movieClick", "moviePlay")


def fold_user_batches(batch_records: DataFrame) -> DataFrame:
    """Collapse per-batch device records (with ``batch_id``) into one change per id.

    The first batch gives the inserted row, the last batch the ``lastTime``
    and VIP flag, counters are summed and days united, exactly as applying the
    batches one after another in ascending order would. Days are united as a
    set of (id, day) pairs, deduplicated on the map side, so a device seen in
    every batch holds at most one entry per calendar day.
    """
    record = F.struct(*[F.col(c) for c in _USER_COLUMNS if c != "id"])
    folded = batch_records.groupBy("id").agg(
        F.min_by(record, F.col("batch_id")).alias("first"),
        F.max_by(F.struct("lastTime", "isVip"), F.col("batch_id")).alias("last"),
        *[F.sum(c).cast("bigint").alias(c) for c in _COUNTERS],
    )
    days = (batch_records.select("id", F.explode(F.split(F.coalesce(F.col("activeDates"), F.lit("")), ",", -1))
                                 .alias("day"))
            .where(F.col("day") != F.lit("")).groupBy("id").agg(F.collect_set("day").alias("days")))
    return folded.join(days, "id", "left")


def merge_user_records(state: DataFrame, folded: DataFrame) -> DataFrame:
    """Per-column upsert of device records (the streaming rules).

    Counters are added, ``lastTime`` and ``isVip`` replaced by the latest
    batch's, active days united; every other column, ``firstTime`` included,
    keeps the stored value even when NULL. New ids take their first batch's
    record. Late data can therefore leave ``lastTime`` below ``firstTime``.
    """
    joined = _outer(state, folded)
    in_s, in_d = _in_state(), _in_delta()
    cols = {"id": F.when(in_s, F.col("s.id")).otherwise(F.col("d.id"))}
    for c in _USER_KEEP:
        cols[c] = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"d.first.{c}"))
    cols["isVip"] = F.when(in_d, F.col("d.last.isVip")).otherwise(F.col("s.isVip"))
    cols["lastTime"] = F.when(in_d, F.col("d.last.lastTime")).otherwise(F.col("s.lastTime"))
    cols["activeDates"] = F.when(in_d, merge_days(F.col("s.activeDates"), F.col("d.days"))).otherwise(
        F.col("s.activeDates"))
    for c in _COUNTERS:
        cols[c] = (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint")
    return joined.select(*[cols[c].alias(c) for c in _USER_COLUMNS])


def combine_user_records(state: DataFrame, batch: DataFrame) -> DataFrame:
    """One record per device from two sets of records that know their events' positions.

    The profile comes from the side with the earliest event and the latest VIP
    flag from the side with the latest one, so batches may come in any order and
    be cut anywhere. Each side has one row per id.
    """
    profile = [c for c in _USER_KEEP if c != "firstTime"] + ["isVip"]
    both = state.unionByName(batch).groupBy("id").agg(
        F.min_by(F.struct(*profile), "firstAt").alias("profile"),
        F.max_by("latestVip", "lastAt").alias("latestVip"),
        F.min("firstAt").alias("firstAt"), F.max("lastAt").alias("lastAt"),
        F.min("firstTime").alias("firstTime"), F.max("lastTime").alias("lastTime"),
        F.concat_ws(",", F.collect_list("activeDates")).alias("days"),
        *[F.sum(c).cast("bigint").alias(c) for c in _COUNTERS])
    return both.select("*", "profile.*", merge_days(F.col("days"), None).alias("activeDates")).drop("profile", "days")


def merge_user_records_exact(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge of stored device records with those of a whole log.

    For ids in both: counters added, ``firstTime``/``lastTime`` the least and
    greatest of all four times, days united, the profile from the side seen
    first and the VIP flag of the log's latest event (``latestVip``).
    Ids on one side only keep that side's row.
    """
    joined = _outer(state, batch)
    in_s, in_d = _in_state(), _in_delta()
    both = in_s & in_d
    stored_first = F.col("s.firstTime") <= F.col("d.firstTime")
    times = [F.col("s.firstTime"), F.col("s.lastTime"), F.col("d.firstTime"), F.col("d.lastTime")]
    cols = {"id": F.when(in_s, F.col("s.id")).otherwise(F.col("d.id"))}
    for c in ("pkg", "uuid", "channel", "ip", "bdModel", "country", "province", "city", "verCode"):
        cols[c] = (F.when(both, F.when(stored_first, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")))
                   .when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")))
    cols["isVip"] = (F.when(both, F.col("d.latestVip")).when(in_s, F.col("s.isVip"))
                     .otherwise(F.col("d.isVip")))
    cols["firstTime"] = F.when(both, F.least(*times)).when(in_s, F.col("s.firstTime")).otherwise(
        F.col("d.firstTime"))
    cols["lastTime"] = F.when(both, F.greatest(*times)).when(in_s, F.col("s.lastTime")).otherwise(
        F.col("d.lastTime"))
    cols["activeDates"] = F.when(both, merge_days(
        F.col("s.activeDates"), F.split(F.coalesce(F.col("d.activeDates"), F.lit("")), ",", -1))).when(
        in_s, F.col("s.activeDates")).otherwise(F.col("d.activeDates"))
    for c in _COUNTERS:
        cols[c] = (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint")
    return joined.select(*[cols[c].alias(c) for c in _USER_COLUMNS])
