"""Device lifecycle reports: new and returning devices, cohorts, streaks, dormancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import distinct_concat, non_empty, utc_day_text
from reelpulse.schemas import USER_ACTIONS

_DAY_MS = 86_400_000


def _active_days(events: DataFrame) -> DataFrame:
    """Distinct (date, uuid) of readable events with a usable device id and a day."""
    return (events.where(~F.col("corrupt") & non_empty(F.col("uuid")) & F.col("date").isNotNull())
            .select("date", "uuid").distinct())


def new_vs_returning_daily(events: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Per day: active devices, those known to the stored records, new ones, returning ones."""
    days = _active_days(events)
    first = days.groupBy("uuid").agg(F.min("date").alias("_first"))
    known = stored_users.select("uuid").distinct().withColumn("_known", F.lit(True))
    marked = days.join(first, "uuid").join(known, "uuid", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    per_day = marked.groupBy("date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(is_known).alias("known"),
        F.count_if(~is_known & (F.col("date") == F.col("_first"))).alias("new_devices"),
    )
    return per_day.withColumn("returning", F.col("active") - F.col("known") - F.col("new_devices"))


def dormant_users(events: DataFrame, stored_users: DataFrame, as_of=None) -> DataFrame:
    """Stored devices with no readable event in the log and the days since last seen.

    ``as_of`` (epoch ms) defaults to the latest arrival in the log.
    """
    seen = (events.where(~F.col("corrupt"))
            .select(F.coalesce(F.col("uuid"), F.lit("null")).alias("uuid")).distinct())
    if as_of is None:
        as_of = events.select(F.max(F.unix_millis(F.col("ts")))).scalar()
    else:
        as_of = F.lit(int(as_of))
    idle = stored_users.join(seen, "uuid", "left_anti")
    last_seen = F.greatest(F.col("firstTime"), F.col("lastTime"))
    return idle.select(
        "id", "uuid", "isVip", last_seen.alias("last_seen"),
        F.floor((as_of - last_seen) / F.lit(_DAY_MS)).cast("bigint").alias("days_away"))


def _valid_days(day_text):
    """The day when the text is a valid ``yyyyMMdd`` date, else NULL."""
    parsed = F.to_date(F.try_to_timestamp(day_text, F.lit("yyyyMMdd")))
    return F.when(day_text.rlike(r"^[0-9]{8}$") & parsed.isNotNull(), parsed)


def user_activity_streaks(events: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Per device: active days and the longest run of consecutive days (stored + log)."""
    stored = stored_users.select(
        "uuid", F.explode(F.split(F.coalesce(F.col("activeDates"), F.lit("")), ",", -1)).alias("_d"))
    logged = (events.where(~F.col("corrupt") & F.col("kafkaTopic").isin(*USER_ACTIONS))
              .select(F.coalesce(F.col("uuid"), F.lit("null")).alias("uuid"), F.col("date").alias("_d")))
    days = stored.unionByName(logged).select("uuid", _valid_days(F.col("_d")).alias("day")).where(
        F.col("day").isNotNull()).distinct()
    # Consecutive days share (day number - rank); each device has at most one
    # row per calendar day here, so the window per device stays small.
    ranked = days.withColumn(
        "_run", F.unix_date(F.col("day")) - F.row_number().over(Window.partitionBy("uuid").orderBy("day")))
    runs = ranked.groupBy("uuid", "_run").agg(F.count(F.lit(1)).alias("_len"), F.max("day").alias("_end"))
    return runs.groupBy("uuid").agg(
        F.sum("_len").alias("active_days"),
        F.max("_len").alias("longest_streak"),
        F.date_format(F.max_by("_end", F.struct("_len", "_end")), "yyyyMMdd").alias("streak_end"),
    )


def arrival_day_bounds(records: DataFrame) -> tuple[str, str]:
    """First and last UTC arrival day (yyyyMMdd) of the records; one small aggregate."""
    row = records.select(utc_day_text(F.min("ts")).alias("a"), utc_day_text(F.max("ts")).alias("b")).first()
    return row["a"], row["b"]


def retention_cohorts(events: DataFrame, first_date: str, last_date: str, horizon: int = 30) -> DataFrame:
    """Daily cohorts by first active day and how many were active again N days later.

    ``first_date``/``last_date`` are inclusive yyyyMMdd bounds on the event day.
    """
    first_date, last_date = F.lit(first_date), F.lit(last_date)
    days = _active_days(events).where((F.col("date") >= first_date) & (F.col("date") <= last_date))
    days = days.withColumn("_day", F.to_date(F.col("date"), "yyyyMMdd"))
    cohorts = days.groupBy("uuid").agg(F.min("_day").alias("_cohort"))
    activity = days.join(cohorts, "uuid").select(
        "_cohort", F.datediff(F.col("_day"), F.col("_cohort")).alias("day_offset"), "uuid")
    retained = activity.where(F.col("day_offset") < horizon).groupBy("_cohort", "day_offset").agg(
        F.count(F.lit(1)).alias("retained"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_day = F.to_date(last_date, "yyyyMMdd")
    grid = sizes.select("_cohort", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("day_offset")).where(
        F.date_add(F.col("_cohort"), F.col("day_offset")) <= last_day)
    out = grid.join(retained, ["_cohort", "day_offset"], "left")
    return out.select(
        F.date_format("_cohort", "yyyyMMdd").alias("cohort_date"),
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce(F.col("retained"), F.lit(0)) / F.col("cohort_size")).cast("double").alias("rate"),
    )


def active_user_profiles(user_records: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Stored user rows of the devices active in the log, read by key."""
    active = user_records.select("id")
    return stored_users.join(active, "id", "left_semi")


def _either(name: str):
    return F.coalesce(F.col(f"s.{name}"), F.col(f"r.{name}")).alias(name)


def stored_counts_reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored per-title daily counts that differ from a recomputation from the log."""
    s = stored.select("id", "date", "cid", "name", "nameId", "amount", "uv").alias("s")
    r = recomputed.select("id", "date", "cid", "name", "nameId", "amount", "uv").alias("r")
    both_days = stored.select("date").distinct().join(recomputed.select("date").distinct(), "date")
    joined = s.join(r, F.col("s.id") == F.col("r.id"), "full_outer")
    out = joined.select(
        *[_either(c) for c in ("id", "date", "cid", "name", "nameId")],
        F.coalesce(F.col("s.amount"), F.lit(0)).alias("stored_amount"),
        F.coalesce(F.col("s.uv"), F.lit(0)).alias("stored_uv"),
        F.coalesce(F.col("r.amount"), F.lit(0)).alias("log_amount"),
        F.coalesce(F.col("r.uv"), F.lit(0)).alias("log_uv"),
    )
    differs = (F.col("stored_amount") != F.col("log_amount")) | (F.col("stored_uv") != F.col("log_uv"))
    return out.where(differs).join(both_days, "date", "left_semi").select(
        "id", "date", "cid", "name", "nameId", "stored_amount", "stored_uv", "log_amount", "log_uv")

