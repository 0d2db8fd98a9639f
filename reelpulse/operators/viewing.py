"""Reports on plays: what to resume, how many run at once, lifetime views, and titles the catalogue lacked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty
from reelpulse.functions.scalars import utc_day

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
FINISHED_PERCENT = 90
_POSITION = ("topic", "partition", "offset")


def continue_watching(events: DataFrame, finished_percent: int = FINISHED_PERCENT) -> DataFrame:
    """Per device, the videos whose last play did not reach the end, with the point reached.

    Only a video's last play counts, so one that was finished and begun again is
    listed. Plays without device, video, time or a percentage are left out.
    """
    plays = events.where(~F.col("corrupt") & (F.col("kafkaTopic") == "movie_play") & non_empty(F.col("uuid"))
                         & non_empty(F.col("nameId")) & F.col("rectime").isNotNull() & F.col("playPerc").between(0, 100))
    last = plays.groupBy("uuid", "nameId").agg(F.max_by(
        F.struct("name", "playPerc", F.col("rectime").alias("last_time")), F.struct("rectime", *_POSITION)).alias("last"))
    return last.select("uuid", "nameId", "last.*").where(F.col("playPerc") < finished_percent)


def _midnight(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * DAY_MS


def peak_concurrent_plays(events: DataFrame, span: DataFrame) -> DataFrame:
    """Per day, the most plays running in the same millisecond, when that was first, and their average number.

    A play is reported when it ends and lasts ``duration`` seconds. ``span`` is one
    row with the dates ``first`` and ``last``. Starts and ends are summed up by hour,
    which gives the plays running at each full hour; so every hour is swept by a
    task of its own.
    """
    bounds = span.select(_midnight(F.col("first")).alias("low"), (_midnight(F.col("last")) + DAY_MS).alias("high"))
    plays = events.where(~F.col("corrupt") & (F.col("kafkaTopic") == "movie_play") & F.col("rectime").isNotNull()
                         & (F.col("duration") > 0)).select(*_POSITION, "rectime", "duration").dropDuplicates(list(_POSITION))
    plays = plays.join(F.broadcast(bounds), F.col("rectime") > F.col("low"))
    # huge durations and times are cut off at the span before anything is multiplied
    begun_before = F.col("duration") > F.expr("(rectime - low) div 1000")
    start = F.when(begun_before, F.col("low")).otherwise(F.col("rectime") - 1000 * F.when(~begun_before, F.col("duration")))
    plays = plays.select(start.alias("start"), F.least("rectime", "high").alias("end"), "high").where("start < high")
    changes = plays.select(F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn(
        "hour", F.col("at") - F.pmod("at", F.lit(HOUR_MS)))

    hours = bounds.select(F.explode(F.sequence("low", F.col("high") - HOUR_MS, F.lit(HOUR_MS))).alias("hour"))
    sums = changes.groupBy("hour").agg(
        F.sum("change").alias("net"), F.sum(F.col("change") * (F.col("hour") + HOUR_MS - F.col("at"))).alias("later"))
    # one row per hour of the span
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.join(sums, "hour", "left").select(
        "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("running"), F.coalesce("later", F.lit(0)).alias("later"))
    steps = changes.select("hour", "at", "change").unionByName(
        hours.select("hour", F.col("hour").alias("at"), F.col("running").alias("change")))
    steps = steps.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    inside = Window.partitionBy("hour").orderBy("at")
    peaks = steps.withColumn("plays", F.sum("change").over(inside)).groupBy("hour").agg(
        F.min_by(F.struct("plays", "at"), F.struct(-F.col("plays"), F.col("at"))).alias("top"))
    busy = F.col("running") * HOUR_MS + F.col("later")
    days = peaks.join(hours, "hour").groupBy((F.col("hour") - F.pmod("hour", F.lit(DAY_MS))).alias("midnight")).agg(
        F.min_by("top", F.struct(-F.col("top.plays"), F.col("top.at"))).alias("top"), F.sum(busy).alias("busy"))
    return days.select(
        F.date_from_unix_date(F.expr(f"midnight div {DAY_MS}").cast("int")).alias("day"),
        F.col("top.plays").cast("bigint").alias("peak"), F.timestamp_millis("top.at").alias("peak_at"),
        (F.col("busy") / F.lit(float(DAY_MS))).alias("average"))


def video_lifetime_views(counts: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video, all views over daily counts (``nameId``, ``date``, ``name``, ``amount``), whatever its title or category."""
    daily = counts.groupBy("nameId", "date").agg(F.sum("amount").alias("views"))
    total = daily.groupBy("nameId").agg(
        F.sum("views").cast("bigint").alias("views"), F.count("date").alias("days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by(F.struct("date", "views"), F.struct(-F.col("views"), F.col("date"))).alias("peak"))
    names = counts.groupBy("nameId").agg(F.count_distinct("name").alias("names"))
    titles = videos.select(F.col("uuid").alias("nameId"), "title")
    return total.join(names, "nameId").join(titles, "nameId", "left").select(
        "nameId", "title", "views", "days", "first_date", "last_date", F.col("peak.date").alias("peak_date"),
        F.col("peak.views").cast("bigint").alias("peak_views"), "names")


def catalogue_lag(events: DataFrame, additions: DataFrame) -> DataFrame:
    """Per day and video id, lookups that the catalogue could not answer yet, and when the video was listed.

    ``events`` carry their arrival time ``ts``; ``additions`` tell when a video
    reached the catalogue. Videos without an addition were there from the start.
    """
    listed = additions.where(non_empty(F.col("uuid"))).groupBy(F.col("uuid").alias("lookupId")).agg(
        F.min("loaded_at").alias("loaded_at"))
    lookups = events.where(~F.col("corrupt") & F.col("lookupId").isNotNull()).select("lookupId", "ts", "videoHit")
    missed = lookups.join(listed, "lookupId", "left").where(
        ~F.col("videoHit") | F.coalesce(F.col("loaded_at") > F.col("ts"), F.lit(False)))
    return missed.groupBy(utc_day("ts").alias("day"), F.col("lookupId").alias("video_id")).agg(
        F.count(F.lit(1)).alias("misses"), F.min("ts").alias("first_miss"), F.max("ts").alias("last_miss"),
        F.max(F.when(F.col("videoHit"), F.col("loaded_at"))).alias("listed_at"))
