"""Which section a play came from, and how many devices are active over rolling spans of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty, path_segments
from reelpulse.operators.metrics import APP_PACKAGE

# Length of the slices in which a session's events are put in order.
SLICE_MS = 600_000
ROLLING_DAYS = {"day_devices": 1, "week_devices": 7, "month_devices": 30}


def play_attribution(events: DataFrame, package: str = APP_PACKAGE, slice_ms: int = SLICE_MS) -> DataFrame:
    """Plays per day and home-screen section last clicked before them in the same session.

    An as-of join without a join of events: clicks and plays of a session are put
    in order within slices of ``slice_ms``, and a slice's last click is carried to
    the later ones. So a device id that many boxes share is spread over as many
    tasks as its sessions have slices. Of clicks at one time the last queue
    position counts. Plays without such a click have a NULL section; repeated
    records count once.
    """
    kind, position = F.col("kafkaTopic"), ("topic", "partition", "offset")
    section = F.when(kind == "click", F.try_element_at(path_segments(F.col("entry1")), F.lit(1)))
    rows = events.where(~F.col("corrupt") & (F.col("pkg") == F.lit(package))).select(
        *position, "date", "uuid", "session", "rectime", section.alias("section"), (kind == "movie_play").alias("play"))
    rows = rows.where(F.col("play") | F.col("section").isNotNull()).dropDuplicates(list(position))
    traced = non_empty(F.col("uuid")) & non_empty(F.col("session")) & F.col("rectime").isNotNull()

    own = ("uuid", "session", "slice")
    ordered = rows.where(traced).withColumn("slice", F.floor(F.col("rectime") / F.lit(slice_ms)))
    before = Window.partitionBy(*own).orderBy("rectime", "play", *position)
    inside = ordered.withColumn("section", F.last("section", ignorenulls=True).over(before)).where("play").groupBy(
        *own, "date", "section").agg(F.count(F.lit(1)).alias("plays"))

    clicks = ordered.where(~F.col("play")).groupBy(*own).agg(F.max_by("section", F.struct("rectime", *position)).alias("last"))
    earlier = Window.partitionBy("uuid", "session").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = clicks.unionByName(inside.select(*own, F.lit(None).cast("string").alias("last"))).groupBy(*own).agg(
        F.max("last").alias("last"))
    carried = slices.select(*own, F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = inside.join(carried, list(own)).select(
        "date", F.coalesce("section", "carried").alias("section"), "uuid", "plays")

    alone = rows.where(F.col("play") & ~F.coalesce(traced, F.lit(False))).groupBy("date", "uuid").agg(
        F.count(F.lit(1)).alias("plays")).select("date", F.lit(None).cast("string").alias("section"), "uuid", "plays")
    device = F.when(non_empty(F.col("uuid")), F.col("uuid"))
    counted = found.unionByName(alone).groupBy("date", "section").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count_distinct(device).alias("devices"))
    return counted.withColumn("share", F.col("plays").cast("double") / F.sum("plays").over(Window.partitionBy("date")))


def rolling_active_devices(events: DataFrame, span: DataFrame, package: str = APP_PACKAGE) -> DataFrame:
    """Per calendar day, the devices active on it and in the 7 and 30 days that end with it.

    ``span`` is one row with the dates ``first`` and ``last``. An active day keeps a
    device in a rolling count until the count's days have passed or the device is
    active again. So each (device, day) adds one arrival and one departure to each
    count, whatever its length, and running sums over the days give the rest.
    """
    day = F.unix_date(F.to_date("date", "yyyyMMdd"))
    bounds = span.select(F.unix_date("first").alias("first"), F.unix_date("last").alias("last"))
    active = events.where(~F.col("corrupt") & (F.col("pkg") == F.lit(package)) & non_empty(F.col("uuid"))
                          & F.col("date").isNotNull()).select("uuid", day.alias("day")).distinct()
    active = active.join(F.broadcast(bounds), F.col("day").between(F.col("first"), F.col("last"))).select("uuid", "day")
    following = F.lead("day").over(Window.partitionBy("uuid").orderBy("day"))
    stays = active.withColumn("next", following)
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(name) for name in ROLLING_DAYS])]
    for name, days in ROLLING_DAYS.items():
        leaves = F.least(F.col("day") + days, F.coalesce(F.col("next"), F.col("day") + days))
        changes.append(F.struct(leaves.alias("day"), *[F.lit(-int(name == other)).alias(other) for other in ROLLING_DAYS]))
    sums = stays.select(F.inline(F.array(*changes))).groupBy("day").agg(*[F.sum(name).alias(name) for name in ROLLING_DAYS])
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    # one row per calendar day
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(sums, "day", "left").select("day", *[
        F.coalesce(F.sum(name).over(until), F.lit(0)).cast("bigint").alias(name) for name in ROLLING_DAYS])
    return counts.select(
        F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("date"), *ROLLING_DAYS,
        F.when(F.col("month_devices") > 0, F.col("day_devices") / F.col("month_devices")).alias("stickiness"))
