"""Device-level reports over decoded events: models, places, addresses, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty, utc_day


def _device(col="uuid"):
    """The device id when it is a usable id (not NULL, not empty), else NULL."""
    return F.when(non_empty(F.col(col)), F.col(col))


def device_model_mix(events: DataFrame) -> DataFrame:
    """Events, devices and share of all devices per reported hardware model."""
    readable = events.where(~F.col("corrupt"))
    total = readable.select(F.count_distinct(_device())).scalar()
    return readable.groupBy("bdModel").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_device()).alias("devices"),
    ).withColumn("share_of_devices", F.col("devices").cast("double") / total)


def geo_activity(events: DataFrame) -> DataFrame:
    """Events and devices per reported (country, region, city)."""
    return events.where(~F.col("corrupt")).groupBy("country", "region", "city").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_device()).alias("devices"),
    )


def ip_device_fanout(events: DataFrame, min_devices: int = 2) -> DataFrame:
    """Client addresses used by at least ``min_devices`` distinct devices."""
    grouped = events.where(~F.col("corrupt") & F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count_distinct(_device()).alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return grouped.where(F.col("devices") >= min_devices)


def shared_device_ids(events: DataFrame, min_ips: int = 20, min_models: int = 3,
                      min_channels: int = 3) -> DataFrame:
    """Device ids that look like many devices on one UTC day."""
    grouped = events.where(~F.col("corrupt") & non_empty(F.col("uuid"))).groupBy(
        "uuid", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("bdModel").alias("models"),
        F.count_distinct("channel").alias("channels"),
    )
    return grouped.where((F.col("ips") >= min_ips) | (F.col("models") >= min_models)
                         | (F.col("channels") >= min_channels))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per client-reported session: device, span, events, plays, pages."""
    return events.where(~F.col("corrupt") & non_empty(F.col("session"))).groupBy("session").agg(
        F.min("uuid").alias("uuid"),
        F.count_distinct("uuid").alias("devices"),
        F.min("rectime").alias("start_ms"),
        F.max("rectime").alias("end_ms"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("kafkaTopic") == F.lit("movie_play")).alias("plays"),
        F.count_distinct("page").alias("pages"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Moves from one page to the next with their share of the previous page's moves."""
    moves = events.where(~F.col("corrupt") & F.col("page").isNotNull()).groupBy("prevPage", "page").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct(_device()).alias("devices"),
    )
    per_prev = Window.partitionBy("prevPage")
    return moves.withColumn(
        "share_of_prev", F.col("moves").cast("double") / F.sum("moves").over(per_prev))


# Events of one device are cut into hour buckets so that a device id shared by
# many boxes is spread over many tasks; consecutive values are compared inside
# a bucket and then across bucket boundaries on one summary row per bucket.
_BUCKET_MS = 3_600_000


def _change_counts(rows: DataFrame, field: str, order_cols: list[str]) -> DataFrame:
    """Per device, how often ``field`` changes between consecutive non-NULL values.

    Returns ``uuid, changes, gained`` where ``gained`` counts false → true
    moves (meaningful for boolean fields).
    """
    vals = rows.where(F.col(field).isNotNull()).select("uuid", "_bucket", *order_cols, F.col(field).alias("v"))
    in_bucket = Window.partitionBy("uuid", "_bucket").orderBy(*order_cols)
    marked = vals.withColumn("_prev", F.lag("v").over(in_bucket))
    inner = marked.groupBy("uuid", "_bucket").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("v") != F.col("_prev"))).alias("_changes"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev").cast("string") == F.lit("false"))
                   & (F.col("v").cast("string") == F.lit("true"))).alias("_gained"),
        F.min_by("v", F.struct(*order_cols)).alias("_first"),
        F.max_by("v", F.struct(*order_cols)).alias("_last"),
    )
    across = Window.partitionBy("uuid").orderBy("_bucket")
    stitched = inner.withColumn("_prev_last", F.lag("_last").over(across))
    boundary = F.col("_prev_last").isNotNull() & (F.col("_first") != F.col("_prev_last"))
    boundary_gain = (F.col("_prev_last").isNotNull() & (F.col("_prev_last").cast("string") == F.lit("false"))
                     & (F.col("_first").cast("string") == F.lit("true")))
    return stitched.groupBy("uuid").agg(
        (F.sum("_changes") + F.count_if(boundary)).alias("changes"),
        (F.sum("_gained") + F.count_if(boundary_gain)).alias("gained"),
    )


def user_profile_changes(events: DataFrame) -> DataFrame:
    """Per device, changes of reported address, version code and VIP flag over time."""
    order_cols = ["rectime", "topic", "partition", "offset"]
    rows = (events.where(~F.col("corrupt") & non_empty(F.col("uuid")) & F.col("rectime").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"])
            .withColumn("_bucket", F.floor(F.col("rectime") / F.lit(_BUCKET_MS))))
    ip = _change_counts(rows, "ip", order_cols).select("uuid", F.col("changes").alias("ip_changes"))
    ver = _change_counts(rows, "verCode", order_cols).select("uuid", F.col("changes").alias("version_changes"))
    vip = _change_counts(rows, "isVip", order_cols).select(
        "uuid", F.col("changes").alias("vip_changes"), F.col("gained").alias("vip_gained"))
    joined = ip.join(ver, "uuid", "full_outer").join(vip, "uuid", "full_outer")
    out = joined.select(
        "uuid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("ip_changes", "version_changes", "vip_changes", "vip_gained")])
    return out.where((F.col("ip_changes") > 0) | (F.col("version_changes") > 0) | (F.col("vip_changes") > 0))
