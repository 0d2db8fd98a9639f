"""Behavioural segments of devices."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty, utc_day

FEATURES = ("active_days", "log_events", "click_share", "detail_share", "play_share", "log_watch_minutes")
SEGMENTS = 6


def device_behaviour(events: DataFrame) -> DataFrame:
    """One row per device of the readable events: active days, events, mix of actions and watch time.

    Days are those of arrival (``ts``). The counts per day come first, so the work on a
    device id that many boxes share is spread.
    """
    kind = F.col("kafkaTopic")
    watched = F.when((kind == "movie_play") & (F.col("duration") > 0), F.col("duration").cast("double"))
    daily = events.where(~F.col("corrupt") & non_empty(F.col("uuid"))).groupBy("uuid", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "movie_click").alias("details"), F.count_if(kind == "movie_play").alias("plays"),
        F.coalesce(F.sum(watched), F.lit(0.0)).alias("seconds"))
    total = daily.groupBy("uuid").agg(F.count(F.lit(1)).alias("active_days"), *[
        F.sum(name).alias(name) for name in ("events", "clicks", "details", "plays", "seconds")])
    return total.select(
        "uuid", "active_days", "events", F.log1p("events").alias("log_events"),
        (F.col("clicks") / F.col("events")).alias("click_share"), (F.col("details") / F.col("events")).alias("detail_share"),
        (F.col("plays") / F.col("events")).alias("play_share"), (F.col("seconds") / 60).alias("watch_minutes"),
        F.log1p(F.col("seconds") / 60).alias("log_watch_minutes"))


def device_segments(behaviour: DataFrame, segments: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Each device with its segment, found by k-means on scaled features, and what is typical of the segment.

    Segments are numbered from 1 by falling mean of active days. ``segment_*`` columns hold
    the segment's number of devices and the means that describe it. Rows are put in
    a fixed order and number of partitions first, so that a seed gives the same
    segments again. There are fewer segments if fewer devices differ.
    """
    parts = int(behaviour.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = behaviour.repartition(parts, "uuid").sortWithinPartitions("uuid").checkpoint()
    if fixed.isEmpty():
        placed = fixed.withColumn("_cluster", F.lit(0))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(fixed)
        scaled = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True).fit(vectors).transform(vectors)
        model = KMeans(k=segments, seed=seed, featuresCol="_scaled", predictionCol="_cluster").fit(scaled)
        placed = model.transform(scaled).drop("_raw", "_scaled")
    means = placed.groupBy("_cluster").agg(F.count(F.lit(1)).alias("segment_devices"), *[
        F.avg(name).alias(f"segment_{name}")
        for name in ("active_days", "events", "click_share", "detail_share", "play_share", "watch_minutes")])
    # one row per segment
    numbered = means.withColumn("segment", F.row_number().over(
        Window.orderBy(F.desc("segment_active_days"), F.desc("segment_devices"), "_cluster")))
    return placed.join(F.broadcast(numbered), "_cluster").select(
        "uuid", "segment", "active_days", "events", "watch_minutes", *[c for c in means.columns if c != "_cluster"])
