"""Clusters of videos that the same devices played."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import non_empty

#: devices that must have played both of two videos to link them
LINKING_DEVICES = 2


def played_videos(events: DataFrame) -> DataFrame:
    """Distinct ``uuid``, ``nameId`` of the readable plays that name both."""
    return events.where(~F.col("corrupt") & (F.col("kafkaTopic") == F.lit("movie_play")) & non_empty(F.col("uuid"))
                        & non_empty(F.col("nameId"))).select("uuid", "nameId").distinct()


def coview_links(plays: DataFrame, busy_videos: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the videos which chains of shared devices connect.

    ``plays`` holds distinct (``uuid``, ``nameId``) and is read several times. Two
    videos belong together when at least two devices played both. Only devices
    with up to ``busy_videos`` videos list their pairs of videos. Of a busier
    device, no pairs are listed:

    * a pair that one other device lists too is looked up among the busy devices
      of its two videos;
    * all videos that the same two busy devices played are linked to the first
      of them, which connects them as well as all their pairs would.

    With the default limit, the square root of the number of plays, there are no
    more busy devices than that, so the rows made grow at most with the plays
    to the power of 1.5, whatever a single device has played.
    """
    limit = busy_videos or math.isqrt(plays.count()) + 1
    busy = plays.groupBy("uuid").count().where(F.col("count") > limit).select("uuid")
    few = plays.join(busy, "uuid", "left_anti")
    pairs = few.select("uuid", F.col("nameId").alias("a")).join(few.select("uuid", F.col("nameId").alias("b")), "uuid") \
        .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("devices"))

    held = plays.join(busy, "uuid", "left_semi").groupBy("nameId").agg(F.sort_array(F.collect_list("uuid")).alias("held"))
    first, second = (held.select(F.col("nameId").alias(end), F.col("held").alias(f"held_{end}")) for end in ("a", "b"))
    linked = pairs.join(first, "a", "left").join(second, "b", "left").where(
        (F.col("devices") >= LINKING_DEVICES) | F.arrays_overlap("held_a", "held_b")).select("a", "b")

    # each busy device of a video with those after it
    one = held.select("nameId", "held", F.posexplode("held").alias("at", "one"))
    both = one.select("nameId", "one", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("other"))
    centre = both.groupBy("one", "other").agg(F.min("nameId").alias("a"))
    stars = both.join(centre, ["one", "other"]).where("a < nameId").select("a", F.col("nameId").alias("b"))
    return linked.union(stars).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every end of a link (``a``, ``b``).

    Each node takes the least component among its neighbours, then the component
    of that one, until nothing changes. Every step is checkpointed, so a lost
    executor costs one step at most.
    """
    ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = ends.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        named = found.select(F.col("node").alias("b"), F.col("component").alias("near"))
        near = ends.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = found.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        above = found.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        step = lower.join(above, "lower").select(
            "node", F.col("above").alias("component"), (F.col("above") != F.col("component")).alias("moved")).checkpoint()
        found = step.select("node", "component")
        if step.where("moved").isEmpty():
            return found


def video_coview_components(events: DataFrame, busy_videos: int | None = None) -> DataFrame:
    """Every played video with its cluster, named by the cluster's least video id, and the cluster's size.

    Clusters join videos that at least two devices both played, directly or over
    other videos. A video without such a partner is alone.
    """
    plays = played_videos(events).checkpoint()
    found = components(coview_links(plays, busy_videos)).withColumnRenamed("node", "nameId")
    named = plays.select("nameId").distinct().join(found, "nameId", "left").select(
        "nameId", F.coalesce("component", "nameId").alias("component"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "component").select("nameId", "component", "size")
