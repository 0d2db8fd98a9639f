"""Graph reports over viewing sequences: stationary rank of the play-to-play graph."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import non_empty
from reelpulse.operators.sequences import consecutive_pairs


def play_transitions(events: DataFrame) -> DataFrame:
    """Weighted edges ``src -> dst``: how often a device played ``dst`` right after ``src``.

    Plays are ordered per device by (rectime, topic, partition, offset), one
    per queue position; repeats of the same video add no edge.
    """
    plays = (events.where(~F.col("corrupt") & (F.col("kafkaTopic") == F.lit("movie_play"))
                          & non_empty(F.col("uuid")) & non_empty(F.col("nameId")) & F.col("rectime").isNotNull())
             .select("uuid", "nameId", "rectime", "topic", "partition", "offset")
             .dropDuplicates(["topic", "partition", "offset"]))
    pairs = consecutive_pairs(plays, "uuid", ["rectime", "topic", "partition", "offset"], "nameId", "rectime")
    return pairs.where(F.col("prev") != F.col("value")).groupBy(
        F.col("prev").alias("src"), F.col("value").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 300, partitions: int | None = None,
             checkpoint_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum over u -> v of rank(u) * w(u,v) / out(u)
    + dangling rank / N). The edges are hash-partitioned by source and cached
    once, the ranks are partitioned the same way, so each power step shuffles
    only the contributions. Each step is cached, and every
    ``checkpoint_every`` steps it is checkpointed to the session's checkpoint
    folder, which bounds the lineage a lost executor has to recompute.
    Iterates until the L1 change falls below ``tolerance``.
    Returns ``nameId, rank, in_weight, out_weight``.
    """
    spark = edges.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    degrees = (nodes.join(out_w, "node", "left").join(in_w, "node", "left")
               .select("node", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
                       F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"))
               .repartition(parts, "node").checkpoint())
    stats = degrees.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_weight") == 0).alias("sinks")).first()
    n = stats["n"]
    # Checkpointed, so every power step plans against a plain scan instead of
    # the whole lineage that produced the edges.
    links = (edges.join(out_w.withColumnRenamed("node", "src"), "src")
             .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
             .repartition(parts, "src").checkpoint())
    ranks = degrees.select("node", "out_weight", F.lit(1.0 / n if n else 0.0).alias("rank"))
    dangling = stats["sinks"] / n if n else 0.0
    previous = None
    try:
        for step in range(max_iterations if n else 0):
            # Each step reads the previous ranks once, so the plan grows by one
            # join per step and is cut at every checkpoint.
            spread = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
                F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            base = (1.0 - damping) / n + damping * dangling / n
            stepped = degrees.join(spread, "node", "left").select(
                "node", "out_weight",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"))
            if (step + 1) % checkpoint_every == 0:
                stepped = stepped.checkpoint()
            else:
                stepped = stepped.persist(StorageLevel.MEMORY_AND_DISK)
            # One pass gives the change of this step and the rank held by videos
            # without out-edges, which the next step spreads evenly.
            moved = stepped.alias("new").join(ranks.alias("old"), "node").agg(
                F.sum(F.abs(F.col("new.rank") - F.col("old.rank"))).alias("change"),
                F.coalesce(F.sum(F.when(F.col("new.out_weight") == 0, F.col("new.rank"))), F.lit(0.0))
                .alias("dangling"),
            ).first()
            if previous is not None:
                previous.unpersist()
            previous = ranks = stepped
            dangling = moved["dangling"]
            if moved["change"] < tolerance:
                break
        else:
            if n:
                raise RuntimeError(f"ranks still change after {max_iterations} steps")
    finally:
        edges.unpersist()
    return ranks.join(degrees.select("node", "in_weight"), "node").select(
        F.col("node").alias("nameId"), "rank", "in_weight", "out_weight")
