"""Order-dependent steps per device, split so that a busy device is spread out.

Consecutive events of one device are compared inside time buckets
(partitioned by device and bucket), and bucket boundaries are resolved on one
summary row per bucket. A device id shared by many boxes then costs one task
per hour of its traffic instead of one task for its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def gap_sessions(instants: DataFrame, key: str, time_col: str, gap_ms: int,
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """Number sessions per ``key``: a new session starts after a gap above ``gap_ms``.

    ``instants`` has at most one row per (key, time). Returns the input with
    ``session``: 1, 2, ... in time order per key. A gap of exactly ``gap_ms``
    stays in the session.
    """
    bucketed = instants.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_ms)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col)
    marked = bucketed.withColumns({
        "_prev": F.lag(time_col).over(in_bucket),
    }).withColumn(
        "_inner_start", F.when(F.col("_prev").isNotNull() & (F.col(time_col) - F.col("_prev") > gap_ms), 1)
        .otherwise(0))
    marked = marked.withColumn("_inner_seq", F.sum("_inner_start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = marked.groupBy(key, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.sum("_inner_start").alias("_inner_starts"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(across)).withColumn(
        "_opens", F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_ms), 1)
        .otherwise(0))
    summary = summary.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner_starts")).over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = marked.join(summary.select(key, "_bucket", "_opens", "_before"), [key, "_bucket"])
    return numbered.withColumn(
        "session", (F.col("_before") + F.col("_opens") + F.col("_inner_seq")).cast("bigint")).drop(
        "_bucket", "_prev", "_inner_start", "_inner_seq", "_opens", "_before")


def prefix_max_before(rows: DataFrame, order_col: str, value_col: str, block: int = 1024) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a smaller ``order_col``.

    A two-level scan: maxima of blocks of ``block`` consecutive ids are
    scanned first, then each block on its own, so no window holds more than
    one block or one row per block.
    """
    blocked = rows.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bm"))
    earlier_blocks = block_max.withColumn("_before_block", F.max("_bm").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
    in_block = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_before_in_block", F.max(value_col).over(in_block))
    joined = scanned.join(earlier_blocks.select("_block", "_before_block"), "_block")
    return joined.withColumn("max_before", F.greatest("_before_block", "_before_in_block")).drop(
        "_block", "_before_block", "_before_in_block")


def consecutive_pairs(rows: DataFrame, key: str, order_cols: list[str], value_col: str,
                      time_col: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Every pair of consecutive values per ``key`` in ``order_cols`` order.

    Returns ``key, prev, value``. Pairs inside an hour bucket come from a
    window over (key, bucket); the pair across a boundary joins the last value
    of a bucket with the first of the next non-empty bucket of the same key.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_ms)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    inner = bucketed.select(key, F.lag(value_col).over(in_bucket).alias("prev"),
                            F.col(value_col).alias("value")).where(F.col("prev").isNotNull())
    ends = bucketed.groupBy(key, "_bucket").agg(
        F.min_by(value_col, F.struct(*order_cols)).alias("_first"),
        F.max_by(value_col, F.struct(*order_cols)).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    boundary = ends.select(key, F.lag("_last").over(across).alias("prev"), F.col("_first").alias("value")).where(
        F.col("prev").isNotNull())
    return inner.unionByName(boundary)
