"""Reading corpus tables, storing intermediate tables, and ranking rows in parallel."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root

ROWS_PER_BUCKET = 50_000
GROUP_BYTES = 8_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage: what was computed once survives the loss of any
    executor and is not computed again by later branches. The folders stay
    until the deployment expires its checkpoint storage, because the returned
    rows are read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unit_interval(hashed: Column) -> Column:
    """Map a 64-bit hash to [0, 1), keeping the order of its unsigned value."""
    return F.shiftrightunsigned(hashed, 11) * F.lit(2.0**-53)


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, -(-rows // rows_per_bucket))


def ranked(df: DataFrame, key: Column, place: Column, ties: list[Column], buckets: int,
           rank: str, total: str | None = None) -> DataFrame:
    """Add each row's 0-based rank within ``key``, ordered by ``place`` in [0, 1), then ``ties``.

    A key may hold any share of the rows: they are cut into ``buckets`` ranges
    of ``place``, ranked there in parallel, and shifted by the number of rows
    in the key's earlier ranges. ``total`` names a column for the key's size.
    """
    cut = df.withColumn("_key", key).withColumn(
        "_bucket", F.least(F.floor(place * buckets), F.lit(buckets - 1)).cast("int"))
    sizes = cut.groupBy("_key", "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_key").orderBy("_bucket")
    sizes = sizes.select(
        F.col("_key").alias("_key2"), F.col("_bucket").alias("_bucket2"),
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("_key")).alias("_all"))
    inside = Window.partitionBy("_key", "_bucket").orderBy(place, *ties)
    out = (cut.withColumn("_in", F.row_number().over(inside))
           .join(sizes, F.col("_key").eqNullSafe(F.col("_key2")) & (F.col("_bucket") == F.col("_bucket2")))
           .withColumn(rank, F.col("_before") + F.col("_in") - 1))
    if total:
        out = out.withColumn(total, F.col("_all"))
    return out.drop("_key", "_bucket", "_key2", "_bucket2", "_before", "_all", "_in", "_rows")


def in_groups(docs: DataFrame, text: str = "text", group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Add ``_group`` and return the number of groups too. It spreads the rows over groups of about ``group_bytes`` of text.

    A group is a unit of work that asks for the corpus statistics of its own
    texts only. Its number depends on the row's values alone, so that a task run
    again gets the same rows.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-total // group_bytes))
    values = [F.col(f"`{name}`") for name in docs.columns if name != text]
    place = F.pmod(F.xxhash64(*values, F.length(text)), F.lit(groups)).cast("int")
    return docs.withColumn("_group", place), groups
