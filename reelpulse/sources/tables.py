"""Batch readers for the tables a deployment keeps as Parquet.

``root`` is a folder holding one ``<name>.parquet`` per table. Readers return
plain DataFrames, so filters and column selections made later reach the
Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "event_log",
    "video_feed",
    "topic_feed",
    "offset_ledger",
    "user_store",
    "home_store",
    "content_store",
    "catalogue_additions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, infer_schema: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with the table's known layout unless ``infer_schema``."""
    from reelpulse.schemas import TABLE_SCHEMAS

    schema = None if infer_schema else TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """Archived queue records: topic, partition, offset, key, value, ts, batch_id."""
    return read_table(spark, root, "event_log")


def video_feed(spark: SparkSession, root: str) -> DataFrame:
    """Video catalogue download as JSON lines: line_no, line."""
    return read_table(spark, root, "video_feed")


def topic_feed(spark: SparkSession, root: str) -> DataFrame:
    """Curated-collection catalogue download as JSON lines: line_no, line."""
    return read_table(spark, root, "topic_feed")


def offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_ledger")


def user_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_store")


def home_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "home_store")


def content_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "content_store")


def feed_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue download in JSON-lines text (gzip if named ``*.gz``).

    Returns ``source_file, line_no, line``. Within one file ``line_no``
    increases with the position of the line; across files, order by
    ``(source_file, line_no)`` so the later line of a repeated key wins. Gzip
    files are not splittable, so each is read in order by one task.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer splits.

    A file written as one row group is read by one task; the JSON decode that
    follows is CPU-bound, so such an input is redistributed round-robin
    before it. A large input already has more splits than cores and is
    returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Rows that one task decodes in well under a minute.
ROWS_PER_TASK = 500_000


def spread_part_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a part of a stored table over the cluster's cores when few splits hold most of it.

    An archive is stored in the order of its batches, so a run of them lies in a
    few neighbouring splits, however many the archive has. The rows are therefore
    counted per split, which reads only the columns that choose them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.select(F.spark_partition_id().alias("split")).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    largest, total = splits.agg(F.max("rows"), F.sum("rows")).first()
    if total and 2 * largest * cores > 3 * total:
        return df.repartition(max(cores, -(-total // ROWS_PER_TASK)))
    return df
