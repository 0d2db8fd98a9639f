"""Micro-batches of a stored archive: how their rows are shared out and what is cached of them."""

from pyspark.sql import functions as F

from reelpulse.operators.users import USER_EVENT_COLUMNS
from reelpulse.plans import jobs
from reelpulse.sources.tables import spread_part_for_cpu
from reelpulse.streaming.app import POSITION_COLUMNS
from reelpulse.streaming.tasks import Task


class Seen(Task):
    """Keeps the columns of each batch and how many of its partitions have rows."""

    def __init__(self, columns_read=None):
        self.columns_read = columns_read
        self.columns, self.partitions = [], []

    def run(self, enriched, batch_id, now, positions=None):
        self.columns.append(enriched.columns)
        self.partitions.append(enriched.select(F.spark_partition_id()).distinct().count())


def _archive(spark, folder, files):
    """An archive in the order of its batches, with one file for each; the events are made up for the test."""
    event = F.format_string('{"kafkaTopic":"click","uuid":"made-up-%d","rectime":1772323208926}', "id")
    rows = spark.range(0, 400 * files, 1, files).select(
        F.lit("click").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(None).cast("string").alias("key"), event.alias("value"), F.timestamp_seconds("id").alias("ts"),
        F.floor(F.col("id") / 400).alias("batch_id"))
    rows.write.parquet(f"{folder}/log")
    return spark.read.parquet(f"{folder}/log")


def test_micro_batch_from_one_file_uses_all_cores(spark, sf0001, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    log, seen = _archive(spark, scratch_dir, 2 * cores), Seen()
    jobs.replay_archive(spark, sf0001, scratch_dir, [seen], log=log, most_records=400 * cores)
    jobs.replay_archive(spark, sf0001, scratch_dir, [seen], log=log.where("batch_id = 1"))
    assert len(seen.partitions) == 3
    assert seen.partitions[-1] == cores


def test_rows_that_are_spread_already_stay(spark):
    even = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism)
    assert spread_part_for_cpu(even) is even
    assert spread_part_for_cpu(even.where("id < 0")).count() == 0


def test_only_columns_that_tasks_read_are_cached(spark, sf0001, scratch_dir):
    log = _archive(spark, scratch_dir, 1)
    some, every = Seen(USER_EVENT_COLUMNS), Seen()
    jobs.replay_archive(spark, sf0001, scratch_dir, [some], log=log)
    assert set(some.columns[0]) == {*POSITION_COLUMNS, *USER_EVENT_COLUMNS}
    jobs.replay_archive(spark, sf0001, scratch_dir, [some, every], log=log)
    assert {"videoHit", "duration"} < set(every.columns[0])
