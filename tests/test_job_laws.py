"""Laws of the intake schedule and the custom job at sf0.01."""

from pyspark.sql import functions as F

from reelpulse import sources
from reelpulse.plans import jobs
from reelpulse.plans.inputs import enriched_events
from reelpulse.streaming.intake import RANGE_SCHEMA, records_in
from reelpulse.streaming.tasks import UserRecordsTask


def test_throttled_intake_caps_every_partition(spark, sf0001, scratch_dir):
    log = sources.event_log(spark, sf0001)
    # made up for the test: one partition lags behind the others by its whole history
    lagging = log.withColumn("topic", F.when(F.col("partition") == 0, F.col("topic")).otherwise("quiet")).where(
        (F.col("topic") != "quiet") | (F.col("offset") % 50 == 0))
    for name in ("video_feed", "topic_feed"):
        sources.tables.read_table(spark, sf0001, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    lagging.write.parquet(f"{scratch_dir}/event_log.parquet")
    rows = jobs.throttled_intake(spark, scratch_dir, rate=4, interval_seconds=10).collect()
    assert max(r["distinct_offsets"] for r in rows) <= 40 and len({r["micro_batch"] for r in rows}) > 2
    assert all(r["untilOffset"] - r["fromOffset"] <= 40 for r in rows)
    assert sum(r["records"] for r in rows) == lagging.count()


def test_micro_batch_of_thousands_of_partitions(spark):
    # made up for the test: 3,000 partitions with offsets 0 to 4, of which a micro-batch takes one to three
    log = spark.range(15_000).select(F.lit("click").alias("topic"), (F.col("id") % 3_000).cast("int").alias("partition"),
                                     F.floor(F.col("id") / 3_000).alias("offset"))
    ranges = spark.createDataFrame([("click", at, at % 3, 3) for at in range(3_000)], RANGE_SCHEMA)
    taken = records_in(log, ranges)
    assert taken.count() == 6_000 and taken.columns == log.columns
    assert taken.where((F.col("offset") < F.col("partition") % 3) | (F.col("offset") > 2)).isEmpty()


def test_custom_job_stores_its_transform(spark, sf001):
    stored = jobs.custom_job_run(spark, sf001)
    direct = jobs.page_views_daily(enriched_events(spark, sf001))
    cols = ["id", "date", "page", "views", "visitors"]
    assert sorted(map(tuple, stored.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))


def test_replay_in_many_micro_batches_changes_nothing(spark, sf0001, scratch_dir):
    found = []
    for name, most in (("one", 10**9), ("many", 250)):
        task = UserRecordsTask(spark, f"{scratch_dir}/{name}", seed=sources.user_store(spark, sf0001))
        app = jobs.replay_archive(spark, sf0001, f"{scratch_dir}/{name}", [task], most_records=most)
        found.append(sorted(map(str, task.read().collect())))
    assert len(app.batches_seen) > 2 and found[0] == found[1]
