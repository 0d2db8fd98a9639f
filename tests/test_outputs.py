"""Console JSON write-back and the day-partitioned archive, on the made-up golden events."""

import json

from pyspark.sql import functions as F

from reelpulse import sources
from reelpulse.operators.console import console_json
from reelpulse.operators.decode import decode_events
from reelpulse.operators.dimensions import topic_dim_load, video_dim_load
from reelpulse.operators.enrich import enrich_events
from reelpulse.plans import jobs
from reelpulse.streaming.tasks import ArchiveTask

from tests.test_golden import EVENTS, NOW, TOPICS, VIDEOS, _records


def _enriched_raw(spark):
    videos = video_dim_load(spark.createDataFrame(VIDEOS, "line_no long, line string"))
    topics = topic_dim_load(spark.createDataFrame(TOPICS, "line_no long, line string"))
    decoded = decode_events(_records(spark), keep_raw=True)
    return enrich_events(decoded, videos, topics, now=NOW)


def test_console_json_writes_back_enrichment(spark):
    enriched = _enriched_raw(spark)
    rows = {r["offset"]: json.loads(r["json"]) for r in enriched.select("offset", console_json(enriched).alias("json")).collect()}
    first = rows[0]
    assert first["nameId"] == "v1" and first["name"] == "Alpha" and str(first["cid"]) == "1"
    assert first["specId"] == 10 and first["year"] == 2018 and first["date"] == "20191021"
    assert first["entry1Id"] == "h|&v1" and first["isVip"] is True and first["channel"] == "c1"
    third = rows[2]
    assert "name" not in third and third["topic"] == "Autumn" and third["specId"] == 77
    assert third["rectime"] == "1571616002000"
    miss = rows[4]
    assert miss["nameId"] == "v1" and miss["cid"] == "514" and "name" not in miss
    for bad in (7, 8, 11, 12, 13):
        assert rows[bad] == {}
    assert len(rows) == len(EVENTS)


def test_console_json_parses_a_payload_once(spark):
    enriched = _enriched_raw(spark)
    plan = enriched.select(console_json(enriched).alias("json"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType") == 1


def test_console_json_keeps_the_last_of_repeated_names(spark):
    # made up for the test: a field that comes three times, and one that the enrichment replaces
    line = '{"kafkaTopic":"page","more":1,"date":"x","more":[2],"other":null,"more":{"a":3},"date":"y"}'
    records = spark.createDataFrame([("page", 0, 0, line)], "topic string, partition int, offset long, value string")
    videos = video_dim_load(spark.createDataFrame(VIDEOS, "line_no long, line string"))
    topics = topic_dim_load(spark.createDataFrame(TOPICS, "line_no long, line string"))
    enriched = enrich_events(decode_events(records, keep_raw=True), videos, topics, now=0)
    found = json.loads(enriched.select(console_json(enriched)).first()[0])
    assert found == {"kafkaTopic": "page", "more": {"a": 3}, "other": None, "date": "19700101"}


def test_console_job_goes_over_the_archive_once(spark, sf0001):
    written = jobs.console_event_log(spark, sf0001)
    assert not [path for path in written.inputFiles() if "event_log.parquet" in path]
    assert written.count() == sources.event_log(spark, sf0001).count()


def test_archive_replay_replaces_the_batch(spark, scratch_dir):
    enriched = _enriched_raw(spark)
    task = ArchiveTask(spark, scratch_dir)
    task.run(enriched, 0, NOW)
    once = sorted(map(tuple, task.read().collect()))
    # as if the job had died before its commit, and started again
    retried = ArchiveTask(spark, scratch_dir)
    retried.store(enriched, 0, NOW)
    again = sorted(map(tuple, task.read().collect()))
    assert once == again
    assert len(once) == enriched.where(~F.col("corrupt")).count()
    quarantined = spark.read.parquet(task.quarantine_path)
    assert quarantined.count() == enriched.where(F.col("corrupt")).count()
