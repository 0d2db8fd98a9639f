"""Payloads that are nearly right, and times at the limits; all are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from reelpulse.operators.archive import late_event_report
from reelpulse.operators.decode import decode_events, malformed_events
from reelpulse.operators.dimensions import video_dim_load
from reelpulse.operators.payload import payload_field_profile, schema_drift_report
from reelpulse.streaming.ledger import starting_offsets
from reelpulse.streaming.windows import DeviceSessions, WindowedPlays

COLUMNS = "topic string, partition int, offset bigint, batch_id bigint, value string, ts timestamp"
REASONS = {
    '{"uuid":"u"}': None,
    ' {"uuid":"u"} ': None,
    '{"uuid":"u","rectime":"12"}': None,
    "{'uuid':'u'}": "bad_json",
    '{"uuid":"u"} trailing': "bad_json",
    '{"uuid":"u"}}': "bad_json",
    "NaN": "bad_json",
    '1,"x":2': "bad_json",
    "   ": "bad_json",
    "[{}]": "not_object",
    '"text"': "not_object",
    "null": "null",
    "": "empty",
    None: "null",
    '{"uuid":"u","rectime":"12\\n"}': "bad_rectime",
    '{"uuid":"a","uuid":"u"}': None,
    '{"uuid":"u","dpi":NaN}': "bad_json",
    '{"uuid":"u",}': "bad_json",
}


def records(spark, values):
    import datetime

    ts = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([("click", 0, at, 0, value, ts) for at, value in enumerate(values)], COLUMNS)


def test_each_record_is_good_or_has_its_reason(spark):
    rows = records(spark, REASONS)
    found = {row["value"]: row["reason"] for row in malformed_events(rows).collect()}
    assert found == {value: reason for value, reason in REASONS.items() if reason}
    flags = {row["offset"]: row["corrupt"] for row in decode_events(rows).collect()}
    assert [flags[at] for at in range(len(REASONS))] == [reason is not None for reason in REASONS.values()]


def test_repeated_field_counts_once(spark):
    rows = payload_field_profile(records(spark, ['{"uuid":"a","uuid":""}', '{"uuid":"b"}'])).collect()
    assert [(row["field"], row["present"], row["empty"]) for row in rows] == [("uuid", 2, 1)]


def test_reports_and_catalogues_take_valid_objects_only(spark):
    rows = records(spark, [value for value in REASONS if value and REASONS[value] == "bad_json"])
    assert payload_field_profile(rows).count() == 0
    assert schema_drift_report(records(spark, ["{'odd':1}", '{"odd":1} x', '{"odd":NaN}'])).count() == 0
    assert [r["field"] for r in schema_drift_report(records(spark, ['{"odd":1,"odd":2}'])).collect()] == ["odd"]
    lines = ['{"uuid":"v","title":"good"}', "{'uuid':'v','title':'quotes'}", '{"uuid":"v","title":"tail"} x',
             '{"uuid":"v","title":"number","year":NaN}']
    feed = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert [r["title"] for r in video_dim_load(feed).collect()] == ["good"]


def test_client_times_at_the_limits_stay_in_their_band(spark):
    values = [json.dumps({"kafkaTopic": "click", "rectime": time}) for time in (2**63 - 1, -(2**63))]
    row = late_event_report(decode_events(records(spark, values), passthrough=("ts",))).first()
    assert (row["early"], row["days"]) == (1, 1)


def test_sessions_and_windows_leave_out_times_that_cannot_be_shown(spark, scratch_dir):
    times = (2**63 - 1, -(2**63), 1_772_323_200_000)
    events = [json.dumps({"kafkaTopic": "movie_play", "pkg": "tv.app", "uuid": "u", "rectime": time}) for time in times]
    rows = records(spark, events)
    sessions = DeviceSessions(spark, scratch_dir)
    sessions.handle(rows, 0)
    assert [(row["uuid"], row["events"]) for row in sessions.result().collect()] == [("u", 1)]
    plays = WindowedPlays(spark, scratch_dir, lambda batch: decode_events(batch, passthrough=("batch_id",)).withColumn(
        "cid", F.lit("1")))
    plays.handle(rows, 0)
    assert [(row["cid"], row["plays"]) for row in plays.result().collect()] == [("1", 1)]


@pytest.mark.parametrize("saved,partitions,expected", [
    ([], {"click": 2}, "latest"),
    ([("legacy", 0, 5)], {"click": 2}, "latest"),
    ([("click", 1, 9), ("legacy", 0, 5)], {"click": 2, "page": 1}, {"click": {"0": -1, "1": 9}, "page": {"0": -1}}),
])
def test_start_positions(spark, saved, partitions, expected):
    ledger = spark.createDataFrame(saved, "topic string, partition bigint, untilOffset bigint")
    found = starting_offsets(ledger, partitions=partitions)
    assert (found if found == "latest" else json.loads(found)) == expected
