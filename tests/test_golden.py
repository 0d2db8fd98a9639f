"""Hand-made events through decode, enrichment and the three reports.

Every payload below is made up for the test; the rows include bad JSON, an
unreadable client time, a missing device id and trailing path separators.
"""

from pyspark.sql import functions as F

from reelpulse.operators.decode import decode_events, malformed_events
from reelpulse.operators.dimensions import topic_dim_load, video_dim_load
from reelpulse.operators.enrich import enrich_events
from reelpulse.operators.metrics import content_clicks, home_clicks
from reelpulse.operators.users import user_records

NOW = 1_700_000_000_000

VIDEOS = [
    (1, '{"uuid":"v1","cid":"9","title":"Old"}'),
    (2, '{"uuid":"v1","cid":1,"specialType":10,"title":"Alpha","actor":"A","area":"CN","cat":"drama",'
        '"director":"D","year":2018,"mark":"8.1"}'),
    (3, '{"uuid":"v2","cid":"2","specialType":20}'),
    (4, '{"uuid":"v3",'),
    (5, ''),
]
TOPICS = [
    (1, '{"topicId":"t1","cid":"5","specialType":77,"title":"Autumn","template":"grid"}'),
    (2, '{"topicId":"t2","cid":"5","title":"Plain","template":"list"}'),
]
EVENTS = [
    '{"kafkaTopic":"click","pkg":"tv.app","uuid":"u1","rectime":1571616001000,"entry1":"精选|&a",'
    '"entry1Id":"h|&v1","channel":"c1","region":"GD","isVip":true}',
    '{"kafkaTopic":"click","pkg":"tv.app","uuid":"u1","rectime":1571616003000,"entry1":"精选|&a|&",'
    '"entry1Id":"h|&v1|&","channel":"c2"}',
    '{"kafkaTopic":"movie_play","pkg":"tv.app","uuid":"u1","rectime":"1571616002000","nameId":"v2",'
    '"name":"mine","topicId":"t1"}',
    '{"kafkaTopic":"click","pkg":"tv.app","rectime":1571616004000,"entry1":"精选|&a","entry1Id":"v1"}',
    '{"kafkaTopic":"click","pkg":"tv.app","uuid":"u2","rectime":1571616005000,"entry1":"精选|&a",'
    '"entry1Id":"h|&zz","nameId":"v1","cid":"514"}',
    '{"kafkaTopic":"page","pkg":"tv.app","uuid":"u3","rectime":1571616006000,"nameId":"v1","topicId":"t2"}',
    '{"kafkaTopic":"movie_click","pkg":"other","uuid":"u2","rectime":1571702400000,"nameId":"v1"}',
    '{not json',
    '{"kafkaTopic":"click","pkg":"tv.app","uuid":"u9","rectime":"abc"}',
    '{"kafkaTopic":"click","pkg":"tv.app","uuid":"u1","rectime":1571616020000,"entry1":"精选|&a",'
    '"entry1Id":"h|&v1","channel":"c3"}',
    '{"kafkaTopic":"user_dayly","pkg":"tv.app","uuid":"u2","rectime":1571529600000,"channel":"c9","isVip":true}',
    None,
    '[{}]',
    '',
]


def _records(spark):
    rows = [("t", 0, i, 0 if i < 9 else 1, v) for i, v in enumerate(EVENTS)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, batch_id long, value string")


def _enriched(spark):
    videos = video_dim_load(spark.createDataFrame(VIDEOS, "line_no long, line string"))
    topics = topic_dim_load(spark.createDataFrame(TOPICS, "line_no long, line string"))
    return enrich_events(decode_events(_records(spark)), videos, topics, now=NOW)


def test_catalogue_last_line_wins(spark):
    videos = {r["uuid"]: r for r in video_dim_load(spark.createDataFrame(VIDEOS, "line_no long, line string")).collect()}
    assert set(videos) == {"v1", "v2"}
    assert videos["v1"]["title"] == "Alpha" and videos["v1"]["cid"] == "1" and videos["v1"]["year"] == 2018
    assert videos["v2"]["title"] is None and videos["v2"]["specialType"] == 20


def test_enrichment(spark):
    rows = {r["offset"]: r for r in _enriched(spark).collect()}
    assert len(rows) == len(EVENTS)
    assert (rows[0]["nameId"], rows[0]["cid"], rows[0]["name"], rows[0]["specId"]) == ("v1", "1", "Alpha", 10)
    assert rows[1]["nameId"] == "v1"
    assert (rows[2]["cid"], rows[2]["name"], rows[2]["specId"], rows[2]["topicTitle"]) == ("2", None, 77, "Autumn")
    assert (rows[4]["nameId"], rows[4]["cid"], rows[4]["name"]) == ("v1", "514", None)
    assert rows[5]["specId"] is None and rows[5]["topicTitle"] == "Plain"
    assert rows[6]["date"] == "20191022"
    for bad in (7, 8, 11, 12, 13):
        assert rows[bad]["corrupt"] and rows[bad]["date"] is None and rows[bad]["uuid"] is None
    assert rows[10]["date"] == "20191020"


def test_malformed_reasons(spark):
    reasons = {r["offset"]: r["reason"] for r in malformed_events(_records(spark)).collect()}
    assert reasons == {7: "bad_json", 8: "bad_rectime", 11: "null", 12: "not_object", 13: "empty"}


def test_home_and_content_clicks(spark):
    home = {(r["date"], r["cid"]): (r["amount"], r["uv"]) for r in home_clicks(_enriched(spark)).collect()}
    assert home == {("20191021", "1"): (4, 2), ("20191021", "514"): (1, 1)}
    content = {(r["cid"], r["name"], r["nameId"]): (r["amount"], r["uv"])
               for r in content_clicks(_enriched(spark)).collect()}
    assert content == {("1", "Alpha", "v1"): (5, 3), ("2", "null", "v2"): (1, 1), ("514", "null", "v1"): (1, 1)}


def test_user_records(spark):
    users = {r["uuid"]: r for r in user_records(_enriched(spark), now=NOW).collect()}
    assert set(users) == {"u1", "u2", "null"}
    u1 = users["u1"]
    assert (u1["channel"], u1["province"], u1["isVip"], u1["click"], u1["moviePlay"]) == ("c1", "GD", True, 3, 1)
    assert (u1["firstTime"], u1["lastTime"], u1["activeDates"]) == (1571616001000, 1571616020000, "20191021")
    u2 = users["u2"]
    assert u2["activeDates"] == "20191020,20191021,20191022" and u2["channel"] == "c9"
    assert users["null"]["pkg"] == "tv.app" and users["null"]["channel"] == "null"


def test_enrichment_plan_has_no_python(spark):
    plan = _enriched(spark)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_user_records_counts(spark):
    total = user_records(_enriched(spark), now=NOW).agg(F.sum("click")).first()[0]
    assert total == 5
