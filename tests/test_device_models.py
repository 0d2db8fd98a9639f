"""Clusters of videos on small graphs; churn forecasts and device segments on the stored tables."""

import itertools

import pytest

from reelpulse.operators import churn, coview, segments
from reelpulse.plans import reports

PLAY = "uuid string, nameId string, kafkaTopic string, corrupt boolean"


def _clusters(plays):
    """Components by comparing every pair of videos."""
    devices = {}
    for device, video in plays:
        devices.setdefault(video, set()).add(device)
    lowest = {video: video for video in devices}
    for _ in devices:
        for a, b in itertools.permutations(devices, 2):
            if len(devices[a] & devices[b]) >= 2:
                lowest[a] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize("busy_videos", [1, 2, 4, None])
def test_clusters_equal_those_of_all_pairs(spark, busy_videos):
    plays = [(f"d{(i * i) % 11}", f"v{(i * 7) % 23:02}") for i in range(60)]
    plays += [("shared", f"v{i:02}") for i in range(23)] + [("alone", "w1"), ("alone", "w2")]
    rows = [(*play, "movie_play", False) for play in plays + plays[:9]]
    rows += [(None, "x", "movie_play", False), ("", "x", "movie_play", False), ("d1", None, "movie_play", False)]
    found = coview.video_coview_components(spark.createDataFrame(rows, PLAY), busy_videos).collect()
    expected = _clusters(plays)
    assert len(found) == len(expected)
    assert {row["nameId"]: row["component"] for row in found} == expected
    assert all(row["size"] == list(expected.values()).count(row["component"]) for row in found)


def test_no_plays_give_no_clusters(spark):
    assert coview.video_coview_components(spark.createDataFrame([], PLAY)).isEmpty()


def test_churn_forecast_beats_a_constant_guess(spark, sf001):
    quality = reports.churn_model_quality(spark, sf001).first()
    assert quality["log_loss"] < 0.9 * quality["constant_log_loss"]
    assert quality["auc"] > 0.7


def test_each_stored_device_gets_a_forecast(spark, sf001):
    rows = reports.churn_prediction(spark, sf001).collect()
    users = spark.read.parquet(f"{sf001}/user_store.parquet").where("uuid != 'null'")
    assert sorted(row["id"] for row in rows) == sorted(row["id"] for row in users.select("id").collect())
    assert all(0 <= row["churn_probability"] <= 1 for row in rows)


def test_churn_snapshots_look_back_only(spark):
    day = 86_400
    users = spark.createDataFrame(
        [("1", "a", "20260101,20260102", 1, 0, 0, True), ("2", "b", None, None, 0, 0, None), ("3", "null", "", 0, 0, 0, False)],
        "id string, uuid string, activeDates string, click long, movieClick long, moviePlay long, isVip boolean")
    events = spark.createDataFrame([("a", 80, "click"), ("a", 95, "movie_play"), ("a", 95, "click"), (None, 95, "click")],
                                   "uuid string, day long, kafkaTopic string").selectExpr(
        "uuid", f"timestamp_seconds(day * {day}) as ts", "kafkaTopic", "false as corrupt")
    rows = {(row["uuid"], row["period"]): row for row in churn.churn_snapshots(events, users, 99).collect()}
    assert len(rows) == 6
    # periods begin on days 86, 93 and 100
    assert [rows["a", p]["days_away"] for p in ("train", "test", "next")] == [6, 13, 5]
    assert [rows["a", p]["churned"] for p in ("train", "test", "next")] == [1.0, 0.0, None]
    assert [rows["b", p]["days_away"] for p in ("train", "test", "next")] == [15, 15, 15]
    assert rows["a", "next"]["stored_days"] == 2 and rows["b", "next"]["stored_days"] == 0


def test_segments_are_stable_and_described(spark, sf001):
    first, second = (reports.device_segments(spark, sf001).toPandas().sort_values("uuid") for _ in range(2))
    assert (first["segment"].to_numpy() == second["segment"].to_numpy()).all()
    assert set(first["segment"]) == set(range(1, segments.SEGMENTS + 1)) and first["uuid"].is_unique
    for _, rows in first.groupby("segment"):
        assert (rows["segment_devices"] == len(rows)).all()
        assert rows["active_days"].mean() == pytest.approx(rows["segment_active_days"].iloc[0])
