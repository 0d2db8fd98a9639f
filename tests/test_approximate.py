"""Approximate reports against exact brute-force counts at sf0.01."""

from pyspark.sql import functions as F

from reelpulse.functions import non_empty
from reelpulse.plans import reports
from reelpulse.plans.inputs import readable_events


def test_daily_visitors_estimate_within_bounds(spark, sf001):
    est = reports.approx_daily_visitors(spark, sf001)
    exact = (readable_events(spark, sf001)
             .where((F.col("pkg") == "tv.app") & non_empty(F.col("uuid")))
             .groupBy("date", "cid").agg(F.count_distinct("uuid").alias("exact"), F.count("*").alias("n")))
    joined = est.join(exact, [est.date.eqNullSafe(exact.date), est.cid.eqNullSafe(exact.cid)], "full_outer")
    rows = joined.select("devices_estimate", "exact", "events", "n").collect()
    assert rows
    for r in rows:
        assert r["events"] == r["n"]
        if r["exact"] < 100:
            assert abs(r["devices_estimate"] - r["exact"]) <= 2
        else:
            assert abs(r["devices_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_watch_time_quantiles_within_rank_bounds(spark, sf001):
    est = {r["cid"]: r for r in reports.approx_watch_time_quantiles(spark, sf001).collect()}
    plays = (readable_events(spark, sf001)
             .where((F.col("kafkaTopic") == "movie_play") & F.col("duration").isNotNull())
             .groupBy("cid").agg(F.collect_list("duration").alias("d")).collect())
    assert plays
    for r in plays:
        values, n = r["d"], len(r["d"])
        got = est[r["cid"]]
        assert got["plays"] == n
        for q, v in ((0.5, got["p50"]), (0.9, got["p90"])):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sample_size_and_determinism(spark, sf001):
    first = reports.sampled_events(spark, sf001, fraction=0.1, seed=7)
    second = reports.sampled_events(spark, sf001, fraction=0.1, seed=7)
    n = spark.read.parquet(f"{sf001}/event_log.parquet").count()
    k = first.count()
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
