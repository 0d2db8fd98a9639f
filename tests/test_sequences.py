"""Bucketed per-device sequence steps against a plain Python walk."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.operators.sequences import gap_sessions, prefix_max_before

GAP = 1_800_000


def _walk_sessions(times):
    out, session, prev = {}, 0, None
    for t in sorted(times):
        if prev is None or t - prev > GAP:
            session += 1
        out[t] = session
        prev = t
    return out


def test_gap_sessions_across_hour_boundaries(spark):
    rng = random.Random(5)
    rows = []
    expected = {}
    for device in ("a", "b", "hot"):
        times = set()
        t = 1_772_000_000_000
        for _ in range(300 if device == "hot" else 30):
            t += rng.choice([1, 60_000, GAP - 1, GAP, GAP + 1, 3 * 3_600_000])
            times.add(t)
        # An instant exactly one gap after an hour-boundary instant, made up for the test.
        times.add(1_772_006_400_000)
        times.add(1_772_006_400_000 + GAP)
        for k, v in _walk_sessions(times).items():
            expected[(device, k)] = v
        rows += [(device, k) for k in times]
    df = spark.createDataFrame(rows, "uuid string, rectime long")
    got = {(r["uuid"], r["rectime"]): r["session"] for r in gap_sessions(df, "uuid", "rectime", GAP).collect()}
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60))
def test_prefix_max_before(spark, values):
    rows = [(i * 7, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["max_before"] for r in prefix_max_before(df, "id", "v", block=4).collect()}
    best = None
    for i, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)
