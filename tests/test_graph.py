"""PageRank of the play-to-play graph against a dense computation in numpy."""

import numpy as np

from reelpulse.operators.graph import pagerank, play_transitions


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0)
        new = (1 - damping) / n + damping * (m @ spread + rank[out == 0].sum() / n)
        if np.abs(new - rank).sum() < 1e-15:
            break
        rank = new
    return {v: rank[index[v]] for v in nodes}


def test_pagerank_matches_dense(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("d", "a", 1), ("b", "e", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["nameId"]: r for r in pagerank(df, tolerance=1e-13, checkpoint_every=3).collect()}
    expected = _dense_pagerank(edges)
    assert set(got) == set(expected)
    for v, rank in expected.items():
        assert abs(got[v]["rank"] - rank) < 1e-9
    assert abs(sum(r["rank"] for r in got.values()) - 1.0) < 1e-9
    assert (got["a"]["in_weight"], got["a"]["out_weight"]) == (3, 4)
    assert (got["e"]["in_weight"], got["e"]["out_weight"]) == (2, 0)


def test_play_transitions_follow_each_device(spark):
    # Made-up plays: device u1 crosses an hour boundary and replays a video.
    hour = 3_600_000
    rows = [
        ("u1", "v1", 1_000, 0), ("u1", "v1", 2_000, 1), ("u1", "v2", hour - 1, 2), ("u1", "v3", hour + 5, 3),
        ("u1", "v1", 5 * hour, 4), ("u2", "v2", 10, 5), ("u2", "v3", 20, 6), ("u2", "v3", 20, 6),
        ("", "v9", 30, 7), ("u3", None, 40, 8),
    ]
    df = spark.createDataFrame(
        [(u, v, t, "movie_play", "movie_play", 0, o, False) for u, v, t, o in rows],
        "uuid string, nameId string, rectime long, kafkaTopic string, topic string, partition int, "
        "offset long, corrupt boolean")
    got = {(r["src"], r["dst"]): r["weight"] for r in play_transitions(df).collect()}
    assert got == {("v1", "v2"): 1, ("v2", "v3"): 2, ("v3", "v1"): 1}
