"""Catalogue feeds as gzip JSON-lines files, and queue start positions from the ledger."""

import gzip
import json
import os

from reelpulse.operators.dimensions import video_dim_load
from reelpulse.sources import feed_from_text
from reelpulse.streaming.ledger import starting_offsets


def _write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_gzip_feeds_last_line_wins_across_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    # Made-up catalogue lines: v1 is listed in both files, the later file wins.
    _write_gz(os.path.join(folder, "part-000.json.gz"), [
        '{"uuid":"v1","title":"Old","year":"1999"}',
        '{"uuid":"v2","title":"Kept","cid":7}',
        '{"uuid":"v3",',
        '',
    ])
    _write_gz(os.path.join(folder, "part-001.json.gz"), [
        '{"uuid":"v1","title":"New","year":2001}',
        '{"uuid":"","title":"no key"}',
    ])
    feed = feed_from_text(spark, os.path.join(folder, "*.json.gz"))
    videos = {r["uuid"]: r for r in video_dim_load(feed, order=("source_file", "line_no")).collect()}
    assert set(videos) == {"v1", "v2"}
    assert videos["v1"]["title"] == "New" and videos["v1"]["year"] == 2001
    assert videos["v2"]["cid"] == "7"


def test_starting_offsets_from_ledger(spark):
    ledger = spark.createDataFrame(
        [("a", "click", 0, 10, 15), ("b", "click", 1, 3, 9), ("c", "page", 0, 1, 2)],
        "id string, topic string, partition long, fromOffset long, untilOffset long")
    assert json.loads(starting_offsets(ledger)) == {"click": {"0": 15, "1": 9}, "page": {"0": 2}}
    assert json.loads(starting_offsets(ledger, ["page"])) == {"page": {"0": 2}}
