"""Replay safety and batching laws of the stored-table tasks, on made-up events."""

import pytest
from pyspark.sql import functions as F

from reelpulse.operators.users import user_records
from reelpulse.streaming.tasks import ADDITIVE, EXACT, DailyCountsTask, UserRecordsTask

from tests.test_golden import NOW, _enriched


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    events = _enriched(spark)
    task = DailyCountsTask(spark, scratch_dir, "home", ADDITIVE)
    task.run(events, 0, NOW)
    first = _rows(task.read(), ["id", "uv", "amount", "addtime"])
    task.run(events, 0, NOW)
    assert _rows(task.read(), ["id", "uv", "amount", "addtime"]) == first
    task.run(events, 1, NOW)
    doubled = {r[0]: (r[1], r[2]) for r in _rows(task.read(), ["id", "uv", "amount"])}
    assert all(v == (2 * u, 2 * a) for (k, (u, a)), v in zip(
        {r[0]: (r[1], r[2]) for r in first}.items(), doubled.values()))


def test_additive_counts_visitors_per_batch(spark, scratch_dir):
    events = _enriched(spark)
    task = DailyCountsTask(spark, scratch_dir, "home", ADDITIVE)
    task.run(events, 0, NOW)
    got = {(r["date"], r["cid"]): (r["uv"], r["amount"]) for r in task.read().collect()}
    # u1 clicks in archived batches 0 and 1, so the additive visitor count is 3.
    assert got[("20191021", "1")] == (3, 4)


def test_exact_counts_do_not_depend_on_batching(spark, scratch_dir):
    events = _enriched(spark)
    whole = DailyCountsTask(spark, f"{scratch_dir}/whole", "content", EXACT)
    whole.run(events, 0, NOW)
    split = DailyCountsTask(spark, f"{scratch_dir}/split", "content", EXACT)
    split.run(events.where(F.col("batch_id") == 0), 0, NOW)
    split.run(events.where(F.col("batch_id") == 1), 1, NOW)
    split.run(events.where(F.col("batch_id") == 1), 1, NOW)
    cols = ["id", "uv", "amount"]
    assert _rows(whole.read(), cols) == _rows(split.read(), cols)


def test_user_records_fold_matches_batch_by_batch(spark, scratch_dir):
    events = _enriched(spark)
    folded = UserRecordsTask(spark, f"{scratch_dir}/folded", ADDITIVE)
    folded.run(events, 0, NOW)
    stepwise = UserRecordsTask(spark, f"{scratch_dir}/stepwise", ADDITIVE)
    stepwise.run(events.where(F.col("batch_id") == 0), 0, NOW)
    stepwise.run(events.where(F.col("batch_id") == 1), 1, NOW)
    cols = [c for c in folded.read().columns]
    assert _rows(folded.read(), cols) == _rows(stepwise.read(), cols)
    u2 = {r["uuid"]: r for r in folded.read().collect()}["u2"]
    assert (u2["firstTime"], u2["lastTime"], u2["isVip"]) == (1571616005000, 1571529600000, True)


@pytest.mark.parametrize("stored", [False, True])
def test_exact_user_records_do_not_depend_on_batching(spark, scratch_dir, stored):
    events = _enriched(spark).withColumn("isVip", F.col("offset") % 2 == 0)
    seed = None
    if stored:
        seed = user_records(events.where("batch_id = 0"), now=NOW).withColumn("isVip", F.lit(None).cast("boolean"))
    found = []
    for name, batches in {"whole": [(0, 1)], "split": [(0,), (1,)], "reversed": [(1,), (0,)]}.items():
        task = UserRecordsTask(spark, f"{scratch_dir}/{name}", EXACT, seed=seed)
        for number, batch in enumerate(batches):
            for _ in range(2):  # a replay changes nothing
                task.run(events.where(F.col("batch_id").isin(*batch)), number, NOW)
        found.append(sorted(map(str, task.read().collect())))
    assert found[0] and found[0] == found[1] == found[2]


def test_written_but_uncommitted_batch_counts_once(spark, scratch_dir):
    events = _enriched(spark)
    clean = DailyCountsTask(spark, f"{scratch_dir}/clean", "content", ADDITIVE)
    clean.run(events, 0, NOW)
    clean.run(events, 1, NOW)
    crashed = DailyCountsTask(spark, f"{scratch_dir}/crashed", "content", ADDITIVE)
    crashed.run(events, 0, NOW)
    cols = ["id", "uv", "amount"]
    before = _rows(crashed.read(), cols)
    # Write batch 1 without committing it, as if the job died in between.
    crashed.store(events, 1, NOW)
    crashed = DailyCountsTask(spark, f"{scratch_dir}/crashed", "content", ADDITIVE)
    assert _rows(crashed.read(), cols) == before
    crashed.run(events, 1, NOW)
    crashed.run(events, 1, NOW)
    assert _rows(crashed.read(), cols) == _rows(clean.read(), cols)


def test_batch_writes_only_the_days_it_touches(spark, scratch_dir):
    events = _enriched(spark)
    task = DailyCountsTask(spark, scratch_dir, "home", ADDITIVE)
    task.run(events, 0, NOW)
    other_day = events.withColumn("date", F.lit("20200101"))
    task.run(other_day, 1, NOW)
    assert task.log.state(task.name) == {"date=20191021": 0, "date=20200101": 1}
    files = task.table.read(["20191021"]).inputFiles()
    assert files and all("date=20191021" in name for name in files)


def test_device_batch_writes_only_its_devices(spark, scratch_dir):
    seed = user_records(_enriched(spark), now=NOW).limit(1).select("*")
    many = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("id"), F.col("id").cast("string").alias("uuid"))
    seed = seed.drop("id", "uuid").crossJoin(many)
    task = UserRecordsTask(spark, scratch_dir, ADDITIVE, seed=seed)
    task.run(_enriched(spark), 0, NOW)
    assert task.log.state(task.name) == [[-1, 1000], [0, 3]]
    known = {r["uuid"]: r["click"] for r in task.read().collect()}
    assert len(known) == 1003
    task.run(_enriched(spark), 1, NOW)
    # the new layer takes in the one of its size below, and the large one stays
    assert task.log.state(task.name) == [[-1, 1000], [1, 3]]
    assert {r["uuid"]: r["click"] for r in task.read().collect()} == known | {
        uuid: 2 * known[uuid] for uuid in ("u1", "u2", "null")}
