"""Stop the app after each store in turn and start it without a checkpoint: no table may differ."""

import pytest
from pyspark.errors import StreamingQueryException

from reelpulse.plans import jobs
from reelpulse.sources.store import CommitLog
from reelpulse.streaming.ledger import OffsetLedger
from reelpulse.streaming.tasks import DailyCountsTask, Task, UserRecordsTask


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    return _rows(jobs.restart_from_ledger(spark, sf0001))


class Stop(Task):
    def run(self, enriched, batch_id, now, positions=None):
        raise RuntimeError("stopped")


def _stopping_method(own):
    def stopped(self, *args):
        own(self, *args)
        raise RuntimeError("stopped")

    return stopped


@pytest.mark.parametrize("stage", ["home", "content", "user", "all tasks", "ledger"])
def test_restart_without_checkpoint_changes_nothing(spark, sf0001, scratch_dir, monkeypatch, uninterrupted, stage):
    more = ()
    with monkeypatch.context() as patch:
        if stage in ("home", "content"):
            own = DailyCountsTask.run

            def run(self, *args):
                own(self, *args)
                if self.kind == stage:
                    raise RuntimeError("stopped")

            patch.setattr(DailyCountsTask, "run", run)
        elif stage == "user":
            patch.setattr(UserRecordsTask, "run", _stopping_method(UserRecordsTask.run))
        elif stage == "ledger":
            patch.setattr(OffsetLedger, "save", _stopping_method(OffsetLedger.save))
        else:
            more = (Stop(),)
        with pytest.raises(StreamingQueryException):
            jobs.restart_from_ledger(spark, sf0001, folder=scratch_dir, more_tasks=more)
    for _ in range(2 if stage == "ledger" else 1):
        assert _rows(jobs.restart_from_ledger(spark, sf0001, folder=scratch_dir)) == uninterrupted


def test_commit_log_drops_covered_records(spark, scratch_dir):
    rows = spark.createDataFrame([("t", 0, at) for at in range(6)] + [("t", 1, 2)], "topic string, partition int, offset long")
    log = CommitLog(spark, scratch_dir)
    log.add(0, {("t", 0): (0, 4)}, {})
    positions = {("t", 0): (0, 6), ("t", 1): (2, 3)}
    left = CommitLog(spark, scratch_dir).not_covered(rows, positions)
    assert sorted(map(tuple, left.collect())) == [("t", 0, 4), ("t", 0, 5), ("t", 1, 2)]
    assert log.not_covered(rows, {("t", 0): (4, 6)}) is rows
