"""Streaming jobs replayed over the archive, and the offline store jobs.

Each job streams the archived queue records through the same tasks a live
deployment runs, stores into versioned tables under a fresh run folder inside
the session's checkpoint folder, and returns the resulting table.
"""

from __future__ import annotations

import os
import tempfile
import uuid as _uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse import sources
from reelpulse.operators.archive import resume_from_offsets
from reelpulse.operators.dimensions import topic_dim_load, video_dim_load
from reelpulse.operators.enrich import ENRICHED_COLUMNS
from reelpulse.operators.metrics import content_clicks
from reelpulse.plans.inputs import ARCHIVE_CLOCK_MS, enriched_events
from reelpulse.schemas import CONTENT_CLICKS_SCHEMA
from reelpulse.session import ensure_checkpoint_dir
from reelpulse.sources.store import CommitLog, LayeredTable
from reelpulse.streaming.app import StreamingApp
from reelpulse.streaming.dimensions import DimensionCache
from reelpulse.streaming.intake import REPLAYED_RECORDS, batch_ranges, batches_in, records_in, throttled_ranges
from reelpulse.streaming.ledger import OffsetLedger
from reelpulse.streaming.tasks import (
    ADDITIVE, EXACT, ArchiveTask, ConsoleTask, DailyCountsTask, Task, UserRecordsTask)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's tables and stream checkpoint.

    It lives under the session's ``spark.checkpoint.dir``; only when that is
    unset (local runs) a scratch folder is created and registered instead.
    """
    root = ensure_shared_checkpoint(spark)
    return f"{root}/reelpulse-runs/{job}-{_uuid.uuid4().hex[:12]}"


def ensure_shared_checkpoint(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a scratch one only when none is set."""
    return ensure_checkpoint_dir(spark, os.path.join(tempfile.gettempdir(), f"reelpulse-{os.getpid()}"))


def catalogue_cache(spark: SparkSession, root: str, refresh_seconds: float = 600) -> DimensionCache:
    return DimensionCache(lambda: video_dim_load(sources.video_feed(spark, root)),
                          lambda: topic_dim_load(sources.topic_feed(spark, root)),
                          refresh_seconds=refresh_seconds)


def replay_archive(spark: SparkSession, root: str, folder: str, tasks: list[Task],
                   ledger: OffsetLedger | None = None, now: int | None = ARCHIVE_CLOCK_MS,
                   log: DataFrame | None = None, most_records: int = REPLAYED_RECORDS,
                   catalogues: DimensionCache | None = None) -> StreamingApp:
    """Stream the archive, or the part of it in ``log``, through ``tasks`` until everything is processed.

    Micro-batches are cut between archived batches and hold about ``most_records``
    records. A replay that stopped may be started again with the same ``folder``:
    it has a checkpoint of its own, and the tasks take no record twice. Pass
    ``catalogues`` to load them once for several replays; the caller closes them.
    """
    log = sources.event_log(spark, root) if log is None else log
    cache = catalogues or catalogue_cache(spark, root)
    app = StreamingApp(spark, batch_ranges(spark, log, most_records), cache, tasks,
                       checkpoint=f"{folder}/checkpoint-{_uuid.uuid4().hex[:12]}", ledger=ledger, now=now,
                       fetch=lambda ranges: batches_in(log, ranges))
    try:
        app.run_backlog()
    finally:
        if catalogues is None:
            cache.close()
    return app


def _ledger(spark: SparkSession, root: str, folder: str) -> OffsetLedger:
    return OffsetLedger.create(spark, folder, seed=sources.offset_ledger(spark, root))


def home_click_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive into the stored featured-section table, additively per batch."""
    folder = run_folder(spark, "home_click_job")
    task = DailyCountsTask(spark, folder, "home", ADDITIVE, seed=sources.home_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def content_click_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive into the stored per-title daily table, additively per batch."""
    folder = run_folder(spark, "content_click_job")
    task = DailyCountsTask(spark, folder, "content", ADDITIVE, seed=sources.content_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def user_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive into the stored device records by per-column rules."""
    folder = run_folder(spark, "user_record_job")
    task = UserRecordsTask(spark, folder, ADDITIVE, seed=sources.user_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def offset_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive and return the offset ledger saved after each batch."""
    folder = run_folder(spark, "offset_ledger_job")
    ledger = _ledger(spark, root, folder)
    replay_archive(spark, root, folder, [], ledger=ledger)
    return ledger.read()


def exact_home_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Featured-section counts merged so each visitor counts once per day and category."""
    folder = run_folder(spark, "exact_home_clicks")
    task = DailyCountsTask(spark, folder, "home", EXACT, seed=sources.home_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def exact_content_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Per-title daily counts merged so each visitor counts once per key."""
    folder = run_folder(spark, "exact_content_clicks")
    task = DailyCountsTask(spark, folder, "content", EXACT, seed=sources.content_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def exact_user_records(spark: SparkSession, root: str) -> DataFrame:
    """Device records merged independently of batching and lateness."""
    folder = run_folder(spark, "exact_user_records")
    task = UserRecordsTask(spark, folder, EXACT, seed=sources.user_store(spark, root))
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()


def streaming_app_run(spark: SparkSession, root: str) -> DataFrame:
    """All tasks in one query: enrich each micro-batch once, feed every task, then save offsets.

    The home, content, user and console tasks run in this order on the cached
    batch; the offset ledger is saved only after all of them have stored.
    Returns the ledger, one row per queue partition.
    """
    folder = run_folder(spark, "streaming_app_run")
    tasks = [
        DailyCountsTask(spark, folder, "home", ADDITIVE, seed=sources.home_store(spark, root)),
        DailyCountsTask(spark, folder, "content", ADDITIVE, seed=sources.content_store(spark, root)),
        UserRecordsTask(spark, folder, ADDITIVE, seed=sources.user_store(spark, root)),
        ConsoleTask(spark, folder, columns=ENRICHED_COLUMNS),
    ]
    ledger = _ledger(spark, root, folder)
    replay_archive(spark, root, folder, tasks, ledger=ledger)
    return ledger.read()


TABLE_COLUMNS = ("uv", "amount", "click", "movieClick", "moviePlay", "lastTime", "activeDates", "untilOffset")


def restart_from_ledger(spark: SparkSession, root: str, topics: tuple[str, ...] = (), folder: str | None = None,
                        more_tasks: tuple[Task, ...] = ()) -> DataFrame:
    """Start the whole app without a checkpoint, from the saved queue positions, and work off the backlog.

    Reads ``topics`` (by default all) from where the ledger says; partitions that
    it doesn't know start at their end. The home, content, user and ledger tables
    in ``folder`` go on from what they hold; in a new folder they start with the
    stored ones. A run may stop anywhere: started again with the same folder, it
    takes every record into every table exactly once.

    Returns the rows of the four tables, told apart by ``table_name``; columns
    that a table lacks are NULL. ``more_tasks`` run after the three.
    """
    folder = folder or run_folder(spark, "restart_from_ledger")
    log = sources.event_log(spark, root)
    if topics:
        log = log.where(F.col("topic").isin(*topics))
    ledger = _ledger(spark, root, folder)
    ledger.start_partitions(log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("untilOffset")))
    known = [row["topic"] for row in log.select("topic").distinct().collect()]
    backlog = resume_from_offsets(log, ledger.read(), known or [""])
    home = DailyCountsTask(spark, folder, "home", ADDITIVE, seed=sources.home_store(spark, root))
    content = DailyCountsTask(spark, folder, "content", ADDITIVE, seed=sources.content_store(spark, root))
    users = UserRecordsTask(spark, folder, ADDITIVE, seed=sources.user_store(spark, root))
    replay_archive(spark, root, folder, [home, content, users, *more_tasks], ledger=ledger, log=backlog)
    tables = {"home": home, "content": content, "user": users, "offsets": ledger}
    parts = []
    for name, owner in tables.items():
        rows = owner.read()
        parts.append(rows.select(F.lit(name).alias("table_name"), "id", *[
            F.col(c) if c in rows.columns else F.lit(None).cast(
                "string" if c == "activeDates" else "bigint").alias(c) for c in TABLE_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)


def console_event_log(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Every record's payload with the enrichment written back, as JSON text.

    Fields the enrichment sets replace the payload's (a field set to NULL is
    left out); every other payload field, unknown ones included, keeps its
    JSON value. A corrupt record gives ``{}``. The text is also written to a
    text sink for inspection; both come from one pass over the archive.
    """
    from reelpulse.operators.console import console_json

    enriched = enriched_events(spark, root, now=now, keep_raw=True)
    out = enriched.select("topic", "partition", "offset", console_json(enriched).alias("json"))
    folder = run_folder(spark, "console_event_log")
    out.write.parquet(f"{folder}/events")
    written = spark.read.schema(out.schema).parquet(f"{folder}/events")
    written.select("json").write.text(f"{folder}/console")
    return written


def event_archive_write(spark: SparkSession, root: str) -> DataFrame:
    """Stream enriched events into day folders (corrupt ones quarantined) and read them back."""
    task = ArchiveTask(spark, run_folder(spark, "event_archive_write"))
    replay_archive(spark, root, run_folder(spark, "event_archive_write"), [task])
    return task.read()


def daily_counts_backfill(spark: SparkSession, root: str, first_date: str | None = None,
                          last_date: str | None = None, now: int | None = None) -> DataFrame:
    """Recompute the stored per-title daily counts of a day range from the log.

    Stored rows dated inside ``[first_date, last_date]`` are replaced by the
    counts over the whole log for those days, stamped with the run time; rows
    outside the range are kept unchanged. The range defaults to the UTC
    arrival days the log covers. The result is written as a new table
    partitioned by ``date`` and returned; running it twice gives the same rows
    apart from the times.
    """
    from reelpulse.functions import now_millis, utc_day_text

    log = sources.event_log(spark, root)
    first = F.lit(first_date) if first_date else log.select(utc_day_text(F.min("ts"))).scalar()
    last = F.lit(last_date) if last_date else log.select(utc_day_text(F.max("ts"))).scalar()
    in_range = (F.col("date") >= first) & (F.col("date") <= last)
    clock = now_millis(now)
    columns = [f.name for f in CONTENT_CLICKS_SCHEMA.fields]
    kept = sources.content_store(spark, root).where(~in_range).select(*columns)
    recomputed = content_clicks(enriched_events(spark, root)).where(in_range).withColumns(
        {"addtime": clock, "uptime": clock}).select(*columns)
    table = f"{run_folder(spark, 'daily_counts_backfill')}/content_clicks"
    kept.unionByName(recomputed).write.partitionBy("date").parquet(table)
    return spark.read.schema(CONTENT_CLICKS_SCHEMA).parquet(table).select(*columns)


INTAKE_SCHEMA = T.StructType([
    T.StructField("micro_batch", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("fromOffset", T.LongType()),
    T.StructField("untilOffset", T.LongType()), T.StructField("records", T.LongType()),
    T.StructField("distinct_offsets", T.LongType()),
])


class IntakeTask(Task):
    """Keeps, per micro-batch and queue partition, what was read."""

    name = "intake"

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, f"{root.rstrip('/')}/{self.name}")
        self.table = LayeredTable(self.log, root, self.name, INTAKE_SCHEMA, ("micro_batch", "topic", "partition"))

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        rows = enriched.groupBy(F.lit(batch_id).cast("bigint").alias("micro_batch"), "topic", "partition").agg(
            F.min("offset").alias("fromOffset"), (F.max("offset") + 1).alias("untilOffset"),
            F.count(F.lit(1)).alias("records"), F.count_distinct("offset").alias("distinct_offsets"))
        return {self.name: self.table.write(batch_id, rows)}


def throttled_intake(spark: SparkSession, root: str, rate: int = 1_000, interval_seconds: int = 10) -> DataFrame:
    """Stream the archive at a capped intake, and report what each micro-batch took of each queue partition.

    No micro-batch holds more than ``rate * interval_seconds`` offsets of a
    partition, also when one partition lags far behind the others. The archive
    keeps some records twice, and both copies come with their offset.
    """
    folder = run_folder(spark, "throttled_intake")
    log = sources.event_log(spark, root)
    positions = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("fromOffset"), (F.max("offset") + 1).alias("untilOffset"))
    task, cache = IntakeTask(spark, folder), catalogue_cache(spark, root)
    app = StreamingApp(spark, throttled_ranges(spark, positions, rate, interval_seconds), cache, [task],
                       f"{folder}/checkpoint", now=ARCHIVE_CLOCK_MS, fetch=lambda ranges: records_in(log, ranges))
    try:
        app.run_backlog()
    finally:
        cache.close()
    return task.table.read()


def page_views_daily(enriched: DataFrame) -> DataFrame:
    """Example custom job: daily views and visitors per page, keyed by the MD5 of date and page."""
    from reelpulse.functions import composite_key, surrogate_id
    from reelpulse.operators.merge import visitor_key

    rows = enriched.where(~F.col("corrupt") & F.col("page").isNotNull())
    return rows.groupBy("date", "page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct(visitor_key(F.col("uuid"))).alias("visitors"),
    ).select(surrogate_id(composite_key("date", "page")).alias("id"), "date", "page", "views", "visitors")


def add_counts(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge rule of the example job: add views and visitors of matching ids."""
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.id") == F.col("d.id"), "full_outer")
    pick = [F.coalesce(F.col(f"s.{c}"), F.col(f"d.{c}")).alias(c) for c in ("id", "date", "page")]
    total = [(F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c)
             for c in ("views", "visitors")]
    return joined.select(*pick, *total)


def custom_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive through a user-supplied job stored in its own keyed table.

    The job here is ``page_views_daily`` with the additive rule
    ``add_counts``; any ``DataFrame -> DataFrame`` transform with a schema, a
    key and a merge rule plugs in the same way through ``CustomTask``.
    """
    from reelpulse.streaming.tasks import CustomTask

    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("date", T.StringType()),
        T.StructField("page", T.StringType()), T.StructField("views", T.LongType()),
        T.StructField("visitors", T.LongType()),
    ])
    folder = run_folder(spark, "custom_job_run")
    task = CustomTask(spark, folder, "page_views_daily", page_views_daily, schema, key="id", merge=add_counts)
    replay_archive(spark, root, folder, [task], ledger=_ledger(spark, root, folder))
    return task.read()
