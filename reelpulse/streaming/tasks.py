"""Tasks fed with each enriched micro-batch.

Every task commits a batch once, with the queue positions that it covers. So a
replayed batch, or a restart between two tasks, never applies a record twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import composite_key, encode_events, surrogate_id
from reelpulse.operators import merge as merges
from reelpulse.operators.metrics import content_clicks, content_event_filter, home_click_filter, home_clicks
from reelpulse.operators.users import USER_EVENT_COLUMNS, user_records
from reelpulse.schemas import CONTENT_CLICKS_SCHEMA, HOME_CLICKS_SCHEMA, PLACED_RECORDS_SCHEMA, USER_RECORDS_SCHEMA
from reelpulse.sources.store import SEED, CommitLog, DayTable, LayeredTable, Positions, positions_of

ADDITIVE, EXACT = "additive", "exact"

PAIRS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("visitor", T.StructType([T.StructField("uuid", T.StringType())])),
    T.StructField("date", T.StringType()),
])


class Task:
    """A step run on each enriched micro-batch.

    A task writes the batch's rows in ``store`` and returns the new state of its
    tables; ``run`` then commits them together in the task's ``log``. ``now`` is
    the clock that dates events without a client time; audit columns such as
    ``addtime`` and ``uptime`` always take the wall clock.
    """

    name = "task"
    # Whether the task reads the raw payload text (``value``) of the batch.
    needs_raw = False
    # Columns of the batch that the task reads besides ``app.POSITION_COLUMNS``, or None for all.
    columns_read: tuple[str, ...] | None = None
    log: CommitLog

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        raise NotImplementedError

    def run(self, enriched: DataFrame, batch_id: int, now: int | None, positions: Positions | None = None) -> None:
        """Store the batch unless it is stored; ``positions`` are those of ``enriched``, if known."""
        if self.log.has(batch_id):
            return
        tables = self.store(enriched, batch_id, now)
        self.log.add(batch_id, positions_of(enriched) if positions is None else positions, tables)

    def _seed(self, table: DayTable | LayeredTable, seed: DataFrame | None) -> None:
        """Create the table from ``seed``, or empty, if the task has not stored anything yet."""
        if self.log.number() is None:
            self.log.add(SEED, {}, {} if seed is None else {table.name: table.write(SEED, seed)})


class DailyCountsTask(Task):
    """Daily views and visitors merged into a keyed table.

    ``additive`` adds each batch's distinct visitors (a device seen in two
    batches counts twice); ``exact`` keeps the seen (key, device) pairs and
    adds only unseen ones, so the counts do not depend on batching.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, mode: str = ADDITIVE,
                 seed: DataFrame | None = None, table_name: str | None = None):
        if kind not in ("home", "content"):
            raise ValueError(kind)
        self.kind, self.mode = kind, mode
        self.name = table_name or f"{kind}_clicks"
        schema = HOME_CLICKS_SCHEMA if kind == "home" else CONTENT_CLICKS_SCHEMA
        self.key_cols = ["date", "cid"] if kind == "home" else ["date", "cid", "name", "nameId"]
        self.log = CommitLog(spark, f"{root.rstrip('/')}/{self.name}")
        self.table = DayTable(self.log, root, self.name, schema)
        self.pairs = LayeredTable(self.log, root, f"{self.name}_visitors", PAIRS_SCHEMA, ("id", "visitor", "date"))
        self._seed(self.table, seed)

    def _per_batch(self, enriched: DataFrame) -> DataFrame:
        if self.kind == "home":
            return home_clicks(enriched, extra_keys=("batch_id",))
        return content_clicks(enriched, extra_keys=("batch_id",))

    def _visits(self, enriched: DataFrame) -> DataFrame:
        """Kept rows as (id, key columns, visitor)."""
        if self.kind == "home":
            rows = home_click_filter(enriched).select("date", "cid", "uuid")
        else:
            rows = content_event_filter(enriched).select(
                "date", "uuid", "nameId",
                F.coalesce(F.col("cid"), F.lit("null")).alias("cid"),
                F.coalesce(F.col("name"), F.lit("null")).alias("name"))
        return rows.select(surrogate_id(composite_key(*self.key_cols)).alias("id"), *self.key_cols,
                           merges.visitor_key(F.col("uuid")).alias("visitor"))

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        if self.mode == ADDITIVE:
            return {self.table.name: self._merged(batch_id, merges.sum_batches(self._per_batch(enriched), self.key_cols))}
        visits = self._visits(enriched)
        pairs = visits.select("id", "visitor", "date").distinct()
        new_pairs = pairs.join(self.pairs.read(pairs), self.pairs.key, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            amounts = visits.groupBy("id", *self.key_cols).agg(F.count(F.lit(1)).alias("amount"))
            new_uv = new_pairs.groupBy("id").agg(F.count(F.lit(1)).alias("uv"))
            delta = amounts.join(new_uv, "id", "left").select(
                "id", *self.key_cols, F.coalesce(F.col("uv"), F.lit(0)).cast("bigint").alias("uv"),
                F.col("amount").cast("bigint"))
            return {self.table.name: self._merged(batch_id, delta), self.pairs.name: self.pairs.write(batch_id, new_pairs)}
        finally:
            new_pairs.unpersist()

    def _merged(self, batch_id: int, delta: DataFrame) -> dict:
        """Merge the batch into the stored rows of the days it touches and write those days."""
        delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # A micro-batch touches a handful of days (today and late ones), so the list is small.
            days = [row["date"] for row in delta.select("date").distinct().collect()]
            return self.table.write(batch_id, merges.merge_daily_counts(self.table.read(days), delta, self.key_cols))
        finally:
            delta.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


class UserRecordsTask(Task):
    """Lifetime device records merged by per-column rules.

    ``additive`` follows the streaming rules (first batch's profile and
    ``firstTime`` kept, last batch's ``lastTime`` and VIP flag). ``exact``
    does not depend on batching (least/greatest times, earliest profile, latest
    VIP flag): it gathers the records of the log in a table of their own, with
    the positions they come from, and merges them with the seed when read.
    """

    columns_read = USER_EVENT_COLUMNS

    def __init__(self, spark: SparkSession, root: str, mode: str = ADDITIVE, seed: DataFrame | None = None,
                 table_name: str = "user_records"):
        self.mode = mode
        self.name = table_name
        self.log = CommitLog(spark, f"{root.rstrip('/')}/{table_name}")
        self.table = LayeredTable(self.log, root, table_name, USER_RECORDS_SCHEMA)
        self.recorded = LayeredTable(self.log, root, f"{table_name}_log", PLACED_RECORDS_SCHEMA)
        self._seed(self.table, seed)

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        if self.mode == ADDITIVE:
            per_batch = user_records(enriched, now=now, extra_keys=("batch_id",))
            return self._merged(self.table, batch_id, merges.fold_user_batches(per_batch), merges.merge_user_records)
        placed = user_records(enriched, now=now, with_positions=True)
        return self._merged(self.recorded, batch_id, placed, merges.combine_user_records)

    def _merged(self, table: LayeredTable, batch_id: int, delta: DataFrame,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> dict:
        """Merge the batch into the rows of its own devices and write those rows."""
        delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return {table.name: table.write(batch_id, merge(table.read(delta), delta))}
        finally:
            delta.unpersist()

    def read(self) -> DataFrame:
        if self.mode == EXACT:
            return merges.merge_user_records_exact(self.table.read(), self.recorded.read())
        return self.table.read()


class ConsoleTask(Task):
    """Every enriched event as JSON text in a text sink, one folder per batch."""

    name = "console"

    def __init__(self, spark: SparkSession, root: str, columns: tuple[str, ...] | None = None):
        self.path = f"{root.rstrip('/')}/console"
        self.log = CommitLog(spark, self.path)
        self.columns = columns

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        rows = enriched.select(*self.columns) if self.columns else enriched
        rows.select(encode_events(rows).alias("value")).write.mode("overwrite").text(
            f"{self.path}/batch={batch_id:019d}")
        return {}


class CustomTask(Task):
    """A user-supplied transform whose result is merged into a named keyed table.

    ``transform`` maps the enriched batch to rows of ``schema`` keyed by
    ``key``; ``merge`` combines the batch's rows with the stored rows of the same
    keys (by default it replaces them). Stored rows of other keys stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, name: str,
                 transform: Callable[[DataFrame], DataFrame], schema: T.StructType, key: str = "id",
                 merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None):
        self.name = name
        self.transform = transform
        self.key = key
        self.merge = merge or (lambda stored, changed: changed)
        self.log = CommitLog(spark, f"{root.rstrip('/')}/{name}")
        self.table = LayeredTable(self.log, root, name, schema, (key,))

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        delta = self.transform(enriched).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return {self.name: self.table.write(batch_id, self.merge(self.table.read(delta), delta))}
        finally:
            delta.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


ARCHIVE_COLUMNS = (
    "topic", "partition", "offset", "batch_id", "kafkaTopic", "pkg", "uuid", "rectime", "date", "nameId",
    "name", "cid", "specId", "topicId", "topicTitle", "channel", "region", "isVip", "duration", "session",
)


class ArchiveTask(Task):
    """Enriched events written to day folders; corrupt records to a quarantine folder.

    Each micro-batch writes its own sub-folder under each day. Rewriting a batch
    replaces its rows, and ``read`` leaves out batches that were never committed.
    """

    name = "archive"
    needs_raw = True

    def __init__(self, spark: SparkSession, root: str, columns: tuple[str, ...] = ARCHIVE_COLUMNS):
        self.spark = spark
        self.log = CommitLog(spark, f"{root.rstrip('/')}/archive")
        self.events_path = f"{root.rstrip('/')}/archive/events"
        self.quarantine_path = f"{root.rstrip('/')}/archive/quarantine"
        self.columns = columns

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        stamp = F.lit(batch_id).cast("bigint").alias("stream_batch")
        good = enriched.where(~F.col("corrupt")).select(*self.columns, stamp)
        (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "stream_batch").parquet(self.events_path))
        bad = enriched.where(F.col("corrupt")).select("topic", "partition", "offset", "batch_id", "value", stamp)
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream_batch").parquet(self.quarantine_path))
        return {"runs": with_run(self.log.state("runs") or [], batch_id)}

    def read(self) -> DataFrame:
        """The archived events of all committed batches, with ``date`` kept as text."""
        runs = self.log.state("runs") or []
        if not runs:
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA).select(*self.columns)
        committed = reduce(Column.__or__, [F.col("stream_batch").between(first, last) for first, last in runs])
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.events_path).where(committed).select(*self.columns)


def with_run(runs: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add a batch to runs of consecutive batch numbers, each given by its first and last."""
    if runs and runs[-1][1] == batch_id - 1:
        return [*runs[:-1], [runs[-1][0], batch_id]]
    return [*runs, [batch_id, batch_id]]


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("kafkaTopic", T.StringType()),
    T.StructField("pkg", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("rectime", T.LongType()),
    T.StructField("nameId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cid", T.StringType()),
    T.StructField("specId", T.LongType()),
    T.StructField("topicId", T.StringType()),
    T.StructField("topicTitle", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("isVip", T.BooleanType()),
    T.StructField("duration", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stream_batch", T.LongType()),
])


CATALOGUE_AUDIT_SCHEMA = T.StructType([
    T.StructField("stream_batch", T.LongType()),
    T.StructField("catalogue_loaded_at", T.DoubleType()),
    T.StructField("catalogue_loads", T.LongType()),
    T.StructField("failed_reloads", T.LongType()),
    T.StructField("video_rows", T.LongType()),
    T.StructField("topic_rows", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("video_hits", T.LongType()),
    T.StructField("topic_hits", T.LongType()),
])


class CatalogueAuditTask(Task):
    """Records, per micro-batch, which catalogue copy enriched it and how many lookups hit.

    Makes refreshes visible: a reload shows as a new load time, a failed
    reload as an unchanged one with a higher failure count.
    """

    name = "catalogue_audit"

    def __init__(self, spark: SparkSession, root: str, cache):
        self.cache = cache
        self.log = CommitLog(spark, f"{root.rstrip('/')}/{self.name}")
        self.table = LayeredTable(self.log, root, self.name, CATALOGUE_AUDIT_SCHEMA, ("stream_batch",))

    def store(self, enriched: DataFrame, batch_id: int, now: int | None) -> dict:
        counts = enriched.agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("videoHit")).alias("video_hits"),
            F.count_if(F.col("topicHit")).alias("topic_hits"))
        row = counts.select(
            F.lit(batch_id).cast("bigint").alias("stream_batch"),
            F.lit(float(self.cache.loaded_at or 0.0)).alias("catalogue_loaded_at"),
            F.lit(self.cache.reloads).cast("bigint").alias("catalogue_loads"),
            F.lit(self.cache.failures).cast("bigint").alias("failed_reloads"),
            F.lit(self.cache.video_rows).cast("bigint").alias("video_rows"),
            F.lit(self.cache.topic_rows).cast("bigint").alias("topic_rows"),
            "events", "video_hits", "topic_hits")
        return {self.name: self.table.write(batch_id, row)}

    def read(self) -> DataFrame:
        return self.table.read()
