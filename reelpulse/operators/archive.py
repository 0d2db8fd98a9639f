"""Reports on the queue archive itself: traffic, lateness, offsets, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty, surrogate_id, utc_day, utc_hour, utc_hour_of_day
from reelpulse.operators.joins import sized_broadcast

# A ledger row exists per queue partition, so it is sized by the partition
# count rather than by the data; it is still measured before broadcasting.
LEDGER_BROADCAST_ROWS = 1_000_000

_MS_MINUTE = 60_000
_MS_HOUR = 3_600_000
_MS_DAY = 86_400_000


def hourly_traffic(decoded: DataFrame) -> DataFrame:
    """Arrivals per UTC hour and queue topic (decoded records with ``ts``)."""
    return decoded.groupBy(utc_hour("ts").alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.col("partition"), F.col("offset")).alias("distinct_records"),
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_distinct(F.when(~F.col("corrupt") & non_empty(F.col("uuid")), F.col("uuid"))).alias("devices"),
    )


def _utc_day_of_millis(ms):
    in_range = ms.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(in_range, F.date_from_unix_date(F.floor(ms / F.lit(_MS_DAY)).cast("int")))


def late_event_report(decoded: DataFrame) -> DataFrame:
    """Lateness bands between client time and arrival per arrival day and action."""
    rows = decoded.where(~F.col("corrupt") & F.col("rectime").isNotNull()).select(
        utc_day("ts").alias("arrival_day"),
        "kafkaTopic",
        # a client time near the limits of bigint is still early or late, as far as bigint can tell
        F.coalesce(F.try_subtract(F.unix_millis(F.col("ts")), F.col("rectime")),
                   F.when(F.col("rectime") > 0, F.lit(-2**63)).otherwise(F.lit(2**63 - 1))).alias("lateness"),
        _utc_day_of_millis(F.col("rectime")).alias("client_day"),
    )
    late = F.col("lateness")
    return rows.groupBy("arrival_day", "kafkaTopic").agg(
        F.count_if(late < 0).alias("early"),
        F.count_if(late.between(0, _MS_MINUTE - 1)).alias("on_time"),
        F.count_if(late.between(_MS_MINUTE, _MS_HOUR - 1)).alias("minutes"),
        F.count_if(late.between(_MS_HOUR, _MS_DAY - 1)).alias("hours"),
        F.count_if(late >= _MS_DAY).alias("days"),
        F.count_if(~F.col("client_day").eqNullSafe(F.col("arrival_day"))).alias("other_day"),
        F.max(late).alias("max_lateness_ms"),
    )


def offset_gap_check(records: DataFrame) -> DataFrame:
    """Per queue partition: offset span, missing offsets and repeated records."""
    stats = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    return stats.select(
        "topic", "partition", "first_offset", "last_offset", "records", "distinct_offsets",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("records") - F.col("distinct_offsets")).alias("repeated"),
    )


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    """Per topic and UTC day: records archived twice and payloads re-sent."""
    position = F.struct("partition", "offset")
    return records.groupBy("topic", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(position).alias("_positions"),
        F.count_distinct(F.when(F.col("value").isNotNull(), position)).alias("_valued"),
        F.count_distinct("value").alias("_values"),
    ).select(
        "topic", "day", "records",
        (F.col("records") - F.col("_positions")).alias("archived_twice"),
        (F.col("_valued") - F.col("_values")).alias("resent"),
    )


def dedup_event_log(records: DataFrame) -> DataFrame:
    """One row per queue position; copies of a position are identical."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def _ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select("topic", F.col("partition").cast("bigint").alias("partition"), "untilOffset")


def consumer_lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per queue partition in the log or the ledger: log end, saved position, lag."""
    saved = sized_broadcast(_ledger(ledger), LEDGER_BROADCAST_ROWS)
    keyed = records.select("topic", F.col("partition").cast("bigint").alias("partition"), "offset")
    pending = keyed.join(saved, ["topic", "partition"], "left").groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end"),
        F.count_if(F.col("offset") >= F.col("untilOffset")).alias("pending_records"),
    )
    merged = pending.join(saved.withColumnRenamed("untilOffset", "saved_until"),
                          ["topic", "partition"], "full_outer")
    both = F.col("log_end").isNotNull() & F.col("saved_until").isNotNull()
    return merged.select(
        "topic", "partition", "log_end", "saved_until",
        F.when(both, F.greatest(F.col("log_end") - F.col("saved_until"), F.lit(0))).alias("lag"),
        F.when(F.col("saved_until").isNull(), F.lit(0)).otherwise(
            F.coalesce(F.col("pending_records"), F.lit(0))).cast("bigint").alias("pending_records"),
    )


def resume_from_offsets(records: DataFrame, ledger: DataFrame, topics=()) -> DataFrame:
    """Records still to process after a restart from the saved ledger.

    Each stored partition restarts at its ``untilOffset``; partitions without a
    ledger row start at the newest position and so contribute no archived
    rows. ``topics`` limits the subscription; empty means every ledger topic.
    """
    saved = _ledger(ledger)
    if topics:
        saved = saved.where(F.col("topic").isin(list(topics)))
    saved = sized_broadcast(saved, LEDGER_BROADCAST_ROWS)
    keyed = records.withColumn("_partition", F.col("partition").cast("bigint"))
    joined = keyed.join(saved.withColumnRenamed("topic", "_topic").withColumnRenamed("partition", "_p"),
                        (F.col("topic") == F.col("_topic")) & (F.col("_partition") == F.col("_p")))
    return joined.where(F.col("offset") >= F.col("untilOffset")).select(*records.columns)


def ledger_id(topic, partition):
    """Ledger key: MD5 of ``topic + ',' + partition``."""
    return surrogate_id(F.concat_ws(",", topic, partition.cast("string")))


def sampled_events(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each record kept independently with ``fraction``."""
    return records.sample(withReplacement=False, fraction=fraction, seed=seed)


def traffic_anomalies(records: DataFrame, days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Hours whose arrivals per topic depart from the same hour of the previous days.

    Counts per (hour, topic) are completed with zeros between the first and
    last hour of the log; each hour is compared with the same hour of day on
    the ``days`` previous days (population mean and deviation).
    """
    hourly = records.groupBy(utc_hour("ts").alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("records"))
    # Bounds and topics come from the hourly counts, so the log is read once.
    first_hour = hourly.select(F.min("hour")).scalar()
    last_hour = hourly.select(F.max("hour")).scalar()
    grid = hourly.select("topic").distinct().select(
        "topic", F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    dense = grid.join(hourly, ["hour", "topic"], "left").select(
        "hour", "topic", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))
    w = (Window.partitionBy("topic", utc_hour_of_day("hour")).orderBy("hour").rowsBetween(-days, -1))
    scored = dense.select(
        "hour", "topic", "records",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("records").over(w).alias("mean"),
        F.stddev_pop("records").over(w).alias("std"),
    ).withColumn("z", (F.col("records") - F.col("mean")) / F.col("std"))
    return scored.where((F.col("_n") == days) & (F.col("std") > 0) & (F.abs(F.col("z")) >= threshold)).select(
        "hour", "topic", "records", "mean", "std", "z")
