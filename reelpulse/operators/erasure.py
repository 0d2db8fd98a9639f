"""Erasing what the record archive and the stored device records hold about given devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.scalars import utc_day
from reelpulse.operators.decode import corrupt_flag, parse_payload, with_parsed
from reelpulse.operators.joins import sized_broadcast

_POSITION = ("topic", "partition", "offset")


def concerned_positions(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Queue positions of the records that name one of ``devices`` (one column, ``uuid``).

    A record names a device by its key, by the device id of its payload or, if the
    payload can't be read, by any text between double quotes. Copies of a record
    have one position and share its fate.
    """
    parsed = with_parsed(records.select(*_POSITION, "key", "value"), parse_payload(F.col("value")), "_payload")
    corrupt = corrupt_flag(F.col("value"), F.col("_payload"))
    quoted = F.split("value", '"')
    inner = F.slice(quoted, 2, F.greatest(F.size(quoted) - 2, F.lit(0)))
    named = F.when(corrupt, F.coalesce(inner, F.array().cast("array<string>"))).otherwise(F.array("_payload.uuid"))
    ids = parsed.select(*_POSITION, F.explode(F.array_distinct(F.array_append(named, F.col("key")))).alias("uuid"))
    return ids.where(F.col("uuid").isNotNull()).join(devices, "uuid", "left_semi").select(*_POSITION).distinct()


def erase_devices(records: DataFrame, users: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Store ``records`` and ``users`` anew under ``folder`` without the devices in ``requests``.

    ``requests`` has one column, ``uuid``; ids match as exact text. The new tables
    are ``event_log`` and ``user_store``, in Parquet. Returns, per table and day of
    arrival (none for users), how many rows were ``erased`` and ``kept``.
    """
    spark = records.sparkSession
    devices = sized_broadcast(requests.select("uuid").where(F.col("uuid").isNotNull()).distinct())
    # written first, as the kept rows and the report need them both
    concerned_positions(records, devices).write.parquet(f"{folder}/erased_positions")
    erased = sized_broadcast(spark.read.parquet(f"{folder}/erased_positions"))
    records.join(erased, list(_POSITION), "left_anti").select(*records.columns).write.parquet(f"{folder}/event_log")
    users.join(devices, "uuid", "left_anti").select(*users.columns).write.parquet(f"{folder}/user_store")

    def counted(before: DataFrame, name: str, day) -> DataFrame:
        after = spark.read.schema(before.schema).parquet(f"{folder}/{name}")
        rows = before.select(day.alias("day"), F.lit(1).alias("all"), F.lit(0).alias("left")).unionByName(
            after.select(day.alias("day"), F.lit(0).alias("all"), F.lit(1).alias("left")))
        return rows.groupBy("day").agg(F.sum("all").alias("all"), F.sum("left").alias("kept")).select(
            F.lit(name).alias("table_name"), "day", (F.col("all") - F.col("kept")).alias("erased"), "kept")

    return counted(records, "event_log", utc_day("ts")).unionByName(
        counted(users, "user_store", F.lit(None).cast("date")))
