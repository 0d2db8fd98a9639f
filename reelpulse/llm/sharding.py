"""Shards of equal row counts that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import buckets_for, ranked, table, unit_interval


def interleaved_shards(rows: DataFrame, source: str, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to every row.

    Rows are shuffled within their source by a seeded hash and ranked; row
    ``r`` of a source with ``n`` rows gets the fraction ``(r + phase) / n``,
    the phase being fixed per source. Sorting all rows by fraction interleaves
    the sources in proportion, and cutting that order into equal pieces gives
    each shard the same mixture: a source's rows per shard differ by two at most,
    the shards' sizes by one.

    A null source is a source of its own. Repeated rows each get a slot. An
    empty input gives an empty result.
    """
    total = max(rows.count(), 1)
    buckets = buckets_for(total)
    names = rows.columns
    seeded = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in names])
    one = rows.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("_row"),
                      F.col(f"`{source}`").cast("string").alias("_source"), seeded.alias("_hash"))
    one = ranked(one, F.col("_source"), unit_interval(F.col("_hash")), [F.col("_hash")],
                 buckets, "_rank", "_total")
    phase = unit_interval(F.xxhash64(F.lit(seed + 1), "_source"))
    one = one.withColumn("_fraction", (F.col("_rank") + phase) / F.col("_total"))
    one = ranked(one, F.lit(0), F.col("_fraction"), [F.col("_source"), F.col("_hash")], buckets, "_place")
    shard = F.expr(f"_place * {shards} div {total}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (one.withColumn("_shard", shard).withColumn("_slot", F.col("_place") - first)
            .select("_row.*", F.col("_shard").cast("int").alias("shard"), F.col("_slot").alias("slot")))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, sized in UTF-8 bytes plus one; null text counts as none."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(rows, "source", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
