"""Bottom-k sketches of word shingles, with Spark's own functions only.

A fingerprint holds the k smallest distinct hashes of a text's shingles. The
sketches of parts merge into the sketch of the whole, and two sketches give
the resemblance and containment of their texts and the number of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.shared import table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def with_sketch(df: DataFrame, text: str, out: str, k: int = SKETCH_SIZE,
                words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``out``, the sorted k smallest distinct shingle hashes of column ``text``.

    A text of fewer words than a shingle has one shingle, all its words; a text
    without words, or null, has an empty sketch.
    """
    split = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(split, lambda w: F.xxhash64(w)))
    at = F.col("_words")
    shingles = F.transform(F.sequence(F.lit(0), F.size(at) - words),
                           lambda i: F.xxhash64(*[F.get(at, i + step) for step in range(words)]))
    hashed = (F.when(F.size(at) >= words, shingles)
              .when(F.size(at) > 0, F.array(F.xxhash64(at)))
              .otherwise(F.array().cast("array<bigint>")))
    return df.withColumn(out, F.slice(F.sort_array(F.array_distinct(hashed)), 1, k)).drop("_words")


def merged(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(sketch, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones."""
    union = merged(left, right, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(left, right)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the left text's shingles that the right text has; 1 for an empty left one."""
    common = resemblance(left, right, k) * distinct_shingles(merged(left, right, k), k)
    return F.when(F.size(left) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(left, k)))


def as_text(sketch: Column) -> Column:
    """The sketch as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, order: str, value: str, ranges: int) -> DataFrame:
    """Cut rows into ranges of ``order``, each closed by a copy of the next range's first row.

    Adds ``_range``, ``_guest`` (true for the copy) and ``_tie``. Within a range
    every row but the guest is then followed by its successor in the order of
    the whole table; the last row of all is followed by the first.
    """
    borders = sorted(set(docs.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.25 / ranges)
                         if ranges > 1 else []))
    place = F.coalesce(F.array_position(F.transform(F.lit(borders), lambda b: F.col(order) < b), F.lit(True)), F.lit(0)) \
        if borders else F.lit(0)
    numbered = F.when(F.col(order).isNull(), 1).otherwise(F.when(place == 0, len(borders) + 1).otherwise(place))
    rows = docs.withColumn("_range", numbered.cast("int")).withColumn("_tie", F.xxhash64(value))
    firsts = rows.groupBy("_range").agg(F.min_by(
        F.struct(*rows.columns), F.struct(order, "_tie")).alias("_first"))
    used = rows.select("_range").distinct()
    before = used.select(F.col("_range").alias("_own"), F.coalesce(
        F.lag("_range").over(Window.orderBy("_range")), F.max("_range").over(Window.partitionBy())).alias("_before"))
    guests = firsts.join(before, F.col("_range") == F.col("_own")).select(
        *[F.col("_before").alias(c) if c == "_range" else F.col(f"_first.{c}").alias(c) for c in rows.columns],
        F.lit(True).alias("_guest"))
    return rows.withColumn("_guest", F.lit(False)).unionByName(guests)


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a copy of it whose last quarter comes from the next text.

    The edited copy replaces the last ``floor(n_chars / 4)`` characters by the
    first as many of the next text by id (after the last id: the first).
    ``near_edited`` and ``near_next`` are the estimated resemblances of the
    text to its edited copy and to the next text. Null texts count as empty;
    rows with equal ids are ordered by a hash of their text; an empty table
    gives an empty result.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id", "_tie")
    rows = with_next(rows, "doc_id", "text", ranges)
    rows = with_sketch(rows, "text", "sketch")
    rows = (rows.withColumn("_next", F.lead("text").over(order))
            .withColumn("_next_sketch", F.lead("sketch").over(order))
            .where(~F.col("_guest")))
    size = F.char_length("text")
    tail = F.floor(size / 4).cast("int")
    rows = rows.withColumn("n_chars", size.cast("long")).withColumn("_edited", F.concat(
        F.substring("text", F.lit(1), size - tail), F.substring("_next", F.lit(1), tail)))
    rows = with_sketch(rows, "_edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("_next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(table(spark, root, "documents"))
