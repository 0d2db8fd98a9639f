"""Similarity join of documents on their word n-grams, by MinHash bands and exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import stored, table
from reelpulse.llm.words import hashed_words, inside, runs_of, slices

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
BAND_ROWS = 6
SLICE_BYTES = 2_000_000
#: members in each of the two blocks of a bucket whose links are counted together
COUNTED_MEMBERS = 1000
#: n-grams of all members in such a block, which bounds its memory where texts are long
BLOCK_GRAMS = 5_000_000
#: n-grams that are looked up in such blocks at a time
COUNTED_GRAMS = 4096
#: members of a bucket's largest class that those outside it meet before they meet all
PICKS = 8


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit n-gram hashes of all texts in a row, and where each text's begin.

    A text shorter than an n-gram has one, all its words; one without words has none.
    """
    words = hashed_words(texts)
    counts = np.diff(words.first)
    full = runs_of(words.hashes, size)[inside(words, size)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    sizes = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(begins[-1], np.uint64)
    whole = np.ones(len(out), bool)
    whole[begins[short]] = False
    out[whole] = full
    for at in short:
        out[begins[at]] = runs_of(words.hashes[words.first[at]:words.first[at + 1]], int(counts[at]))[0]
    return (out >> np.uint64(32)).astype(np.uint32), begins


def band_hashes(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """``doc_id``, a digest of the text, and one hash for each band (none for texts without words)."""
    random = np.random.default_rng(11)
    factors = random.integers(1, 2**63, bands * rows, np.uint64) | np.uint64(1)
    shifts = random.integers(0, 2**63, bands * rows, np.uint64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column(2).to_pylist()]
            out = []
            for part in slices([len(text) for text in texts], SLICE_BYTES):
                grams, begins = ngram_sets(texts[part], size)
                has = np.diff(begins) > 0
                least = np.empty((has.sum(), bands * rows), np.uint32)
                wide, starts = grams.astype(np.uint64), begins[:-1][has]
                for at, (factor, shift) in enumerate(zip(factors, shifts)):
                    if len(starts):
                        least[:, at] = np.minimum.reduceat(
                            ((wide * factor + shift) >> np.uint64(32)).astype(np.uint32), starts)
                keys = least.astype(np.uint64).reshape(len(least), bands, rows)
                keyed = reduce(lambda key, row: (key ^ keys[:, :, row]) * np.uint64(0x9E3779B97F4A7C15),
                               range(rows), np.zeros((len(least), bands), np.uint64)).view(np.int64)
                found = iter(keyed.tolist())
                out.extend(next(found) if one else [] for one in has)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    return docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), "text") \
        .mapInArrow(signed, "doc_id long, digest string, bands array<long>")


def gram_arrays(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, its distinct n-gram hashes, and how many they are."""

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sets = [(text or "").encode() for text in batch.column(1).to_pylist()], []
            for part in slices([len(text) for text in texts], SLICE_BYTES):
                grams, begins = ngram_sets(texts[part], size)
                grams = grams.view(np.int32)
                sets.extend(np.unique(grams[a:b]) for a, b in zip(begins, begins[1:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int32())), pa.array(map(len, sets), pa.int32())],
                ["doc_id", "grams", "n_grams"])

    return docs.select("doc_id", "text").mapInArrow(collected, "doc_id long, grams array<int>, n_grams int")


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id it is linked to over any number of links (``a``, ``b``).

    Every id repeatedly takes the smallest class among its neighbours and then
    that class's own class, so that long chains halve with each step.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = stored(both.groupBy(F.col("a").alias("doc_id")).agg(
        F.least(F.min("b"), F.first("a")).alias("class_id")), "classes")
    while True:
        near = both.join(classes, F.col("b") == F.col("doc_id")).groupBy(F.col("a").alias("near_id")) \
            .agg(F.min("class_id").alias("near_class"))
        step = classes.join(near, F.col("doc_id") == F.col("near_id")).select(
            "doc_id", "class_id", F.least("class_id", "near_class").alias("lower"))
        up = classes.select(F.col("doc_id").alias("up_id"), F.col("class_id").alias("up_class"))
        step = stored(step.join(up, F.col("lower") == F.col("up_id"), "left").select(
            "doc_id", F.least("lower", "up_class").alias("class_id"),
            (F.least("lower", "up_class") != F.col("class_id")).alias("moved")), "classes")
        classes = step.select("doc_id", "class_id")
        if step.where("moved").isEmpty():
            return classes


def bucket_key(band: Column, value: Column) -> Column:
    """The bucket of texts with this value in this band."""
    return F.xxhash64(band, value)


def bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's members (``key``, ``doc_id``) with three of them, picked by different orders.

    Their number grows with the members, not with their square. In buckets of
    up to three members every pair is among them.
    """
    picks = members.groupBy("key").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"),
        F.min_by("doc_id", F.xxhash64("doc_id")).alias("any"), F.count("*").alias("members")).where("members > 1")
    pairs = members.join(picks, "key").select("doc_id", F.explode(F.array("lowest", "highest", "any")).alias("other"))
    return pairs.where("doc_id != other").select(
        F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, size: int = NGRAM_WORDS,
                           recall: float = RECALL, rows: int = BAND_ROWS) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of their n-gram sets of at least ``similarity``.

    One row per row of ``docs`` (``doc_id``, ``text``): ``class_id`` is the smallest
    id of the class, ``text_id`` the smallest id with the very same text, and
    ``n_links`` the number of other texts found similar to this one.

    Equal texts are reduced to one first. Texts that share a band's MinHash
    values are candidates; there are as many bands as the target recall needs.
    In each band's bucket the members are compared with three of them on their
    full n-gram sets. Members that none of those classes took in go on to the
    next round, among themselves, until none are left or a whole round joins no
    two classes any more. Then all candidates whose classes still differ are
    compared, so that no candidate could join two classes of the result.
    ``n_links`` counts the similar pairs among all candidates, those within a
    class included.

    Texts without words (null ones too) are equal to those of the same bytes
    only. An empty table gives an empty result.
    """
    bands = bands_for(similarity, recall, rows)
    signed = stored(band_hashes(docs, bands, rows, size), "bands")
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    firsts = signed.join(texts, (signed["digest"] == texts["digest"]) & (F.col("doc_id") == F.col("text_id")),
                         "left_semi").dropDuplicates(["doc_id"])
    members = firsts.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "band", bucket_key(F.col("band"), F.col("value")).alias("key"))
    shared = members.groupBy("key").count().where("count > 1").select("key")
    members = stored(members.join(shared, "key", "left_semi"), "buckets")
    needed = members.select("doc_id").distinct()
    # the candidates grow with the corpus, so they are never broadcast, however few
    grams = stored(gram_arrays(docs.join(needed.hint("shuffle_merge"), "doc_id", "left_semi"), size), "grams")
    links = classes = None
    left = members
    while not left.isEmpty():
        found = stored(similar(bucket_pairs(left), grams, similarity), "similar")
        if classes is not None and joining(found, classes).isEmpty():
            links = links.union(found).distinct()
            break
        links = found if links is None else stored(links.union(found).distinct(), "similar")
        classes = connected(links)
        left = stored(unsettled(left, classes), "left")
    if classes is not None:
        near = similar(pairs_with_largest(stored(mixed_buckets(members, classes), "apart")), grams, similarity)
        links = stored(links.union(near).distinct(), "similar")
        last = links_apart(mixed_buckets(members, connected(links)), grams, similarity)
        links = stored(links.union(last).distinct(), "similar")
        classes = connected(links)
    out = signed.select("doc_id", "digest").join(texts, "digest").select("doc_id", "text_id")
    if links is None:
        return out.select("doc_id", F.col("text_id").alias("class_id"), "text_id", F.lit(0).cast("long").alias("n_links"))
    named = classes.withColumnRenamed("doc_id", "member")
    out = out.join(named, F.col("text_id") == F.col("member"), "left").select(
        "doc_id", F.coalesce("class_id", "text_id").alias("class_id"), "text_id")
    # joined last and not stored: those who want the classes only need not count
    counts = link_counts(members, firsts.select("doc_id", "bands"), grams, similarity, bands)
    return out.join(counts, F.col("text_id") == F.col("linked"), "left").select(
        "doc_id", "class_id", "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def enough_shared(one: str, other: str, total: Column, similarity: float) -> Column:
    """Whether two sets of ``total`` members together have this Jaccard similarity; rounding cannot undo a tie."""
    return F.size(F.array_intersect(one, other)) * (1 + similarity) >= total * similarity - 1e-6


def similar(pairs: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full n-gram sets are similar enough."""
    left = grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"), F.col("n_grams").alias("size_a"))
    right = grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"), F.col("n_grams").alias("size_b"))
    return pairs.join(left, "a").join(right, "b").where(
        enough_shared("grams_a", "grams_b", F.col("size_a") + F.col("size_b"), similarity)).select("a", "b")


def mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, with their own class and the bucket's largest (``main``)."""
    own = classes.withColumnRenamed("doc_id", "member")
    named = members.join(own, F.col("doc_id") == F.col("member"), "left").select(
        "key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    sizes = named.groupBy("key", "class_id").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("class_id", F.struct("size", "class_id")).alias("main"), F.count("*").alias("classes")) \
        .where("classes > 1").drop("classes")
    return named.join(mixed, "key")


def pairs_with_largest(mixed: DataFrame) -> DataFrame:
    """Pairs of members outside their bucket's largest class with a few members of that class.

    Most texts that belong to a large class are similar to many of its members,
    so few are left outside it when all have to meet.
    """
    picks = mixed.where("class_id = main").groupBy("key").agg(
        F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(order))) for order in range(PICKS)]).alias("picks"))
    met = mixed.where("class_id != main").join(picks, "key").select("doc_id", F.explode("picks").alias("other"))
    return met.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def blocks_for(members: Column, grams: Column) -> Column:
    """Blocks that keep both the members and their n-grams in one block within bounds."""
    return F.greatest(F.ceil(members / COUNTED_MEMBERS), F.ceil(grams / BLOCK_GRAMS), F.lit(1)).cast("int")


def links_apart(mixed: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs (``a``, ``b``) of one bucket's members in different classes.

    Members outside a bucket's largest class meet all its members, in blocks on
    both sides, so the work grows with the members times those outside, however
    large the largest class is. Full n-gram sets are compared.
    """
    sized = stored(mixed.join(grams.select("doc_id", "n_grams").hint("shuffle_merge"), "doc_id"), "apart")
    apart = F.col("class_id") != F.col("main")
    blocks = sized.groupBy("key").agg(
        blocks_for(F.count_if(apart), F.sum(F.when(apart, F.col("n_grams")))).alias("outer"),
        blocks_for(F.count("*"), F.sum("n_grams")).alias("inner"))
    placed = sized.join(blocks, "key")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    outside = placed.where(apart).select(
        "key", own("outer").alias("low"), every("inner").alias("high"), "doc_id", "class_id", F.lit(True).alias("outside"))
    members = placed.select(
        "key", every("outer").alias("low"), own("inner").alias("high"), "doc_id", "class_id", F.lit(False).alias("outside"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, ["key", "low", "high"]):
            ids, classes, outer = (rows.column(name).to_numpy() for name in ("doc_id", "class_id", "outside"))
            one, other = np.flatnonzero(outer), np.flatnonzero(~outer)
            left, right = np.nonzero(similar_members(rows, one, other, classes[one][:, None] != classes[other], similarity))
            if len(left):
                ends = ids[one[left]], ids[other[right]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    # few bytes, much work: a fixed number of partitions keeps them from being merged into one task
    tasks = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return outside.unionByName(members).join(grams.hint("shuffle_merge"), "doc_id").repartition(tasks, "key", "low", "high") \
        .sortWithinPartitions("key", "low", "high").mapInArrow(found, "a long, b long").distinct()


def link_counts(members: DataFrame, signed: DataFrame, grams: DataFrame, similarity: float, bands: int) -> DataFrame:
    """``linked`` and ``n_links``: how many texts that share a bucket with this one are similar to it.

    All members of a bucket meet, block by block, and each pair counts in the
    first band that it shares. Only sums for each text leave a pair of blocks, as
    the links of a large class grow with the square of its size. Buckets whose
    members all share an earlier band too have no pairs of their own.
    """
    sets = signed.join(grams.hint("shuffle_merge"), "doc_id")
    keyed = members.join(sets.drop("grams"), "doc_id")
    shared_before = [(F.min(F.col("bands")[at]) == F.max(F.col("bands")[at])) & (F.first("band") > at)
                     for at in range(bands - 1)]
    own = keyed.groupBy("key").agg(
        blocks_for(F.count("*"), F.sum("n_grams")).alias("blocks"),
        reduce(or_, shared_before, F.lit(False)).alias("met")).where("not met").drop("met")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    met = members.join(own, "key").select(
        "key", "doc_id", "band", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_rows(batches, ["key", "low", "high"]):
            counts = links_within(rows, similarity)
            some = np.flatnonzero(counts)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.column("doc_id").to_numpy()[some]), pa.array(counts[some])], ["linked", "n_links"])

    # a fixed number of partitions, as in links_apart
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.join(sets.hint("shuffle_merge"), "doc_id").repartition(tasks, "key", "low", "high") \
        .sortWithinPartitions("key", "low", "high").mapInArrow(counted, "linked long, n_links long") \
        .groupBy("linked").agg(F.sum("n_links").alias("n_links"))


def runs_of_rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Successive rows with the same numbers in these columns, however the batches cut them."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in names], axis=1)
        begins = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for begin, end in zip(begins, begins[1:]):
            if held and (keys[begin] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.Table.from_batches(held)


def links_within(rows: pa.Table, similarity: float) -> np.ndarray:
    """Links of each of a bucket's members in blocks ``low`` and ``high`` to the other block, or within the only one."""
    rows = rows.combine_chunks()
    low, high, band = (rows.column(name)[0].as_py() for name in ("low", "high", "band"))
    block = rows.column("block").to_numpy()
    bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    meet = bands[one, band][:, None] == bands[other, band]
    for at in range(band):
        meet &= bands[one, at][:, None] != bands[other, at]
    if low == high:
        np.fill_diagonal(meet, False)
    linked = similar_members(rows, one, other, meet, similarity)
    counts = np.zeros(len(block), np.int64)
    counts[one] += linked.sum(axis=1)
    if low != high:
        counts[other] += linked.sum(axis=0)
    return counts


def similar_members(rows: pa.Table, one: np.ndarray, other: np.ndarray, meet: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of ``meet``, a matrix of the rows ``one`` by ``other``, have similar n-gram sets."""
    if not meet.any():
        return meet
    sizes = rows.column("n_grams").to_numpy()
    grams = rows.column("grams").combine_chunks().flatten().to_numpy()
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    common = times[column] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros(meet.shape, np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COUNTED_GRAMS):
        part = slice(*np.searchsorted(column, [begin, begin + COUNTED_GRAMS]))
        has = np.zeros((len(sizes), min(COUNTED_GRAMS, int(column[-1]) + 1 - begin)), np.float32)
        has[row[part], column[part] - begin] = 1
        shared += has[one] @ has[other].T
    return meet & (shared * (1 + similarity) >= (sizes[one][:, None] + sizes[other]) * similarity - 1e-6)


def joining(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between two classes; an id without a class is one of its own."""
    for end in ("a", "b"):
        own = classes.select(F.col("doc_id").alias(f"id_{end}"), F.col("class_id").alias(f"class_{end}"))
        links = links.join(own, F.col(end) == F.col(f"id_{end}"), "left")
    return links.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b"))


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that hold more than three, whose class none of the last picks belongs to."""
    named = members.join(classes.withColumnRenamed("doc_id", "member"), F.col("doc_id") == F.col("member"), "left") \
        .select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    tried = named.groupBy("key").agg(
        F.array(F.min_by("class_id", "doc_id"), F.max_by("class_id", "doc_id"),
                F.min_by("class_id", F.xxhash64("doc_id"))).alias("tried"),
        F.count("*").alias("members")).where("members > 3")
    rest = named.join(tried, "key").where(~F.array_contains("tried", F.col("class_id"))).select("key", "doc_id")
    return rest.join(rest.groupBy("key").count().where("count > 1"), "key", "left_semi")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: five words, a similarity of 0.8."""
    return near_duplicate_classes(table(spark, root, "documents"))
