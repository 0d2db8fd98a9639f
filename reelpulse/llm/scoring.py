"""Log probability of texts under context-tree weighting over bytes.

The next byte is predicted bit by bit. For each bit, every context of 0 to
``DEPTH`` preceding bytes keeps a Krichevsky-Trofimov estimate from its counts,
and the tree mixes the estimates of all depths by how well each has
predicted the training texts.

A byte with its context is one number, the nearest context byte first. Sorted
numbers then list the tree's subtrees one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.language import fold
from reelpulse.llm.shared import in_groups, stored, table
from reelpulse.llm.words import hashed_words, mixed, slices

DEPTH = 5
END = b"\n"
HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8 on."""
    far = x + 8.0
    series = (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    product = x.copy()
    for step in range(1, 8):
        product *= x + step
    return series - np.log(product)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """Nodes of one context length for one bit: counts, and logs of the weighted probability and own share."""

    ones: np.ndarray
    total: np.ndarray
    weighted: np.ndarray
    own: np.ndarray


def starts_of(values: np.ndarray) -> np.ndarray:
    """Places where a sorted array changes."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


class Subtrees:
    """The trees below all contexts of ``top`` bytes that the sorted ``keys`` hold, with their training counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, top: int):
        self.keys, self.depth, self.top = keys, depth, top
        self.next = (keys & np.uint64(255)).astype(np.int64)
        self.contexts = keys >> np.uint64(8)
        self.counts = counts.astype(float)

    def bit(self, at: int) -> tuple[list[np.ndarray], list[Level]]:
        """For bit ``at`` of the next byte: each key's node, and the nodes, by context length from ``top`` on."""
        value = self.next >> (7 - at) & 1
        prefix = (self.next >> (8 - at)).astype(np.uint64)
        nodes, levels = [], []
        below: tuple[np.ndarray, np.ndarray] | None = None
        for length in range(self.depth, self.top - 1, -1):
            name = (self.contexts >> np.uint64(8 * (self.depth - length)) << np.uint64(8)) | prefix
            _, node = np.unique(name, return_inverse=True)
            total = np.bincount(node, self.counts)
            ones = np.bincount(node, self.counts * value)
            own = estimate(total - ones, ones)
            if below is None:
                weighted, share = own, np.zeros(len(own))
            else:
                # a node's children are the nodes one byte longer that its keys lie in
                first = np.empty(len(below[1]), np.int64)
                first[below[0]] = node
                inner = np.bincount(first, below[1], minlength=len(own))
                weighted = np.logaddexp(own, inner) + HALF
                share = own + HALF - weighted
            below = (node, weighted)
            nodes.append(node)
            levels.append(Level(ones, total, weighted, share))
        return nodes[::-1], levels[::-1]

    def crowns(self) -> dict[str, np.ndarray]:
        """Sums over the contexts of ``top`` bytes, by their nearest byte and the node of the next byte."""
        out = []
        for at in range(8):
            nodes, levels = self.bit(at)
            _, first = np.unique(nodes[0], return_index=True)
            nearest = (self.contexts[first] >> np.uint64(8 * (self.depth - 1))).astype(np.int64)
            node = (1 << at) + (self.next[first] >> (8 - at))
            level = levels[0]
            out.append((nearest, node, level.ones, level.total, level.weighted))
        return dict(zip(("nearest", "node", "ones", "total", "weighted"), map(np.concatenate, zip(*out))))

    def log10(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Log probability of each key's last byte.

        ``outer[nearest, node]`` is what the shorter contexts add to the chance of a
        one, ``inner`` the share they leave to these subtrees.
        """
        nearest = (self.contexts >> np.uint64(8 * (self.depth - 1))).astype(np.int64)
        out = np.zeros(len(self.keys))
        for at in range(8):
            nodes, levels = self.bit(at)
            chance = np.full(len(self.keys), 0.5)
            for node, level in zip(nodes[::-1], levels[::-1]):
                share = np.exp(level.own)[node]
                chance = share * ((level.ones + 0.5) / (level.total + 1.0))[node] + (1 - share) * chance
            place = (1 << at) + (self.next >> (8 - at))
            chance = outer[nearest, place] + inner[nearest, place] * chance
            out += np.log10(np.where(self.next >> (7 - at) & 1, chance, 1 - chance))
        return out


def crown(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mix the contexts of no byte and one byte; returns ``outer`` and ``inner`` for ``Subtrees.log10``."""
    ones, total, below = (np.zeros((256, 256)) for _ in range(3))
    for out, name in ((ones, "ones"), (total, "total"), (below, "weighted")):
        np.add.at(out, (rows["nearest"], rows["node"]), rows[name])
    own = estimate(total - ones, ones)
    weighted = np.logaddexp(own, below) + HALF
    share = np.exp(own + HALF - weighted)
    root_ones, root_total = ones.sum(axis=0), total.sum(axis=0)
    root_own = estimate(root_total - root_ones, root_ones)
    root_share = np.exp(root_own + HALF - (np.logaddexp(root_own, weighted.sum(axis=0)) + HALF))
    outer = root_share * (root_ones + 0.5) / (root_total + 1) + (1 - root_share) * share * (ones + 0.5) / (total + 1)
    return outer, (1 - root_share) * (1 - share)


def coded(texts: list[str]) -> list[bytes]:
    """Texts with A to Z in lower case, their words joined by single spaces."""
    return [b" ".join(text.encode().lower().split()) for text in texts]


def contexts_of(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and end of the texts with its context, and where each text's begin."""
    data = np.frombuffer(b"".join(END * depth + text + END for text in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    keys = np.zeros(max(len(data) - depth, 0), np.uint64)
    for back in range(1, depth + 1):
        keys = (keys << np.uint64(8)) | data[depth - back:len(data) - back]
    keys = (keys << np.uint64(8)) | data[depth:]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    real = np.arange(begins[-1]) + np.repeat(np.arange(len(texts)) * depth, sizes)
    return keys[real], begins


class Tally:
    """Distinct keys with their training counts, over any number of parts; a key may have none."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > 2 * len(self.parts[0][0]) + 2_000_000:
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([part[0] for part in self.parts] or [np.empty(0, np.uint64)])
        counts = np.concatenate([part[1] for part in self.parts] or [np.empty(0, np.int64)])
        if len(self.parts) > 1:
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            starts = starts_of(keys)
            keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        self.parts, self.waiting = [(keys, counts)], 0
        return keys, counts


GRAMS, WORDS = 0, 1
KINDS = (GRAMS, WORDS)
#: a slice has fewer texts than this, so that a key and a text's place fit into one number
PLACE_BITS = 16
SLICE_BYTES = 2_000_000


def bucket_of(kind: int, keys: np.ndarray, buckets: int, depth: int) -> np.ndarray:
    """Bucket of each key; bytes whose two nearest context bytes are equal share one."""
    spread = mixed(keys >> np.uint64(8 * (depth - 1))) if kind == GRAMS else keys
    return ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_bucket(kind: int, keys: np.ndarray, buckets: int, depth: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """The order that lists keys bucket by bucket, the buckets used, and their ranges in that order."""
    bucket = bucket_of(kind, keys, buckets, depth)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    return order, used, list(zip(cuts, [*cuts[1:], len(keys)]))


def text_slices(texts: list[str]) -> Iterator[slice]:
    return slices([len(text) + 2 * SLICE_BYTES // (1 << PLACE_BITS) for text in texts], SLICE_BYTES)


def distinct(values: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values below 2**63 and how many of each are flagged."""
    marked = np.sort(values << np.uint64(1) | flags.astype(np.uint64))
    values = marked >> np.uint64(1)
    starts = starts_of(values)
    flagged = (marked & np.uint64(1)).astype(np.int64)
    return values[starts], np.add.reduceat(flagged, starts) if len(starts) else flagged


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's begin."""
    words = hashed_words(texts)
    return words.hashes >> np.uint64(1), words.first


def tallied(docs: DataFrame, buckets: int, depth: int) -> DataFrame:
    """Training counts of all bytes in context and all words, a row for each kind and bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [Tally() for _ in KINDS]
        for batch in batches:
            texts = coded([text or "" for text in batch.column(0).to_pylist()])
            learned = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in text_slices(texts):
                for kind, (keys, begins) in enumerate((contexts_of(texts[part], depth), word_keys(texts[part]))):
                    tallies[kind].add(*distinct(keys, np.repeat(learned[part], np.diff(begins))))
        for kind, tally in enumerate(tallies):
            keys, counts = tally.merged()
            order, used, ranges = by_bucket(kind, keys, buckets, depth)
            keys, counts = keys[order], counts[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(used), pa.int32()), pa.array(used, pa.int32()),
                 pa.array([keys[a:b].tobytes() for a, b in ranges], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in ranges], pa.binary())], ["kind", "bucket", "keys", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        tally = Tally()
        for keys, counts in zip(rows.column("keys").to_pylist(), rows.column("counts").to_pylist()):
            tally.add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))
        keys, counts = tally.merged()
        return pa.table({"kind": rows.column("kind")[:1], "bucket": rows.column("bucket")[:1],
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    columns = "kind int, bucket int, keys binary, counts binary"
    return docs.select("text", "learned").mapInArrow(count, columns).groupBy("kind", "bucket").applyInArrow(merge, columns)


def fitted(tally: DataFrame, depth: int) -> DataFrame:
    """The tree's log probability of each byte in context, and each word's count, as ``values`` beside the keys.

    The contexts of up to one byte belong to all buckets. Their sums, at most 255
    nodes for each of 256 bytes, are gathered first and sent back to every bucket.
    """

    def tree(keys: bytes, counts: bytes) -> Subtrees:
        return Subtrees(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64), depth, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_pydict(tree(keys, counts).crowns())

    outline = tally.where(F.col("kind") == GRAMS).select("keys", "counts").mapInArrow(
        sums, "nearest long, node long, ones double, total double, weighted double")
    rows = outline.groupBy("nearest", "node").agg(*[F.sum(c).alias(c) for c in ("ones", "total", "weighted")]).toArrow()
    shared = tally.sparkSession.sparkContext.broadcast(crown({name: rows.column(name).to_numpy() for name in rows.column_names}))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [tree(keys, counts).log10(*shared.value).astype(np.float64).tobytes() if kind == GRAMS
                      else np.frombuffer(counts, np.int64).astype(np.float64).tobytes()
                      for kind, keys, counts in zip(*(batch.column(name).to_pylist() for name in ("kind", "keys", "counts")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values, pa.binary())],
                                             ["kind", "bucket", "keys", "values"])

    return tally.mapInArrow(rate, "kind int, bucket int, keys binary, values binary")


def scored(docs: DataFrame, learned: str, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text, by the context tree and by single words.

    ``docs`` has ``doc_id``, ``text`` and the boolean column ``learned``, true where
    the models may learn from the text. Texts are read in lower case (A to Z) as
    words with single spaces between, and an end. Returns ``doc_id``, ``learned``,
    ``n_tokens`` (words and end), ``n_known`` (of those, seen in learned texts),
    ``train_tokens``, ``base_score`` (words by their counts plus one), ``score`` (the
    context tree's) and ``bits_per_byte``.

    A null or empty text is its end alone. If there is nothing to learn from, every
    bit has a chance of one half. An empty table gives an empty result.

    The corpus's counts never meet in one place: buckets of contexts and words hold
    them, and each group of documents asks the buckets for what its texts need.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(learned), F.lit(False)).alias("learned"))
    grouped, groups = in_groups(docs)
    buckets = groups
    tally = stored(tallied(docs, buckets, depth), "tally")
    model = stored(fitted(tally, depth), "context-tree")
    ends = docs.where("learned").count()
    words = tally.where(F.col("kind") == WORDS).select("counts").mapInArrow(_word_totals, "seen long, tokens long") \
        .agg(F.sum("seen"), F.sum("tokens")).first()
    kinds, tokens = (words[0] or 0) + (ends > 0), (words[1] or 0) + ends

    def own_keys(texts: list[bytes]) -> list[np.ndarray]:
        found: list[list[np.ndarray]] = [[np.empty(0, np.uint64)] for _ in KINDS]
        for part in text_slices(texts):
            for kind, (keys, _) in enumerate((contexts_of(texts[part], depth), word_keys(texts[part]))):
                keys = np.sort(keys)
                found[kind].append(keys[starts_of(keys)])
        merged = [np.sort(np.concatenate(parts)) for parts in found]
        return [keys[starts_of(keys)] for keys in merged]

    def ask(rows: pa.Table) -> pa.Table:
        out = []
        for kind, keys in enumerate(own_keys(coded([text or "" for text in rows.column("text").to_pylist()]))):
            order, used, ranges = by_bucket(kind, keys, buckets, depth)
            keys = keys[order]
            out.append(pa.table({
                "_group": pa.array([rows.column("_group")[0].as_py()] * len(used), pa.int32()),
                "kind": pa.array([kind] * len(used), pa.int32()), "bucket": pa.array(used, pa.int32()),
                "keys": pa.array([keys[a:b].tobytes() for a, b in ranges], pa.binary())}))
        return pa.concat_tables(out)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        values = [np.empty(0)] * asked.num_rows
        if known.num_rows:
            keys = np.frombuffer(known.column("keys")[0].as_py(), np.uint64)
            rated = np.frombuffer(known.column("values")[0].as_py(), np.float64)
            values = [rated[np.searchsorted(keys, np.frombuffer(one, np.uint64))] for one in asked.column("keys").to_pylist()]
        return asked.select(["_group", "kind", "bucket"]).append_column(
            "values", pa.array([one.astype(np.float32).tobytes() for one in values], pa.binary()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = coded([text or "" for text in rows.column("text").to_pylist()])
        keys, values = own_keys(texts), []
        answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        for kind in KINDS:
            own = [one for one, of in zip(answers.column("values").to_pylist(), answers.column("kind").to_pylist()) if of == kind]
            rated = np.empty(len(keys[kind]))
            rated[by_bucket(kind, keys[kind], buckets, depth)[0]] = np.frombuffer(b"".join(own), np.float32)
            values.append(rated)
        known_end = np.log10((ends + 1) / (tokens + kinds + 1))
        out: list[list[np.ndarray]] = [[] for _ in range(5)]
        for part in text_slices(texts):
            own = texts[part]
            found, begins = contexts_of(own, depth)
            sizes = np.diff(begins)
            place = np.repeat(np.arange(len(own), dtype=np.uint64), sizes)
            both = np.sort(found << np.uint64(PLACE_BITS) | place)
            found = both >> np.uint64(PLACE_BITS)
            starts = starts_of(found)
            rated = values[GRAMS][np.searchsorted(keys[GRAMS], found[starts])]
            rated = np.repeat(rated, np.diff(np.append(starts, len(found))))
            tree = np.bincount((both & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64), rated, len(own))
            found, begins = word_keys(own)
            counts = values[WORDS][np.searchsorted(keys[WORDS], found)]
            place = np.repeat(np.arange(len(own)), np.diff(begins))
            base = np.bincount(place, np.log10((counts + 1) / (tokens + kinds + 1)), len(own)) + known_end
            seen = np.bincount(place, counts > 0, len(own)) + (ends > 0)
            for column, one in zip(out, (np.diff(begins) + 1, seen.astype(np.int64), base, tree, sizes)):
                column.append(one)
        n_tokens, n_known, base, tree, sizes = map(np.concatenate, out)
        return pa.table({"doc_id": rows.column("doc_id"), "learned": rows.column("learned"), "n_tokens": n_tokens,
                         "n_known": n_known, "train_tokens": np.full(len(texts), tokens), "base_score": base,
                         "score": tree, "bits_per_byte": -tree / np.log10(2) / sizes})

    asked = grouped.groupBy("_group").applyInArrow(ask, "_group int, kind int, bucket int, keys binary")
    answers = asked.groupBy("kind", "bucket").cogroup(model.groupBy("kind", "bucket")).applyInArrow(
        answer, "_group int, kind int, bucket int, values binary")
    return grouped.groupBy("_group").cogroup(answers.groupBy("_group")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, bits_per_byte double")


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct learned words and all their tokens."""
    for batch in batches:
        counts = [np.frombuffer(one, np.int64) for one in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([int((one > 0).sum()) for one in counts], pa.int64()),
                                          pa.array([int(one.sum()) for one in counts], pa.int64())], ["seen", "tokens"])


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by models that learn from six sevenths of them."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    found = scored(docs.select("doc_id", "text", (~held_out).alias("learned")), "learned")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "bits_per_byte")
