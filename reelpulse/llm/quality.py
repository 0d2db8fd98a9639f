"""Document quality: a text classifier's evidence, weighed against the record of its site."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import stored, table
from reelpulse.llm.words import hashed_words, slices

#: labelled documents that the text classifier is fitted on, at most
SAMPLE_ROWS = 20_000
WORD_BITS = 18
#: standard errors by which a word's frequency must differ between the classes
TELLING = 6.0
SLICE_BYTES = 2_000_000
TARGETS = ("quality", "toxic")

#: letters in lower case, all else as spaces; bytes over 127 belong to letters
_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: kinds of characters whose shares describe a text's style
_KINDS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*@^~<>{}[]\\/=_+", b".,;:'\"()-?"), 1):
    _KINDS[list(_characters)] = _kind


def described(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Style figures of each text, and its distinct words as numbers below 2**WORD_BITS."""
    coded = [text.encode() for text in texts]
    words = hashed_words([text.translate(_WORDS) for text in coded])
    numbers = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    own = [np.unique(numbers[a:b]) for a, b in zip(words.first, words.first[1:])]
    style = np.zeros((len(texts), 9))
    for at, (text, distinct, count) in enumerate(zip(coded, own, np.diff(words.first))):
        kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7)[1:7]
        style[at, :6] = kinds / max(len(text), 1)
        style[at, 6] = len(distinct) / max(count, 1) ** 0.8
        style[at, 7] = np.log1p(count)
        style[at, 8] = len(text) / max(count, 1) / 10
    style[:, 6] = np.minimum(style[:, 6], 3)
    style[:, 8] = np.minimum(style[:, 8], 5)
    return np.hstack([style[:, :7], np.sqrt(style[:, :6]), style[:, 7:]]), own


class TextClassifier(NamedTuple):
    """Logistic regression on style figures and on the presence of telling words.

    ``words`` has a weight for each word number, 0 for words that tell nothing,
    so a text costs the same however many words are telling.
    """

    words: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fitted(cls, style: np.ndarray, own: list[np.ndarray], target: np.ndarray) -> TextClassifier:
        size = 1 << WORD_BITS
        yes, no = max(target.sum(), 1), max((~target).sum(), 1)
        row, word = listed(own)
        counts = [np.bincount(word[side[row]], minlength=size) for side in (target, ~target)]
        both = (counts[0] + counts[1]) / len(target)
        error = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / yes + 1 / no))
        telling = (np.abs(counts[0] / yes - counts[1] / no) / error > TELLING) & (counts[0] + counts[1] >= 5)
        row, column = row[telling[word]], (np.cumsum(telling) - 1)[word[telling[word]]]
        centre, spread = style.mean(axis=0), style.std(axis=0) + 1e-6
        inputs = np.hstack([np.ones((len(style), 1)), (style - centre) / spread])
        first = inputs.shape[1]
        weights = np.zeros(first + telling.sum())
        ridge = np.full(len(weights), 1.0)
        ridge[0] = 1e-3

        def weighed(by: np.ndarray) -> np.ndarray:
            return inputs @ by[:first] + np.bincount(row, by[first:][column], minlength=len(inputs))

        def gathered(each: np.ndarray) -> np.ndarray:
            return np.concatenate([inputs.T @ each, np.bincount(column, each[row], minlength=len(weights) - first)])

        for _ in range(30):  # Newton's steps; the ridge keeps them finite
            chance = 1 / (1 + np.exp(-np.clip(weighed(weights), -30, 30)))
            bend = chance * (1 - chance)
            style_bend = np.linalg.inv((inputs * bend[:, None]).T @ inputs + np.diag(ridge[:first]))
            word_bend = np.bincount(column, bend[row], minlength=len(weights) - first) + ridge[first:]
            step = solved(lambda by: gathered(bend * weighed(by)) + ridge * by,
                          gathered(target - chance) - ridge * weights,
                          lambda left: np.concatenate([style_bend @ left[:first], left[first:] / word_bend]))
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        words = np.zeros(size)
        words[telling] = weights[first:]
        return cls(words, centre, spread, weights[:first])

    def evidence(self, style: np.ndarray, own: list[np.ndarray]) -> np.ndarray:
        """Log odds of each text."""
        row, word = listed(own)
        found = np.bincount(row, self.words[word], minlength=len(own))
        return np.clip(self.weights[0] + (style - self.centre) / self.spread @ self.weights[1:] + found, -15, 15)


def listed(own: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row, and the place of the text that each is from."""
    return np.repeat(np.arange(len(own)), [len(one) for one in own]), np.concatenate([np.empty(0, np.int32), *own])


def solved(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray,
           rough: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The vector whose ``product`` is ``wanted``, by conjugate gradients; ``rough`` nearly undoes the product."""
    found, left = np.zeros(len(wanted)), wanted.copy()
    near = rough(left)
    way, size = near, left @ near
    enough = 1e-16 * size
    for _ in range(1000):
        if size <= enough:
            break
        bent = product(way)
        length = size / (way @ bent)
        found += length * way
        left -= length * bent
        near = rough(left)
        size, before = left @ near, size
        way = near + size / before * way
    return found


def classifiers(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[TextClassifier] | None:
    """One classifier for each target, fitted on ``sample_rows`` labelled documents at most; None without labels."""
    known = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(sample_rows)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices([len(text) for text in texts], SLICE_BYTES):
                style, own = described(texts[part])
                yield pd.DataFrame({"quality": batch["quality"].iloc[part], "toxic": batch["toxic"].iloc[part],
                                    "style": list(style), "words": [one.astype(np.int32) for one in own]})

    # three numbers a row for at most sample_rows rows, so the texts stay where they are
    chosen = F.broadcast(chosen.select("doc_id", "quality", "toxic"))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(
        describe, "quality int, toxic int, style array<double>, words array<int>").toArrow()
    if not rows.num_rows:
        return None
    style = np.stack(rows.column("style").to_numpy())
    own = list(rows.column("words").to_numpy())
    return [TextClassifier.fitted(style, own, rows.column(name).to_numpy() == 1) for name in TARGETS]


def log_odds(share: Column) -> Column:
    safe = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(safe / (1 - safe))


def shrunk(sites: DataFrame, name: str) -> DataFrame:
    """Expected share of ``name`` for each host and path, from counts ``n`` and sums of ``name``.

    A host's share is drawn toward that of all documents, and a path's toward its
    host's, the more the fewer documents it has. How strongly follows from
    how much the shares of hosts (and of paths) differ.
    """

    def strength(rows: DataFrame, yes: str, n: str, mean: Column) -> float:
        spread = F.sum(F.col(n) * (F.col(yes) / F.col(n) - mean) ** 2) / F.sum(n)
        inner = F.sum(F.col(n) * mean * (1 - mean)) / F.sum(n)
        row = rows.agg(spread.alias("spread"), inner.alias("inner")).first()
        return min(max((row["inner"] or 0.0) / max(row["spread"] or 0.0, 1e-9) - 1, 2.0), 1e4)

    hosts = sites.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum(name).alias("host_yes"))
    total = hosts.agg(F.sum("host_yes") / F.sum("host_n")).first()[0] or 0.0
    pull = strength(hosts, "host_yes", "host_n", F.lit(total))
    hosts = hosts.select(F.col("host").alias("_host"), (
        (F.col("host_yes") + pull * total) / (F.col("host_n") + pull)).alias("host_share"))
    paths = sites.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    pull = strength(paths, name, "n", F.col("host_share"))
    return paths.select("host", "path", F.lit(total).alias(f"{name}_all"), (
        (F.col(name) + pull * F.col("host_share")) / (F.col("n") + pull)).alias(f"{name}_site"))


def judged(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Rate every document and say which to keep.

    Returns ``doc_id``, ``quality`` and ``toxicity`` (probabilities) and ``keep``, a row
    per row of ``docs``. The text classifier, fitted on ``labels`` (``doc_id``,
    ``quality``, ``toxic``), gives each document's log odds. Sums of its
    probabilities by host and path give each site's record, shrunk toward the
    host's and the whole corpus's. A document's odds are shifted by how far its
    site's stand from the corpus's.

    Documents are kept if they are more likely good than not and less likely
    toxic than not. Null texts and texts without words rate by the classifier's
    reading of an empty text. Null hosts and paths are sites of their own. Without
    labels nothing can be judged: all is kept, with null ratings.
    """
    models = classifiers(docs, labels, sample_rows)
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
    if models is None:
        empty = F.lit(None).cast("double")
        return rows.select("doc_id", empty.alias("quality"), empty.alias("toxicity"), F.lit(True).alias("keep"))
    shared = docs.sparkSession.sparkContext.broadcast([tuple(model) for model in models])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_models = [TextClassifier(*model) for model in shared.value]
        for batch in batches:
            texts, odds = batch["text"].fillna("").tolist(), []
            for part in slices([len(text) for text in texts], SLICE_BYTES):
                style, own = described(texts[part])
                odds.append(np.stack([model.evidence(style, own) for model in own_models], axis=1))
            out = batch[["doc_id", "host", "path"]].copy()
            out[list(TARGETS)] = np.concatenate(odds) if odds else np.empty((0, len(TARGETS)))
            yield out

    odds = stored(rows.mapInPandas(weigh, "doc_id long, host string, path string, quality double, toxic double"), "odds")
    chance = {name: 1 / (1 + F.exp(-F.col(name))) for name in TARGETS}
    sites = stored(odds.groupBy("host", "path").agg(
        F.count("*").alias("n"), *[F.sum(chance[name]).alias(name) for name in TARGETS]), "sites")
    for name in TARGETS:
        site = shrunk(sites, name).withColumnsRenamed({"host": "_host", "path": "_path"})
        odds = odds.join(site, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))) \
            .drop("_host", "_path")
        shift = log_odds(F.col(f"{name}_site")) - log_odds(F.col(f"{name}_all"))
        odds = odds.withColumn(f"{name}_rating", 1 / (1 + F.exp(-(F.col(name) + shift))))
    return odds.select("doc_id", F.col("quality_rating").alias("quality"), F.col("toxic_rating").alias("toxicity"),
                       ((F.col("quality_rating") >= 0.5) & (F.col("toxic_rating") < 0.5)).alias("keep"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every document, with its source as host and its language as path."""
    return judged(table(spark, root, "documents"), table(spark, root, "labels"))
