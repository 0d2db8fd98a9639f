"""Language identification with one Bloom filter that holds a bit for each language in every slot."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import stored, table
from reelpulse.llm.words import slices

GRAM_BYTES = 4
SLOT_BITS = 20
#: share of a language's n-grams that one must have to enter the filter, so at most its inverse do
LEAST_SHARE = 1e-5
UNKNOWN = "und"
SLICE_BYTES = 2_000_000
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: letters stay, all other ASCII characters count as spaces; so do the bytes 0 to 31
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def has_letter(text: str) -> bool:
    """Whether the text has a letter of any script; ``²``, ``½`` and the like are none."""
    return any(map(str.isalpha, text))


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the lower-case UTF-8 bytes of all texts in a row, and where each text's begin."""
    coded = [f" {text.lower()} ".encode() for text in texts]
    data = _LETTERS[np.frombuffer(b"".join(coded) + b" " * GRAM_BYTES, np.uint8)].astype(np.uint32)
    count = len(data) - GRAM_BYTES
    out = np.zeros(count, np.uint32)
    for at in range(GRAM_BYTES):
        out = (out << np.uint32(8)) | data[at:at + count]
    return out, np.concatenate([[0], np.cumsum([len(text) for text in coded])])


class LanguageFilter(NamedTuple):
    """``slots`` has a row for each hashed place and a byte for every eight languages."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], members: list[np.ndarray]) -> LanguageFilter:
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 8)), np.uint8)
        for at, keys in enumerate(members):
            for factor in _FACTORS:
                slots[places(keys, factor), at // 8] |= np.uint8(1 << at % 8)
        return cls(languages, slots)

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has.

        One look at the slots of an n-gram gives the set of all languages that
        contain it. The counts are corrected by the share of n-grams that a
        language would hold by chance, as its bits in the filter fill up.
        """
        keys, begins = grams(texts)
        held = np.bitwise_and.reduce([self.slots[places(keys, factor)] for factor in _FACTORS])
        out = np.empty((len(texts), len(self.languages)))
        sizes = np.diff(begins)
        for at in range(len(self.languages)):
            bit = np.uint8(1 << at % 8)
            counts = np.add.reduceat((held[:, at // 8] & bit) > 0, begins[:-1], dtype=np.int64)
            chance = np.mean((self.slots[:, at // 8] & bit) > 0) ** len(_FACTORS)
            out[:, at] = np.clip((counts / sizes - chance) / max(1 - chance, 1e-9), 0, 1)
        return out


def places(keys: np.ndarray, factor: np.uint32) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint32(15))) * factor
    return mixed >> np.uint32(32 - SLOT_BITS)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and its count over all texts of that language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                own = [texts[at] for at in np.flatnonzero(langs == lang)]
                for part in slices([len(text) for text in own], SLICE_BYTES):
                    found = np.unique(grams(own[part])[0], return_counts=True)
                    totals[lang] = added(totals[lang], found) if lang in totals else found
        for lang, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])

    rows = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def added(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([left[1], right[1]])).astype(np.int64)


def learned_filter(docs: DataFrame) -> LanguageFilter:
    """Fit the filter on all rows of ``docs`` that have a ``lang`` and a ``text``.

    Only the frequent n-grams of each language reach the driver; as each must
    make up a given share of its language, their number is bounded.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = stored(gram_counts(known), "grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE)
    rows = frequent.select("lang", "gram").toArrow()
    langs, keys = np.array(rows.column("lang").to_pylist(), object), rows.column("gram").to_numpy().astype(np.uint32)
    languages = sorted(set(langs))
    return LanguageFilter.of(languages, [keys[langs == lang] for lang in languages])


def identified(docs: DataFrame, fitted: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone, to the columns of ``docs``.

    The language with the largest share of the text's n-grams wins, the first in
    the alphabet among equals; the share is the score. Null texts, texts without
    letters, and all texts if no language was learned get ``und`` and 0. Columns
    of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(fitted))
    at_text = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilter(*shared.value)
        for batch in batches:
            texts, names, scores = [text or "" for text in batch.column(at_text).to_pylist()], [], []
            for part in slices([len(text) for text in texts], SLICE_BYTES):
                own = texts[part]
                shares = model.shares(own) if model.languages else np.zeros((len(own), 1))
                for text, best, share in zip(own, shares.argmax(axis=1), shares.max(axis=1)):
                    known = bool(model.languages) and has_letter(text)
                    names.append(model.languages[best] if known else UNKNOWN)
                    scores.append(float(share) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def fold(parts: int) -> Column:
    """Remainder of the id's checksum, which splits documents into learned and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    fitted = learned_filter(docs.where(~held_out))
    found = identified(docs.select("doc_id", held_out.alias("held_out"), "text"), fitted)
    return found.select("doc_id", "held_out", "lang_pred", "score")
