"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read again:
low-quality and toxic documents go, then those in no known language, then all
but one of each group of near duplicates, then passages that stand in several
places. What is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import language, near_duplicates, packing, quality, repeats, shared

#: share of a text's n-grams that its language must know
LEAST_KNOWN = 0.3


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not among the rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likely of good quality and not toxic."""
    judged = quality.judged(docs, shared.table(spark, root, "labels"))
    return without(docs, judged.where(~F.col("keep")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the corpus names; missing names are filled in.

    If no language can be learned, as when no document names one, all are kept as they are.
    """
    fitted = language.learned_filter(docs)
    if not fitted.languages:
        return docs
    found = language.identified(docs, fitted)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_KNOWN))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id; rows without an id stay."""
    classes = near_duplicates.near_duplicate_classes(docs)
    first = classes.where("doc_id = class_id").select("doc_id").distinct()
    one = docs.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(*docs.columns)
    return one.unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that stand elsewhere too."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = shared.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = shared.stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
