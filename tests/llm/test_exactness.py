"""Search, fingerprints and language identification against plain versions, on rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelpulse.llm import fingerprints, language, neighbours


def test_ties_go_to_the_smaller_id_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    dice = np.random.default_rng(3)
    # few different values, so that many different vectors have equal products
    values = dice.integers(-1, 2, (400, 6)).astype(float) * 0.1
    rows = [(int(at), row.tolist()) for at, row in zip(dice.permutation(400), values)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 15, relaxed=1.0).collect()
    known = {at: np.array(row) for at, row in rows if any(row)}
    expected = {}
    for query in (at for at in known if at % 20 == 0):
        scores = {at: np.einsum("i,i->", known[query], row) for at, row in known.items() if at != query}
        expected[query] = sorted(scores, key=lambda at: (-round(scores[at], 12), at))[:15]
    own = {}
    for row in sorted(found, key=lambda r: (r["query_id"], -round(r["score"], 12), r["vec_id"])):
        own.setdefault(row["query_id"], []).append(row["vec_id"])
    assert own == expected
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_resemblance_of_whole_sketches_is_the_jaccard_similarity(spark):
    dice = random.Random(2)
    texts = [" ".join(dice.choice("abcd") for _ in range(dice.randint(0, 60))) for _ in range(40)]
    rows = spark.createDataFrame([(a, b) for a, b in zip(texts, texts[1:])], "a string, b string")
    rows = fingerprints.with_sketch(fingerprints.with_sketch(rows, "a", "sa", 1000), "b", "sb", 1000)

    def shingles(text):
        words = text.split()
        return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()

    for row in rows.withColumn("near", fingerprints.resemblance(F.col("sa"), F.col("sb"), 1000)).collect():
        a, b = shingles(row["a"]), shingles(row["b"])
        assert len(row["sa"]) == len(a)
        assert abs(row["near"] - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12


def test_texts_without_letters_have_no_language(spark):
    texts = {"½ ² ①": "und", "12 _": "und", "": "und", "é": None, "word ½": None, "日本": None}
    known = spark.createDataFrame([(0, "some words of é", "xx")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language.identified(docs, language.learned_filter(known)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [want == "und" for want in texts.values()]


def test_held_out_texts_get_their_language(spark):
    dice = random.Random(4)
    # made-up languages: two alphabets that share half of their letters
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(at, " ".join("".join(dice.choice(letters[lang]) for _ in range(4)) for _ in range(30)), lang)
            for at in range(400) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = language.learned_filter(docs.where("doc_id < 300"))
    found = language.identified(docs.where("doc_id >= 300"), fitted).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.98
