"""Each corpus operator on small texts made up for the tests, against a plain version of it."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelpulse.llm import (byte_bpe, fingerprints, language, near_duplicates, neighbours, packing, quality, repeats,
                           scoring, sharding)

COLUMNS = "doc_id long, text string, lang string, source string, n_words string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(7)
    words = ["the", "idiot", "Über", "don't", "naïve", "42", "…", "thing", "a", "b c", "end."]
    made = [" ".join(dice.choice(words) for _ in range(dice.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n\t", "one", made[0], made[0], made[1] + " tail", "x" * 20_000, "a  b   c\n\n d ", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(at, text, "en" if at % 3 else None, "hot" if at % 2 else None, "clash") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_packing_is_gapless_and_tight(docs, nothing, texts):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, max_tokens=64).toPandas()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    for at, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == at].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 64].tobytes()) for a in range(0, len(ids), 64)]
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() <= 1.1 * math.ceil(rows.length.sum() / 64) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_bpe_equals_the_library_and_decodes_back(docs, nothing, texts):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(Path(path).read_bytes())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in [*filter(None, texts), "🙂 你好 ́x", "aaaa" * 50]:
        ids = bpe.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert "".join(bpe.decode(ids)) == text
    assert list(bpe.decode(plain.encode_ordinary("🙂")[:1]))[-1] == "�"
    assert byte_bpe.round_trips(docs, path).count() == len(texts)
    assert byte_bpe.round_trips(nothing, path).count() == 0


def test_repeated_windows_go(docs, nothing, texts):
    size, counts = 6, Counter()
    words = [(text or "").encode().split() for text in texts]
    for own in words:
        counts.update(tuple(own[at:at + size]) for at in range(len(own) - size + 1))
    rows = {row["doc_id"]: row for row in repeats.remove_repeats(docs, size, 2).collect()}
    for at, own in enumerate(words):
        gone = {at + step for at in range(len(own) - size + 1) if counts[tuple(own[at:at + size])] > 1 for step in range(size)}
        assert (rows[at]["n_words"], rows[at]["n_removed"]) == (len(own), len(gone))
        assert (rows[at]["text"] or "").encode().split() == [word for place, word in enumerate(own) if place not in gone]
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_share_a_class(spark, nothing):
    base = " ".join(f"w{at}" for at in range(100))
    rows = [(1, base), (2, base), (3, base + " more"), (4, "quite another text of some words"), (5, None), (6, "")]
    found = {row["doc_id"]: row for row in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[at]["class_id"] for at in range(1, 7)] == [1, 1, 1, 4, 5, 5]
    assert [found[at]["n_links"] for at in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_candidates_of_different_classes_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED_MEMBERS", 3)
    bands = [[10, 20 + at // 6] for at in range(12)]
    members = spark.createDataFrame(list(enumerate(bands)), "doc_id long, bands array<long>").selectExpr(
        "doc_id", "posexplode(bands) as (band, value)").select(
        "doc_id", near_duplicates.bucket_key(F.col("band"), F.col("value")).alias("key"))
    classes = {at: 0 if at < 5 else at for at in range(12)}
    mixed = near_duplicates.mixed_buckets(
        members, spark.createDataFrame([(at, 0) for at in range(5)], "doc_id long, class_id long"))
    met = near_duplicates.pairs_with_largest(mixed).collect()
    assert {row["b"] for row in met if row["a"] < 5} == set(range(5, 12))
    grams = {at: [1, 3] if at == 7 else [1, 2] if at < 9 else [4, 5] for at in range(12)}
    sets = spark.createDataFrame([(at, 2, own) for at, own in grams.items()], "doc_id long, n_grams int, grams array<int>")
    found = near_duplicates.links_apart(mixed, sets, 0.8)
    assert sorted(map(tuple, found.collect())) == [
        (a, b) for a in range(12) for b in range(a + 1, 12)
        if classes[a] != classes[b] and grams[a] == grams[b]]


def test_classes_equal_those_of_all_pairs(spark):
    dice = random.Random(5)
    passage = [f"p{at}" for at in range(80)]
    texts = []
    for family in range(40):
        own = passage + [f"f{family}x{at}" for at in range(dice.randint(5, 40))]
        for _ in range(dice.randint(1, 4)):
            changed = list(own)
            changed[dice.randrange(len(own))] = f"c{len(texts)}"
            texts.append(" ".join(changed))
    grams = [{tuple(words[at:at + 5]) for at in range(len(words) - 4)} for words in (text.split() for text in texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if one == high else one for one in expected]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [row["class_id"] for row in rows.orderBy("doc_id").collect()] == expected


def test_links_within_a_class_all_count(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED_MEMBERS", 7)
    monkeypatch.setattr(near_duplicates, "COUNTED_GRAMS", 50)
    base = [f"w{at}" for at in range(200)]
    texts = [" ".join(base[:at * 4] + [f"new{at}"] + base[at * 4:]) for at in range(40)]
    rows = near_duplicates.near_duplicate_classes(
        spark.createDataFrame([*enumerate(texts), (40, texts[0]), (41, "another text")], "doc_id long, text string"))
    found = {row["doc_id"]: (row["class_id"], row["n_links"]) for row in rows.collect()}
    assert found == {at: (0, 39) for at in range(41)} | {41: (41, 0)}


def test_context_tree_gives_chances(docs, nothing):
    keys = np.array([scoring.contexts_of([b"ab" * 5 + bytes([last])], 3)[0][-2] for last in range(256)])
    known, _ = scoring.contexts_of([b"abababa", b"abc"], 3)
    every = np.unique(np.concatenate([keys, known]))
    counts = np.bincount(np.searchsorted(every, known), minlength=len(every))
    tree = scoring.Subtrees(every, counts, 3, 2)
    chances = 10 ** tree.log10(*scoring.crown(tree.crowns()))[np.searchsorted(every, keys)]
    assert chances.sum() == pytest.approx(1)
    rows = scoring.scored(docs.selectExpr("doc_id", "text", "doc_id % 2 = 0 as learned"), "learned").toPandas()
    assert len(rows) == docs.count() and (rows.score < 0).all() and (rows.n_known <= rows.n_tokens).all()
    assert scoring.scored(nothing.selectExpr("doc_id", "text", "true as learned"), "learned").count() == 0


def test_shards_carry_the_mixture(docs, nothing):
    rows = sharding.interleaved_shards(docs, "source", 4).toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    hot = rows[rows.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert sharding.interleaved_shards(nothing, "source", 4).count() == 0


def test_fingerprints_of_texts_and_edits(docs, nothing, texts):
    rows = fingerprints.edited_fingerprints(docs).toPandas().set_index("doc_id")
    assert len(rows) == len(texts)
    assert rows.fingerprint[4] == rows.fingerprint[5] and rows.near_next[4] == 1
    assert rows.near_edited.between(0, 1).all() and rows.near_next.between(0, 1).all()
    assert fingerprints.edited_fingerprints(nothing).count() == 0


def test_tree_search_is_exact_at_factor_one():
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(3000, 8)) * dice.uniform(0.5, 2, (3000, 1))
    found, _ = neighbours.VantageTree(vectors, 50).search(vectors[:40], 5, 1.0)
    expected = np.argsort(-(vectors[:40] @ vectors.T), axis=1)[:, :5]
    assert (np.sort(found, axis=1) == np.sort(expected, axis=1)).all()


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors["vec_id"] == 0, 2).collect()
    assert [(row["rank"], row["vec_id"], row["score"]) for row in found] == [(1, 1, 1.0), (2, 2, 1.0)]


def test_language_of_held_out_texts(spark):
    english, german = "the thing and that with this", "der und das nicht eine schön"
    rows = [(at, " ".join(random.Random(at).choices((english if at % 2 else german).split(), k=30)),
             "en" if at % 2 else "de") for at in range(60)]
    fitted = language.learned_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, "the thing with that"), (2, "DAS NICHT"), (3, None), (4, "123 …"), (5, "")]
    found = language.identified(spark.createDataFrame(odd, "doc_id long, text string"), fitted).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found] == ["en", "de", "und", "und", "und"]
    empty = language.learned_filter(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.identified(spark.createDataFrame(odd[:1], "doc_id long, text string"), empty).first()["lang_pred"] == "und"


def test_corpus_without_languages_is_kept(spark):
    docs = spark.createDataFrame([(1, "some words of a text", None), (2, None, None), (3, "more words", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_all_telling_words_count():
    # 400 made-up words, each in 45 of the 2,000 texts that are to be found and in no other
    own = [np.unique((at * 9 + np.arange(9)) % 400) for at in range(2000)] + [np.array([1000 + at % 50]) for at in range(2000)]
    fitted = quality.TextClassifier.fitted(np.zeros((4000, 15)), own, np.arange(4000) < 2000)
    odds = fitted.evidence(np.zeros((401, 15)), [np.array([at]) for at in range(400)] + [np.empty(0, np.int64)])
    assert (odds[:400] > odds[400] + 0.1).all()


def test_quality_without_labels_keeps_all(docs, spark):
    rows = quality.judged(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert all(row["keep"] for row in rows) and len(rows) == docs.count()


def test_quality_of_held_out_texts(spark):
    def text(at):
        words = random.Random(at).choices([f"word{n}" for n in range(200)], k=40)
        return " ".join(word + "$$$" if at % 4 == 0 else word for word in words) + (" idiot" if at % 4 == 1 else "")

    docs = spark.createDataFrame([(at, text(at), "en", f"s{at % 5}") for at in range(400)],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(at, int(at % 4 != 0), int(at % 4 == 1)) for at in range(200)],
                                   "doc_id long, quality int, toxic int")
    kept = {row["doc_id"] for row in quality.judged(docs, labels).where("keep").collect()}
    right = sum((at in kept) == (at % 4 > 1) for at in range(200, 400))
    assert right >= 190
