"""Spelling variants: words one edit apart, the rarer pointing to the commoner.

Words that differ by one code point have letter counts at a squared distance of
two at most. So words are blocked by length and by the number of letters they
have of a few classes; a block is compared with itself and the blocks next to
it, whose words are as long or shorter by one. A NumPy product of two blocks'
letter counts gives all squared distances at once, and the few pairs within two
are compared letter by letter. Spark spreads the words by length and two of the
classes, and each task cuts its words into blocks by all classes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.shared import stored

WORD = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
COMMONER = 10
# Letters by class, so that common ones are spread; all others form a further class.
CLASSES = ("eu", "nd", "ic", "stm", "rlg", "ahop")
SPREAD_BY = 2
ROWS = 2048
# One odd number per class: a block's number is the sum over its words' letters,
# so an edit moves a word to a block whose number differs by a known step.
_WEIGHTS = np.random.default_rng(11).integers(1, 2**63, len(CLASSES) + 1, np.uint64)
_CLASS_OF = np.full(256, len(CLASSES))
for _at, _letters in enumerate(CLASSES):
    _CLASS_OF[np.frombuffer(_letters.encode(), np.uint8)] = _at
_REPLACED = np.unique((_WEIGHTS[:, None] - _WEIGHTS[None, :]).ravel())


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``least_length`` letters with their occurrences ``n`` in all texts.

    A word is a run of ASCII or Latin-1 letters, in which A to Z count as a to z.
    """
    runs = F.regexp_extract_all(F.translate(F.col(f"`{text}`"), UPPER, LOWER),
                                F.lit(f"{WORD}{{{least_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def meeting_groups(word: Column) -> Column:
    """The groups of words in which a word is compared, its own one first.

    A group is told by the letters a word has in the first classes and in all
    others. The further groups are those with one letter more, and those that a
    replaced letter leads to, in one direction only; so two near words meet once.
    """
    length = F.char_length(word)
    own = [(length - F.char_length(F.translate(word, letters, ""))).cast("int") for letters in CLASSES[:SPREAD_BY]]
    counts = [*own, (length - sum(own[1:], own[0])).cast("int")]
    steps = [{}, *[{to: 1} for to in range(len(counts))],
             *[{more: 1, less: -1} for more, less in itertools.combinations(range(len(counts)), 2)]]
    return F.array(*[F.array(*[count + step.get(at, 0) for at, count in enumerate(counts)]) for step in steps])


class Spelled(NamedTuple):
    """Words of one length by block: letters, counts of each letter, and the block's number."""

    at: np.ndarray
    letters: np.ndarray
    counts: np.ndarray
    block: np.ndarray


def spelled(words: np.ndarray, at: np.ndarray, place: np.ndarray) -> Spelled:
    """The words ``at`` these places, sorted by block; ``place`` gives each letter its column."""
    length = len(words[at[0]]) if len(at) else 0
    letters = np.frombuffer("".join(words[at]).encode("latin-1"), np.uint8).reshape(len(at), length)
    block = _WEIGHTS[_CLASS_OF[letters]].sum(axis=1, dtype=np.uint64)
    order = np.argsort(block, kind="stable")
    letters, width = letters[order], int(place.max()) + 1
    counts = np.empty((len(at), width), np.float32)
    for i in range(0, len(at), ROWS):
        some = place[letters[i:i + ROWS]]
        some += np.arange(len(some))[:, None] * width
        counts[i:i + ROWS] = np.bincount(some.ravel(), minlength=width * len(some)).reshape(-1, width)
    return Spelled(at[order], letters, counts, block[order])


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of ``left`` become those of ``right``, as long or one longer, by exactly one edit."""
    length = left.shape[1]
    if right.shape[1] == length:
        return (left != right).sum(axis=1) == 1
    head = np.cumprod(left == right[:, :-1], axis=1).sum(axis=1)
    tail = np.cumprod((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def near_pairs(own: Spelled, others: Spelled, steps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``own`` and ``others`` of words one edit apart, block by block.

    ``steps`` lead from a block's number to those of the blocks to compare it with.
    """
    blocks, starts = np.unique(own.block, return_index=True)
    ends = np.append(starts[1:], len(own.block))
    low = np.searchsorted(others.block, blocks[:, None] + steps, "left")
    high = np.searchsorted(others.block, blocks[:, None] + steps, "right")
    squares = [(side.counts**2).sum(axis=1) for side in (own, others)]
    for start, end, lows, highs in zip(starts, ends, low, high):
        used = np.flatnonzero(highs > lows)
        if not len(used):
            continue
        near = np.concatenate([np.arange(lows[k], highs[k]) for k in used])
        for i in range(start, end, ROWS):
            mine = slice(i, min(i + ROWS, end))
            for j in range(0, len(near), ROWS):
                some = near[j:j + ROWS]
                gram = own.counts[mine] @ others.counts[some].T
                x, y = np.nonzero(squares[0][mine, None] + squares[1][some] - 2 * gram < 2.5)
                x, y = x + i, some[y]
                good = one_edit_apart(others.letters[y], own.letters[x])
                yield x[good], y[good]


def _best(words: pd.DataFrame, at: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """For each word with near ones in this block: how many, and the commonest of them."""
    found = pd.DataFrame({"word": words["word"].to_numpy()[at], "form": words["word"].to_numpy()[near],
                          "form_n": words["n"].to_numpy()[near]})
    found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    best = found.groupby("word", sort=False).agg(form=("form", "first"), form_n=("form_n", "first"),
                                                 n_near=("form", "size"))
    return best.reset_index()


def _compare(words: pd.DataFrame) -> pd.DataFrame:
    """Compare a group's own words with each other and with those sent from groups before it."""
    texts, own = words["word"].to_numpy(), words["own"].to_numpy()
    if not own.any():
        return _best(words, np.empty(0, np.int64), np.empty(0, np.int64))
    lengths = words["word"].str.len().to_numpy()
    length = lengths[own][0]
    place, seen = np.zeros(256, np.int64), np.unique(np.frombuffer("".join(texts).encode("latin-1"), np.uint8))
    place[seen] = np.arange(len(seen))
    mine = spelled(texts, np.flatnonzero(own), place)
    at, near = [], []
    for chosen, steps in ((own, _REPLACED), (~own & (lengths == length), _REPLACED), (lengths < length, -_WEIGHTS)):
        others = spelled(texts, np.flatnonzero(chosen), place)
        for x, y in near_pairs(mine, others, steps):
            x, y = mine.at[x], others.at[y]
            at.append(x)
            near.append(y)
            if chosen is not own:
                at.append(y)
                near.append(x)
    return _best(words, np.concatenate([np.empty(0, np.int64), *at]), np.concatenate([np.empty(0, np.int64), *near]))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any: ``n_near`` words one edit apart, and the commonest as ``near`` with its ``near_n``."""
    sent = words.select("word", "n", F.posexplode(meeting_groups(F.col("word"))).alias("_at", "_group"))
    sent = sent.where(F.array_min("_group") >= 0).select("word", "n", "_group", (F.col("_at") == 0).alias("own"))
    found = sent.groupBy("_group").applyInPandas(_compare, "word string, form string, form_n long, n_near long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(best.alias("_best"), F.sum("n_near").alias("n_near")).select(
        "word", F.col("_best.form").alias("near"), F.col("_best.form_n").alias("near_n"), "n_near")


def with_roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``form`` from word to word, ``longest`` steps at most, and add the last one as ``root``."""
    known = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        onward = known.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        known = stored(known.join(onward, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root")), "spelling-forms")
    return known


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, commoner: int = COMMONER) -> DataFrame:
    """Group the words of all texts by spelling.

    Returns each word with its occurrences ``n``, the number ``n_near`` of words
    one inserted, deleted or replaced letter away, and as ``form`` the commonest
    of them (``form_n``; of equal ones the first in code-point order) if it is
    ``commoner`` times as common at least. ``root`` is where the forms lead to,
    the word itself if it has none. Null and empty texts have no words; other
    columns are left out. An empty table gives an empty result.
    """
    words = stored(word_counts(docs, text, least_length, least_count), "spelling-words")
    most = words.agg(F.max("n")).first()[0] or 0
    near = stored(near_words(words), "spelling-near")
    known = words.join(near, "word", "left")
    good = F.col("near_n") >= commoner * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(good, F.col("near")).alias("form"), F.when(good, F.col("near_n")).alias("form_n"))
    # each step leads to a word that is `commoner` times as common
    longest = 1 + int(math.log(max(most / least_count, 1), commoner))
    roots = with_roots(known.where(F.col("form").isNotNull()), longest)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
