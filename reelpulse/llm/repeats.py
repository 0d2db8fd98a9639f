"""Removal of passages that also stand elsewhere in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import in_groups, table
from reelpulse.llm.words import Words, hashed_words, inside, runs_of, slices, sliding

WINDOW_WORDS = 35
FIRST_WORDS = 18
SLICE_BYTES = 2_000_000


def level_sizes(window: int, first: int) -> list[int]:
    """Lengths from ``first`` on, each twice the one before, up to ``window``."""
    sizes = [min(first, window)]
    while sizes[-1] < window:
        sizes.append(min(2 * sizes[-1], window))
    return sizes


def both_hashes(words: Words, size: int) -> np.ndarray:
    """Two independent 64-bit hashes of every run of ``size`` words, as two rows."""
    return np.stack([runs_of(words.hashes, size), runs_of(words.hashes, size, 1)])


def counted(hashes: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hash pairs in order, and which of them came more than once or were marked already."""
    hashes_order = np.lexsort(hashes[::-1])
    hashes, several = hashes[:, hashes_order], several[hashes_order]
    new = np.ones(hashes.shape[1], bool)
    new[1:] = (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(new)))
    return hashes[:, starts], (sizes > 1) | (np.maximum.reduceat(several, starts) if len(starts) else several)


def found_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hash pairs are among the ``known`` ones, sorted by their first hash."""
    if not known.shape[1]:
        return np.zeros(hashes.shape[1], bool)
    at = np.minimum(np.searchsorted(known[0], hashes[0]), known.shape[1] - 1)
    return (known[:, at] == hashes).all(axis=0)


def picked(words: Words, size: int, window: int, ok: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``size`` words that some window marked in ``ok`` picks.

    A window picks the run with the smallest hash within it, so equal windows
    pick equal runs wherever they stand. A window whose pick is unique in the
    corpus is unique itself, and only a tenth of all runs has to be counted.
    """
    hashes = both_hashes(words, size)
    reach = window - size + 1
    least = sliding(hashes[0], reach)
    edge = np.zeros(reach - 1, np.uint64)
    highest = sliding(np.concatenate([edge, np.where(ok, least, np.uint64(0)), edge]), reach, least=False)
    return hashes[:, highest == hashes[0]]


def repeating(words: Words, size: int, window: int, known: np.ndarray | None) -> np.ndarray:
    """Windows within one text; with ``known``, only those whose picked run of ``size`` words repeats."""
    ok = inside(words, window)
    if known is None or not ok.any():
        return ok
    if not known.shape[1]:
        return ok & False
    least = sliding(runs_of(words.hashes, size), window - size + 1)
    at = np.minimum(np.searchsorted(known[0], least), known.shape[1] - 1)
    return ok & (known[0][at] == least)


def replied(replies: pa.Table) -> np.ndarray:
    """The repeated hash pairs sent to a group, sorted."""
    pairs = [np.frombuffer(b"".join(replies.column(name).to_pylist()), np.uint64) for name in ("first", "second")]
    return np.stack(pairs)[:, np.argsort(pairs[0])]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts elsewhere in the corpus.

    Returns the rows and columns of ``docs`` with what is left of ``text``, and adds
    ``n_words`` and ``n_removed``. Texts that lose words have the others joined by
    single spaces; the rest stays as it is. All occurrences go, the first one too, in whichever document they are; runs are
    judged on the texts as given.

    Works up by levels. Runs of ``first`` words that stand at one place only
    cannot be part of a repeated longer run; those that repeat are extended to
    twice the length, until the window is reached or no candidates survive. At
    each level the groups of documents send the hashes of their candidates, cut by
    value into buckets; a bucket tells each group which of its own repeat.
    No bucket gets a hash more than once from a group, however common it is.

    A null text has no words and stays null; texts shorter than a window stay
    whole. An empty table gives an empty result.
    Columns of ``docs`` named like the added ones are replaced.
    """
    docs = docs.drop("_group", "n_words", "n_removed")
    grouped, buckets = in_groups(docs)
    sizes = level_sizes(window, first)
    replies: DataFrame | None = None
    for level, size in enumerate(sizes):
        before = sizes[level - 1] if level else 0
        sent = _asked(grouped, replies, size, before, window, buckets)
        replies = sent.groupBy("bucket").applyInArrow(_answer, "_group int, first binary, second binary")
    return _kept(grouped, replies, window, docs)


def _texts(rows: pa.Table) -> list[bytes]:
    return [(text or "").encode() for text in rows.column("text").to_pylist()]


def _asked(grouped: DataFrame, replies: DataFrame | None, size: int, before: int, window: int,
           buckets: int) -> DataFrame:
    """Hashes of each group's candidate runs of ``size`` words, by bucket."""

    def ask(rows: pa.Table, known: np.ndarray | None) -> pa.Table:
        texts, found = _texts(rows), [np.empty((2, 0), np.uint64)]
        for part in slices([len(text) for text in texts], SLICE_BYTES):
            words = hashed_words(texts[part])
            ok = repeating(words, before, window, known)
            if ok.any():
                found.append(both_hashes(words, size)[:, ok] if size == window else picked(words, size, window, ok))
        hashes = np.concatenate(found, axis=1)
        hashes, several = counted(hashes, np.zeros(hashes.shape[1], bool))
        # the upper half of a hash, spread evenly over the buckets
        place = ((hashes[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        used, cuts = np.unique(place, return_index=True)
        ends = [*cuts[1:], len(place)]
        cut = lambda values: [values[a:b].tobytes() for a, b in zip(cuts, ends)]
        group = rows.column("_group")[0].as_py() if rows.num_rows else 0
        return pa.table({"_group": pa.array([group] * len(used), pa.int32()), "bucket": pa.array(used, pa.int32()),
                         "first": pa.array(cut(hashes[0]), pa.binary()),
                         "second": pa.array(cut(hashes[1]), pa.binary()),
                         "several": pa.array(cut(several), pa.binary())})

    columns = "_group int, bucket int, first binary, second binary, several binary"
    if replies is None:
        return grouped.groupBy("_group").applyInArrow(lambda rows: ask(rows, None), columns)
    return grouped.groupBy("_group").cogroup(replies.groupBy("_group")).applyInArrow(
        lambda rows, answers: ask(rows, replied(answers)), columns)


def _answer(sent: pa.Table) -> pa.Table:
    """Tell each group which of the hashes it sent came from elsewhere too, or twice from itself."""
    pairs = [[np.frombuffer(part, np.uint64) for part in sent.column(name).to_pylist()] for name in ("first", "second")]
    several = np.frombuffer(b"".join(sent.column("several").to_pylist()), bool)
    hashes = np.stack([np.concatenate(one) for one in pairs])
    distinct, repeats = counted(hashes, several)
    own = found_in(distinct[:, repeats], hashes)
    ends = np.cumsum([len(part) for part in pairs[0]])
    first, second = [], []
    for start, end in zip([0, *ends[:-1]], ends):
        mine = hashes[:, start:end][:, own[start:end]]
        first.append(mine[0].tobytes())
        second.append(mine[1].tobytes())
    return pa.table({"_group": sent.column("_group"), "first": pa.array(first, pa.binary()),
                     "second": pa.array(second, pa.binary())})


def _kept(grouped: DataFrame, replies: DataFrame, window: int, docs: DataFrame) -> DataFrame:
    """Rebuild the texts without the words covered by repeated windows."""

    def rebuild(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, texts = replied(answers), _texts(rows)
        kept, counts, removed = [], [], []
        for part in slices([len(text) for text in texts], SLICE_BYTES):
            words = hashed_words(texts[part])
            starts = inside(words, window)
            if starts.any():
                starts &= found_in(known, both_hashes(words, window))
            change = np.zeros(len(words.hashes) + 1, np.int64)
            places = np.flatnonzero(starts)
            np.add.at(change, places, 1)
            np.add.at(change, places + window, -1)
            stays = np.cumsum(change)[:-1] == 0
            for text, a, b in zip(texts[part], words.first, words.first[1:]):
                own, mask = text.split(), stays[a:b]
                counts.append(len(own))
                removed.append(len(own) - int(mask.sum()))
                kept.append((text if mask.all() else b" ".join(own[at] for at in np.flatnonzero(mask))).decode())
        nulls = rows.column("text").is_null().to_pylist()
        text = pa.array([None if null else text for null, text in zip(nulls, kept)], pa.string())
        out = rows.drop_columns(["_group"])
        out = out.set_column(out.column_names.index("text"), "text", text)
        return out.append_column("n_words", pa.array(counts, pa.int64())) \
            .append_column("n_removed", pa.array(removed, pa.int64()))

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return grouped.groupBy("_group").cogroup(replies.groupBy("_group")).applyInArrow(
        rebuild, f"{fields}, n_words long, n_removed long")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    docs = remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    spaced = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", " " * 5)
    single = F.trim(F.regexp_replace(spaced, " {2,}", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(single.cast("binary"), 256).alias("kept_sha256"))
