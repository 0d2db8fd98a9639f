"""Best-fit packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.shared import buckets_for, ranked, stored, table, unit_interval

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
CACHED_WORDS = 200_000
SLICE_ROWS = 1000
#: ranks stay below this, so a length and a rank make one sortable number
RANK_SPAN = 2**45


def _byte_alphabet() -> dict[str, int]:
    """The visible characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


BYTE_OF = _byte_alphabet()


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    The tokenizer splits at white space before it looks for tokens, so a text's
    ids are those of its space-separated parts in a row. Parts seen before are
    looked up, in a table of bounded size. New parts of plain Latin letters,
    digits and punctuation go together through the same merges in the quicker
    rank encoder; all others go through the tokenizer itself.
    """

    # lower-casing and composing leave no surprises in these characters
    PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^\na-zß-öø-ÿ0-9]+")
    WORD_END, BORDER = "\0", "\1\0"

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.known: dict[str, bytes] = {}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {self._bytes(token): rank for token, rank in self.tokenizer.get_vocab().items()
                 if token not in special}
        self.merges = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.border = self.merges.encode_ordinary(self.BORDER)[0]

    @staticmethod
    def _bytes(token: str) -> bytes:
        """A vocabulary entry's bytes; a zero byte stands for the end of a word."""
        word = token.removesuffix("</w>")
        return bytes(map(BYTE_OF.__getitem__, word)) + b"\0" * (word != token)

    def _learn(self, parts: list[str]) -> None:
        plain = []
        for part in parts:
            if self.PLAIN.fullmatch(part) and "<|" not in part:
                plain.append(part)
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
                self.known[part] = np.array(ids, "<u4").tobytes()
        if plain:
            # the border has its own word end, so it never joins a part
            marked = self.PIECES.sub("\\g<0>\0", "\n".join(plain).lower()).replace("\n\0", self.BORDER)
            ids = np.array(self.merges.encode_ordinary(marked), "<u4")
            ends = np.flatnonzero(ids == self.border)
            data, starts = ids.tobytes(), [0, *(4 * (ends + 1)).tolist()]
            stops = [*(4 * ends).tolist(), len(data)]
            self.known.update(zip(plain, (data[a:b] for a, b in zip(starts, stops)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        needed = set().union(*split)
        new = [part for part in needed if part not in self.known]
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(needed)
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end: int) -> DataFrame:
    """One row per piece: documents end with ``end`` and are cut only where they exceed ``max_tokens``.

    ``docs`` has an id and a text. The tokenizer file is broadcast, so the
    executors need not see the folder it is in.
    """
    tail = np.array([end], "<u4").tobytes()
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    columns = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
               "ids_crc32": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = zlib.crc32(content.value.encode())
        if name not in _tokenizers:
            _tokenizers[name] = WordTokenizer(content.value)
        for whole in batches:
            for at in range(0, max(whole.num_rows, 1), SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                texts = [text or "" for text in batch.column(1).to_pylist()]
                rows = []
                for key, ids in zip(batch.column(0).to_pylist(), _tokenizers[name].encode(texts)):
                    ids += tail
                    for piece, first in enumerate(range(0, len(ids), 4 * max_tokens)):
                        part = ids[first:first + 4 * max_tokens]
                        rows.append((key, piece, first // 4, len(part) // 4, zlib.crc32(part)))
                values = list(zip(*rows)) or [()] * len(columns)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())],
                                                 list(columns))

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(lengths: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Place ``lengths`` (length: number of pieces) into as few sequences of ``capacity`` as best fit can.

    Pieces of one length are alike, and so are sequences with equal gaps, so
    both are kept as runs in the order of their size; no more than ``capacity``
    lengths exist, whatever the number of documents. Each round takes the
    longest pieces left and sweeps the gaps from the smallest that fits
    upward. Ranks settle which piece gets which gap: the run's first pieces take
    the first sequences, as many in each as fit. The gaps are updated, and
    the next round begins. What finds no gap opens new sequences.

    Returns the placed runs (``length``, ``rank`` of the first piece,
    ``sequence`` of the first one, pieces ``each``, ``offset``) and the number of
    sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    runs, opened = [], 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(order, gap)
            gaps.setdefault(gap, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = min(gap // length, left)
            full = min(count, left // each)
            runs.append((length, rank, first, each, capacity - gap))
            add(gap - each * length, first, full)
            add(gap, first + full, count - full)
            rank, left = rank + full * each, left - full * each
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "each", "offset"]), opened


def packed(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``max_tokens`` tokens, gapless from 0.

    Pieces are sorted by length and ranked within it, all on the executors.
    Only the number of pieces of each length reaches the driver, and the runs
    placed there go back to the rows, which find their place by length and rank.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs, _ = best_fit_runs(counts, max_tokens)
    runs = pieces.sparkSession.sparkContext.broadcast(runs.sort_values(["length", "rank"]).to_numpy(np.int64))
    mixed = F.xxhash64("doc_id", "piece")
    rows = ranked(pieces, F.col("length"), unit_interval(mixed), [mixed, F.col("ids_crc32")],
                  buckets_for(sum(counts.values())), "_rank")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, rank, sequence, each, offset = runs.value.T
        keys = length * RANK_SPAN + rank
        for batch in batches:
            run = np.searchsorted(keys, batch["length"] * RANK_SPAN + batch["_rank"], "right") - 1
            inside = batch["_rank"].to_numpy() - rank[run]
            batch["sequence_id"] = sequence[run] + inside // each[run]
            batch["offset"] = offset[run] + inside % each[run] * length[run]
            yield batch.drop(columns="_rank")

    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return rows.select(*pieces.columns, "_rank").mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS,
                   end: int = END_TOKEN) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``max_tokens`` tokens.

    A null or empty text is its end token alone. Documents longer than a
    sequence are cut into full pieces and a rest. Repeated rows are packed once
    each; an empty table gives an empty result; other columns are ignored.
    """
    pieces = stored(token_pieces(docs.select("doc_id", "text"), tokenizer_path, max_tokens, end), "pieces")
    return packed(pieces, max_tokens)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, root, "documents"), path)
