"""Byte-level BPE as a finite-state transducer, built from a rank file while it runs.

The merges decide which token may follow which. That makes a non-deterministic
transducer: a thread holds the last complete token and the bytes begun after
it. A state of the deterministic one is the set of threads alive after some
bytes, each with the tokens it has found but not yet emitted. A token is emitted
as soon as all threads agree on it, which takes a few bytes of lookahead. States and
steps are worked out when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelpulse.llm.shared import table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: bounds of the tables kept by a worker; a full table is emptied and refilled
MOST_STEPS, MOST_PIECES = 400_000, 600_000
DECODE_IDS = 8192
#: above every rank
NEVER = PAIR_SPAN = 2**31


class ByteBpe:
    """Encoder and decoder for one rank file (base64 bytes and rank on each line)."""

    def __init__(self, content: bytes):
        import regex

        lines = (line.split() for line in content.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT)
        self._grow_tree()
        self.halves: dict[int, tuple[int, int]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self._forget()

    def _grow_tree(self) -> None:
        """Tree of all tokens' bytes: ``child[node * 256 + byte]`` and the token that ends at a node."""
        self.child: dict[int, int] = {}
        self.ends, self.inner = [-1], set()
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                edge = node * 256 + byte
                if edge not in self.child:
                    self.inner.add(node)
                    self.child[edge] = len(self.ends)
                    self.ends.append(-1)
                node = self.child[edge]
            self.ends[node] = rank

    def _forget(self) -> None:
        self.states: list[tuple] = [((-1, 0, ()),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.follows: dict[int, bool] = {}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens that merge into ``token``, or itself and -1 for a single byte."""
        found = self.halves.get(token)
        if found is None:
            data = self.tokens[token]
            parts = [data[at:at + 1] for at in range(len(data))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self._rank(parts[i] + parts[i + 1], token))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = tuple(self.ranks[part] for part in parts) if len(parts) == 2 else (token, -1)
            self.halves[token] = found
        return found

    def _rank(self, data: bytes, below: int) -> int:
        rank = self.ranks.get(data, below)
        return rank if rank < below else below

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether the merges leave ``last`` and ``token`` side by side.

        Goes back in time from the finished tokens: whichever of the two at the
        border was merged later is taken apart. If the two ever form a token of
        a lower rank than the merges that used them up, they had been joined.
        """
        if last < 0:
            return True
        left, right, left_until, right_until = last, token, NEVER, NEVER
        ranks, tokens = self.ranks, self.tokens
        while True:
            joint = ranks.get(tokens[left] + tokens[right])
            # of equal merges the one further left comes first
            if joint is not None and joint < left_until and joint <= right_until:
                return False
            left_parts, right_parts = self._halves(left), self._halves(right)
            if left_parts[1] < 0 and right_parts[1] < 0:
                return True
            if right_parts[1] < 0 or (left_parts[1] >= 0 and left > right):
                left, left_until = left_parts[1], left
            else:
                right, right_until = right_parts[0], right

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out where ``byte`` leads from ``state`` and which tokens are settled by it."""
        threads = []
        child, ends, inner, follows = self.child, self.ends, self.inner, self.follows
        for last, node, waiting in self.states[state]:
            node = child.get(node * 256 + byte)
            if node is None:
                continue
            token = ends[node]
            if token >= 0:
                pair = last * PAIR_SPAN + token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._may_follow(last, token)
                if fits:
                    threads.append((token, 0, (*waiting, token)))
            if node in inner:
                threads.append((last, node, waiting))
        settled = os.path.commonprefix([thread[2] for thread in threads])
        if settled:
            threads = [(last, node, waiting[len(settled):]) for last, node, waiting in threads]
        reached = tuple(threads)
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
        return number, settled

    def transduce(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one piece of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        if len(self.steps) > MOST_STEPS:
            self._forget()
        state, out, steps = 0, [], self.steps
        for byte in data:
            key = state * 256 + byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._step(state, byte)
            state, settled = step
            if settled:
                out.extend(settled)
        out.extend(next((waiting for _, node, waiting in self.states[state] if node == 0), ()))
        return tuple(out)

    def _pieces(self, text: str) -> tuple[int, ...]:
        known, out = self.pieces, []
        pieces = self.split.findall(text)
        if len(pieces) == 1:
            # a word by itself, which the caller keeps
            return self.transduce(text.encode())
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self.transduce(piece.encode())
            out.extend(ids)
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.

        The split pattern gives a single space to what follows it, so a text
        can be cut before each space and the parts be looked up. Only runs of
        spaces depend on what comes after them; such texts are split as a whole.
        """
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        if "  " in text:
            return list(self._pieces(text))
        first, *parts = text.split(" ")
        known = self.parts
        if len(known) > MOST_PIECES:
            known.clear()
        for part in set(parts).difference(known):
            known[part] = self._pieces(" " + part)
        return list(chain(self._pieces(first), chain.from_iterable(map(known.__getitem__, parts))))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        An incremental UTF-8 decoder keeps the bytes of a character cut by a
        piece's end until the rest arrives; bytes that are no UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for at in range(0, len(ids), DECODE_IDS):
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + DECODE_IDS])))
        yield machine.decode(b"", final=True)


_coders: dict[int, ByteBpe] = {}


def coder(content: bytes) -> ByteBpe:
    """The worker process's coder for a rank file, made once."""
    name = zlib.crc32(content)
    if name not in _coders:
        _coders[name] = ByteBpe(content)
    return _coders[name]


def round_trips(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Null texts count as empty, with no tokens. Every row gives a row, repeated
    ones too; an empty table gives an empty result.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(content.value)
        decimal = [str(rank) for rank in range(max(bpe.tokens) + 1)]
        for batch in batches:
            counts, coded, decoded = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                coded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                back = hashlib.sha256()
                for part in bpe.decode(ids):
                    back.update(part.encode())
                decoded.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents through the byte-level vocabulary of 50,256 tokens and back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trips(table(spark, root, "documents"), path)
