"""Hashes of words and of runs of words, for many texts at once.

Words are runs of bytes other than the six ASCII white-space characters.
Hashes are polynomials in 64-bit arithmetic: those of words come from running
sums over the bytes, those of runs from running sums over the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
BLOCK = 1 << 18
_powers: dict[tuple[int, bool], np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray


def powers(size: int, base: int = 0, inverse: bool = False) -> np.ndarray:
    """The first ``size`` powers of a base, or of its inverse modulo 2**64."""
    known = _powers.get((base, inverse))
    if known is None or len(known) < size:
        factor = pow(_BASES[base], -1, 2**64) if inverse else _BASES[base]
        steps = np.full(max(size, BLOCK), factor, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if len(known) <= 16 * BLOCK:
            _powers[base, inverse] = known
    return known[:size]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hashed_words(texts: list[bytes]) -> Words:
    """Words and their hashes of all texts."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    begins = 1 + np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        part = data[low:ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * powers(len(part)), out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * powers(len(part), inverse=True)[begin]
        at = to
    return Words(np.searchsorted(starts, begins), mixed(out))


def runs_of(hashes: np.ndarray, size: int, base: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` words, by the place of its first word."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes), base), out=sums[1:])
    count = len(hashes) - size + 1
    return mixed((sums[size:] - sums[:-size]) * powers(count, base, inverse=True))


def inside(words: Words, size: int) -> np.ndarray:
    """Which runs of ``size`` words, by first word, lie within one text."""
    count = max(0, len(words.hashes) - size + 1)
    ends = words.first[1:]
    change = np.zeros(len(words.hashes) + 2, np.int64)
    np.add.at(change, np.maximum(words.first[:-1], ends - size + 1), 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:count] == 0


def sliding(values: np.ndarray, size: int, least: bool = True) -> np.ndarray:
    """Minimum (or maximum) of every ``size`` neighbouring values, by doubling the reach."""
    pick, reach = (np.minimum if least else np.maximum), 1
    while reach * 2 <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Cut a list into runs whose sizes sum up to ``most`` at most; a larger item stands alone."""
    start, total = 0, 0
    for at, size in enumerate(sizes):
        if at > start and total + size > most:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
