"""Hashes of words and word shingles for whole batches of texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
SPACES = [0x20, *range(0x09, 0x0E)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of texts, with A-Z in lower case.

    A word is a longest run without space, tab, line feed, vertical tab, form feed or carriage
    return, or without any of the byte values ``spaces``. Running sums over the bytes of a batch give
    all its words' hashes together.
    """

    def __init__(self, spaces: Sequence[int] = SPACES):
        self.value = mixed(np.arange(1, 257, dtype=np.uint64))
        self.value[65:91] = self.value[97:123]
        self.space = np.isin(np.arange(256), spaces)
        self.power = self.inverse = np.ones(1, np.uint64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes; first word of each text and the end; first and last+1 byte of each word; the bytes."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        if len(data) > len(self.power):
            self.power = np.cumprod(np.full(len(data), BASE, np.uint64))
            self.inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
        edges = np.flatnonzero(np.diff(self.space[data].astype(np.int8), prepend=1))
        start, end = edges[::2], edges[1::2]
        terms = self.value[data] * self.power[: len(data)]
        sums = np.cumsum(terms)
        hashes = mixed((sums[end - 1] - sums[start] + terms[start]) * self.inverse[start])
        text_start = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
        return hashes, np.searchsorted(start, text_start), start, end, data


def windowed(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i : i + n]
    return mixed(out)


def shingle_sets(hasher: WordHasher, texts: list[str], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted; of fewer words, all as one."""
    words, first, *_ = hasher(texts)
    shingles = windowed(words, size)
    for a, b in zip(first.tolist(), first[1:].tolist(), strict=False):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        elif b > a:
            yield windowed(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
