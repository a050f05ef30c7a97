"""Token ids of texts that are cut into pieces, of which each distinct one is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

AT_ONCE = 256


def encoded(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text."""
    return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoded_together(tokenizer: Tokenizer, texts: list[str], lead: str = "") -> np.ndarray:
    """The ids of all texts in one row, each after a space but for the first, which follows ``lead``.

    Many short texts take the tokenizer much longer one by one.
    """
    joined = [lead + " ".join(texts[at : at + AT_ONCE]) for at in range(0, len(texts), AT_ONCE)]
    return np.concatenate([np.zeros(0, np.uint32), *encoded(tokenizer, joined)])


class PieceIds:
    """Keeps the ids of up to ``most`` pieces, and of more only where a single call has more.

    ``encode`` returns the ids of a list of pieces in a row, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def of(self, pieces: pa.Array, ends: np.ndarray) -> list[np.ndarray]:
        """The ids of each run of pieces; ``ends`` tells how many pieces there are up to the end of each."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)  # several times faster than to_pylist
        if len(self.number) > self.most:
            self._clear()
        number = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        is_new = number < 0
        if is_new.any():
            new = distinct[is_new].tolist()
            number[is_new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
            ids, sizes = self.encode(new)
            self.number.update(zip(new, number[is_new].tolist(), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        at = number[coded.indices.to_numpy()]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], sizes) + np.arange(before[-1])]
        stops = before[ends].tolist()
        return [ids[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]
