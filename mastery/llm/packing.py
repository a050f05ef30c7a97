"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Documents longer than a sequence fill whole ones first. Each remainder then goes, as it comes, to
the fill level that minimises the sum of squared counts of partly filled windows. That keeps the
counts of all levels low, so that a fitting window exists for almost any remainder. An array of
counts per level is all the rule looks at.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mastery.llm.language import slices
from mastery.llm.piece_ids import PieceIds, encoded, encoded_together
from mastery.llm.tables import made_once

MOST_WORDS = 400_000
AT_ONCE = 1 << 22  # characters of text
# Texts outside this set are looked up as they stand: lower-casing them first could compose other characters.
PLAIN = re.compile(r"[\x00-\x1b\x20-˿]*")
SPLIT_DIFFERS = re.compile(r"[\x1c-\x1f]|<\|")
LETTERS = re.compile(r"[a-zß-öø-ÿ]+")


class TokenIds:
    """Token ids of texts for a tokenizer that lower-cases, marks where words end and never joins what white space divides.

    Distinct words are tokenized once and kept until there are MOST_WORDS of them. A final full stop or comma after a
    letter is a token of its own, so words are kept without it.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), PieceIds(self._encode, MOST_WORDS)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters alone make one word for the tokenizer, whose last token shows where it ends.
        letters = np.array([LETTERS.fullmatch(w) is not None for w in words])
        ids = encoded_together(self.tokenizer, [w for w, plain in zip(words, letters, strict=True) if plain])
        others = encoded(self.tokenizer, [w for w, plain in zip(words, letters, strict=True) if not plain])
        sizes = np.zeros(len(words), np.int64)
        sizes[letters] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        sizes[~letters] = [len(o) for o in others]
        together = np.zeros(sizes.sum(), np.uint32)
        from_letters = np.repeat(letters, sizes)
        together[from_letters] = ids
        together[~from_letters] = np.concatenate([np.zeros(0, np.uint32), *others])
        return together, sizes

    def of(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i: encoded(self.tokenizer, [t])[0] for i, t in enumerate(texts) if SPLIT_DIFFERS.search(t)}
        rest = pa.array(["" if i in whole else t.lower() if PLAIN.fullmatch(t) else t for i, t in enumerate(texts)], pa.large_string())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(rest, r"([a-z])([.,])(\s|$)", r"\1 \2\3"))
        found = self.known.of(words.flatten(), np.cumsum(pc.list_value_length(words).to_numpy()))
        return [whole.get(i, ids) for i, ids in enumerate(found)]


Piece = tuple[object, int, np.ndarray, int]  # doc_id, start in the document, ids, ids of the whole document


class Packer:
    """Places pieces into windows of ``size`` ids and hands out the full ones."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level, 0 for a new window, whose use adds least to the sum of squares; the fullest of several."""
        counts, size = self.counts, self.size
        after = counts[length:]  # the level that each choice leads to
        before = counts[: len(after)]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        if length < size:
            change[-1] = 1 - 2 * before[-1]  # a full window is no longer counted
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a window; returns the window if that fills it."""
        level = self.level_for(len(piece[2]))
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        level += len(piece[2])
        if level == self.size:
            return window
        self.counts[level] += 1
        self.open.setdefault(level, []).append(window)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """The windows left open, joined and cut anew: full ones, then one for each power of two in what remains."""
        pieces = [p for level in sorted(self.open) for window in self.open[level] for p in window]
        left = sum(len(p[2]) for p in pieces)
        window, room = [], 0
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                part = ids[:room]
                window.append((doc_id, start, part, total))
                start, ids, room, left = start + len(part), ids[len(part) :], room - len(part), left - len(part)
                if not room:
                    yield window
                    window = []


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` ids.

    ``documents`` needs doc_id and text; ``tokenizer`` is the path of its file, which the
    tasks get by broadcast (a few MB). A document's ids end with ``end_id``; a null text counts as empty. Returns for every piece
    doc_id, start (ids of the document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the sequence. No sequence
    needs padding: all have ``size`` ids but for the last few of each task, whose lengths are powers of
    two. Repeated rows are packed each; an empty table gives no sequences.

    Tasks pack on their own and hold only their open windows, at most a few for each fill level.
    """

    shared = documents.sparkSession.sparkContext.broadcast({"files": [Path(tokenizer).read_text(encoding="utf-8")]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token_ids, packer = made_once(shared, TokenIds), Packer(size)
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def put(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def made() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=columns)
            rows.clear()
            return out

        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for at in slices(batch["text"], AT_ONCE):
                part = batch.iloc[at]
                for doc_id, ids in zip(part["doc_id"], token_ids.of(part["text"].tolist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    full = len(ids) // size * size
                    for start in range(0, full, size):
                        put([(doc_id, start, ids[start : start + size], len(ids))])
                    if full < len(ids) and (window := packer.add((doc_id, full, ids[full:], len(ids)))):
                        put(window)
            if rows:
                yield made()
        for window in packer.rest():
            put(window)
        if rows:
            yield made()

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(pack, ", ".join([f"doc_id {kind}", *(f"{c} long" for c in columns[1:])]))
