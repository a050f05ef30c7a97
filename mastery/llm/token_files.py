"""Files of token ids: all documents one after the other, with Elias-Fano coded boundaries.

A file holds the ids as numbers of two or four bytes, then where each document starts and its doc_id. Both
rise, so Elias-Fano coding keeps them in about two bits each beyond the logarithm of the mean gap. A
small directory of ranks finds any of them without decoding the rest, so that one document, or a run of them, is read
alone.

Every task writes files of its own under new names and reports them only when they are complete. A file that a
lost executor leaves behind is therefore in no list, and nothing reads it.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mastery.llm.piece_ids import PieceIds, encoded, encoded_together
from mastery.llm.tables import kept, made_once, portions

MAGIC = b"IDSEQ001"
TAIL = "<QQQQQQ"  # id bytes, ids, documents, documents without doc_id, bytes of starts, bytes of doc_ids
FILE_IDS, FILE_DOCUMENTS = 1 << 28, 1 << 20  # a file ends when it has as many of either
BLOCK = 512  # bits for each entry of the rank directory
MOST_PIECES = 400_000
CUT = re.compile(r" (?=\S)")
SPACES_MEET = re.compile(r" (?!\S)")
SPACE_BYTE = "\u0120"  # stands for a space in byte-level vocabularies


class EliasFano:
    """Rising whole numbers from 0 on, each readable by its place.

    The low bits of every number are stored as they are. The high bits are unary: bit ``high + place`` is
    set for each number. ``ranks`` counts the set bits before every BLOCK of them, in 32 bits.
    """

    HEAD = "<QQQ"

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.ranks = n, low_bits, low, high.reshape(-1, BLOCK // 8), ranks

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.uint64)
        n, most = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (most // max(n, 1)).bit_length() - 1)
        place = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(place[-1]) + 1 if n else 1) // BLOCK) * BLOCK, np.uint8)
        bits[place] = 1
        ranks = np.cumsum(bits.reshape(-1, BLOCK).sum(1, dtype=np.uint32), dtype=np.uint32)
        low = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        packed = np.concatenate([np.packbits(low.ravel(), bitorder="little"), np.zeros(9, np.uint8)])  # room to read nine bytes at the last
        return cls(n, low_bits, packed, np.packbits(bits, bitorder="little"), np.concatenate([np.zeros(1, np.uint32), ranks[:-1]]))

    def to_bytes(self) -> bytes:
        return struct.pack(self.HEAD, self.n, self.low_bits, len(self.ranks)) + self.ranks.astype("<u4").tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        n, low_bits, blocks = struct.unpack_from(cls.HEAD, raw)
        rest = np.frombuffer(raw, np.uint8, offset=struct.calcsize(cls.HEAD))
        ranks, high, low = np.split(rest, [4 * blocks, 4 * blocks + blocks * BLOCK // 8])
        return cls(n, low_bits, low, high, np.frombuffer(ranks.tobytes(), "<u4"))

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        places = np.asarray(places, np.int64)
        block = np.searchsorted(self.ranks, places, side="right") - 1
        seen = np.cumsum(np.unpackbits(self.high[block], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        bit = (seen <= (places - self.ranks[block])[:, None]).sum(1)
        high = (block * BLOCK + bit - places).astype(np.uint64) << np.uint64(self.low_bits)
        first = places * self.low_bits
        raw = self.low[(first >> 3)[:, None] + np.arange(9)].astype(np.uint64)
        shift = (first & 7).astype(np.uint64)
        word = (raw[:, :8] << np.arange(0, 64, 8, dtype=np.uint64)).sum(1, dtype=np.uint64) >> shift
        word |= np.where(shift > 0, raw[:, 8] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return (high | word & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)


class TokenFileWriter:
    """Writes documents one after the other; the file counts only once it is closed."""

    def __init__(self, url: str, id_bytes: int):
        store, path = fs.FileSystem.from_uri(url)
        self.stream, self.id_bytes, self.url = store.open_output_stream(path), id_bytes, url
        self.sizes, self.doc_ids, self.ids = [], [], 0
        self.stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.stream.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.sizes.append(len(ids))
        self.doc_ids.append(doc_id)
        self.ids += len(ids)

    def close(self) -> None:
        """Documents without a doc_id must come first, and doc_ids must rise."""
        known = np.array([i for i in self.doc_ids if i is not None], np.int64)
        least = int(known[0]) if len(known) else 0
        starts = EliasFano.of(np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])).to_bytes()
        named = struct.pack("<q", least) + EliasFano.of(known.astype(np.uint64) - np.uint64(least % (1 << 64))).to_bytes()
        n = len(self.sizes)
        self.stream.write(starts + named + struct.pack(TAIL, self.id_bytes, self.ids, n, n - len(known), len(starts), len(named)) + MAGIC)
        self.stream.close()


class TokenFile:
    """A file of TokenFileWriter, of which only what is asked for is read."""

    def __init__(self, url: str):
        store, path = fs.FileSystem.from_uri(url)
        self.file = store.open_input_file(path)
        size = struct.calcsize(TAIL)
        end = self.file.size() - len(MAGIC) - size
        tail = self.file.read_at(size + len(MAGIC), end)
        if tail[size:] != MAGIC:
            raise ValueError(f"{url} is not a complete file of token ids")
        self.id_bytes, self.n_ids, self.n, self.unnamed, starts, named = struct.unpack_from(TAIL, tail)
        raw = self.file.read_at(starts + named, end - starts - named)
        self.bounds = EliasFano.from_bytes(raw[:starts])
        (self.least,), self.names = struct.unpack_from("<q", raw, starts), EliasFano.from_bytes(raw[starts + 8 :])

    def doc_ids(self, first: int, end: int) -> list[int | None]:
        """doc_ids of the documents from place ``first`` up to ``end``."""
        unnamed = max(0, min(end, self.unnamed) - first)
        found = self.names.select(np.arange(max(first - self.unnamed, 0), max(end - self.unnamed, 0)))
        return [None] * unnamed + (found + self.least).tolist()

    def starts(self, first: int, end: int) -> np.ndarray:
        """Ids before each document from place ``first`` up to ``end``, and before the next."""
        return self.bounds.select(np.arange(first, end + 1))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end`` of the file."""
        raw = self.file.read_at((end - start) * self.id_bytes, len(MAGIC) + start * self.id_bytes)
        return np.frombuffer(raw, f"<u{self.id_bytes}")


class TextIds:
    """Token ids of texts for a byte-level tokenizer, which never joins what a single space divides.

    Each distinct piece between such spaces is tokenized once and kept until there are MOST_PIECES of them.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), PieceIds(self._encode, MOST_PIECES)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces as they are after a space, which belongs to their first token."""
        single = np.array([" " not in p for p in pieces])
        ids = encoded_together(self.tokenizer, [p for p, one in zip(pieces, single, strict=True) if one], lead=" ")
        others = encoded(self.tokenizer, [" " + p for p, one in zip(pieces, single, strict=True) if not one])
        sizes = np.zeros(len(pieces), np.int64)
        sizes[single] = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        sizes[~single] = [len(o) for o in others]
        together = np.zeros(sizes.sum(), np.uint32)
        from_single = np.repeat(single, sizes)
        together[from_single] = ids
        together[~from_single] = np.concatenate([np.zeros(0, np.uint32), *others])
        return together, sizes

    def of(self, texts: list[str]) -> list[np.ndarray]:
        if any(SPACES_MEET.search(t) for t in texts):
            pieces = pa.array([CUT.split(t) if SPACES_MEET.search(t) else t.split(" ") for t in texts], pa.large_list(pa.large_string()))
        else:
            pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        ends, flat = np.cumsum(pc.list_value_length(pieces).to_numpy()), pieces.flatten()
        leads = np.concatenate([[0], ends[:-1]]).astype(np.int64)  # no space before these
        later = np.ones(len(flat), bool)
        later[leads] = False
        first = encoded(self.tokenizer, flat.take(pa.array(leads)).to_pylist())
        rest = self.known.of(flat.filter(pa.array(later)), ends - np.arange(1, len(texts) + 1))
        return [np.concatenate(both) for both in zip(first, rest, strict=True)]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Writes the token ids of all documents to files in ``folder``, in ascending order of doc_id.

    ``documents`` needs doc_id (whole numbers) and text; ``tokenizer`` is the path of a byte-level tokenizer's
    file. ``end_id`` follows each document. A null text counts as empty. Documents without a doc_id come
    first; those with equal ones are ordered by a hash of their texts. Returns the list of files, in order: path,
    documents, ids and first_id, the ids in all files before. An empty table gives no files.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast({"files": [definition]})
    id_bytes = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, writer, end = made_once(shared, TextIds), None, np.array([end_id], "<u4")
        task, made = TaskContext.get().partitionId(), 0

        def finished() -> pa.RecordBatch:
            nonlocal writer, made
            writer.close()
            row = pa.RecordBatch.from_pydict({"task": [task], "made": [made], "path": [writer.url], "documents": [len(writer.sizes)], "ids": [writer.ids]})
            writer, made = None, made + 1
            return row

        for rows in portions(batches, 1 << 22):
            for doc_id, has_id, ids in zip(rows["doc_id"].tolist(), rows["has_id"].tolist(), token_ids.of(rows["text"].tolist()), strict=True):
                writer = writer or TokenFileWriter(f"{folder.rstrip('/')}/{task:06d}-{made:04d}-{uuid.uuid4().hex}.ids", id_bytes)
                writer.add(doc_id if has_id else None, np.concatenate([ids, end]))
                if writer.ids >= FILE_IDS or len(writer.sizes) >= FILE_DOCUMENTS:
                    yield finished()
        if writer:
            yield finished()

    # Without a doc_id 0 stands in, as pandas has no whole numbers beside nulls; ``has_id`` sorts those first.
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("has_id", F.col("doc_id").isNotNull()).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    # The last key spreads rows that share an id over several tasks.
    rows = rows.withColumn("by_text", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
    order = ["has_id", "doc_id", "by_text", "row"]
    written = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "has_id", "text")
    files = kept(written.mapInArrow(write, "task long, made long, path string, documents long, ids long"), "token-files")
    before = Window.orderBy("task", "made").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id"))


def read_token_files(files: DataFrame, documents_at_once: int = 2000) -> DataFrame:
    """Every document in the listed files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers. ``files`` has path and first_id.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                file = TokenFile(row.path)
                for first in range(0, file.n, documents_at_once):
                    end = min(first + documents_at_once, file.n)
                    starts = file.starts(first, end)
                    sums, at = [], 0
                    while at < end - first:  # documents of about a million ids together
                        to = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20), side="right")) - 1)
                        ids = file.ids(starts[at], starts[to]).astype("<u4")
                        sums += [zlib.crc32(ids[a:b]) for a, b in zip(starts[at:to] - starts[at], starts[at + 1 : to + 1] - starts[at], strict=True)]
                        at = to
                    doc_ids = pd.array(file.doc_ids(first, end), "Int64")
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts[:-1] + row.first_id, "n_tokens": np.diff(starts), "ids_crc32": sums})

    listed = files.select("path", "first_id").repartition(max(1, files.count()))
    return listed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
