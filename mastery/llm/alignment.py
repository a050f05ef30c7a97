"""How the tokens of two tokenizers lie over the same texts, and which pairs of tokens go together.

Where tokens of both end at the same byte, they close a group. Within it, tokens whose bytes overlap
are linked. How telling a link is depends on how often its pair of tokens is linked in the whole corpus, so
pairs are counted outside memory: every task writes its documents' pairs as sorted, compressed runs, divided by
side B into PARTS. Runs of one part are merged by a heap, few at a time, until one holds the counts of all. As
pairs are ordered by side B, the highest count of each token on that side is known as soon as its pairs end. The
counts then go back to the runs, and from there to the documents.

Only the distinct pairs of a run ever travel, never one record for each document, so a pair that occurs
everywhere weighs no more than a rare one. A part has at most the pairs that the two vocabularies allow.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from mastery.llm.byte_level import SpacedWords, byte_alphabet
from mastery.llm.tables import kept, made_once, portions

PARTS = 64
FAN_IN = 32
BLOCK = 1 << 16  # pairs that are compressed together
SLICE = 1 << 21  # characters whose pairs make a run
MOST_PIECES = 200_000
CUT = re.compile(r"(?<=\S) (?=\S)")


def pair_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of ids. In order, pairs go by part, then by B id, then by A id."""
    return b % PARTS << 48 | b // PARTS << 24 | a


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def spelled(entries: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The joined entries of each run of ``ids``; ``ends`` tells how many ids there are up to the end of each."""
    if not len(ids):
        return pa.array([b""] * len(ends), pa.large_binary())
    _, offsets, data = entries.take(pa.array(ids)).buffers()
    at = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(at), data])


def flat(rows: list[list]) -> tuple[list, np.ndarray]:
    """All values of lists in a row, and how many each list has."""
    return list(chain.from_iterable(rows)), np.fromiter(map(len, rows), np.int64, len(rows))


class Aligner:
    """Aligns pieces of text, each once, and keeps what is known of up to MOST_PIECES of them.

    Neither tokenizer joins what a single space between other characters divides, so a text's alignment is that of
    its pieces in a row. New pieces are aligned together, by where the tokens of either side end in all their bytes.
    """

    def __init__(self, definition: str, model: bytes):
        tokenizer, alphabet = Tokenizer.from_str(definition), byte_alphabet()
        tokenizer.encode_special_tokens = True
        self.a, self.b = SpacedWords(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = tokenizer.get_vocab()
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            if alphabet.keys() >= set(entry):
                bytes_a[i] = bytes(alphabet[c] for c in entry)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.entries = [pa.array(entries, pa.large_binary()) for entries in (bytes_a, bytes_b)]
        self.widths = [np.array([len(entry) for entry in entries]) for entries in (bytes_a, bytes_b)]
        # An id is written with what follows it: another of its side, the other side, or the next group.
        self.ids = max(len(bytes_a), len(bytes_b))
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)], pa.large_binary())
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.counts = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, and whether its bytes differ
        self.first, self.pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.first_id, self.groups = np.zeros(0, np.int64), np.zeros(0, np.int32)  # places in ``written``

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, with a space before each."""
        raw = pa.array([(" " + piece).encode("utf-8", "replace") for piece in pieces], pa.large_binary())
        found = [flat(self.a(pieces)), flat(self.b.encode(pieces, num_threads=1))]  # side B puts the space there by itself
        found = [(np.array(ids, np.int64), sizes) for ids, sizes in found]
        same = np.ones(len(pieces), bool)
        for (ids, sizes), entries in zip(found, self.entries, strict=True):
            same &= pc.equal(spelled(entries, ids, np.cumsum(sizes)), raw).to_numpy(zero_copy_only=False)
        a, b = (ids[np.repeat(same, sizes)] for ids, sizes in found)
        end_a, end_b = np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b])
        ends = np.union1d(end_a, end_b)  # each stretch of bytes up to one of them lies within one token of either side: a link
        i, j = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        closing = ends[end_a[i] == end_b[j]]
        group_a, group_b = np.searchsorted(closing, end_a), np.searchsorted(closing, end_b)
        groups = np.zeros(len(a) + len(b), np.int32)
        groups[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.ids * (end_a == closing[group_a])
        groups[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * self.ids * (end_b == closing[group_b])
        piece_ends = np.cumsum(pc.binary_length(raw).to_numpy() * same)
        inside = [np.diff(np.searchsorted(places, piece_ends, "right"), prepend=0) for places in (closing, ends)]
        new = np.stack([*(sizes * same for _, sizes in found), *inside, ~same], axis=1)
        self.number.update(zip(pieces, range(len(self.counts), len(self.counts) + len(pieces)), strict=True))
        self.first = np.concatenate([self.first, len(self.pairs) + np.cumsum(new[:, 3]) - new[:, 3]])
        tokens = new[:, 0] + new[:, 1]
        self.first_id = np.concatenate([self.first_id, len(self.groups) + np.cumsum(tokens) - tokens])
        self.counts, self.groups = np.concatenate([self.counts, new]), np.concatenate([self.groups, groups])
        self.pairs = np.concatenate([self.pairs, pair_of(a[i], b[j])])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts of each text (A tokens, B tokens, groups, links), checksum of its groups, and the text and pair of every link."""
        if len(self.number) > MOST_PIECES:
            self.clear()
        pieces, sizes = flat([CUT.split(t) if t else [] for t in texts])
        new = [p for p in dict.fromkeys(pieces) if p not in self.number]
        if new:
            self.learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))
        up_to = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.counts[numbers], axis=0)])
        counts = np.diff(up_to[np.cumsum(sizes)], axis=0, prepend=up_to[:1])
        same = (sizes > 0) & (counts[:, 4] == 0)
        counts, numbers = counts[:, :4] * same[:, None], numbers[np.repeat(same, sizes)]
        tokens = self.counts[numbers, 0] + self.counts[numbers, 1]
        groups = spelled(self.written, self.groups[ragged(self.first_id[numbers], tokens)], np.cumsum(counts[:, 0] + counts[:, 1]))
        sums = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in groups.to_pylist()]
        return counts, sums, np.repeat(np.arange(len(texts)), counts[:, 3]), self.pairs[ragged(self.first[numbers], self.counts[numbers, 3])]


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as a run: blocks of up to BLOCK rows, each compressed. The first column must rise."""
    out, compress = [], zstandard.ZstdCompressor(3).compress
    for at in range(0, len(columns[0]), BLOCK):
        rows = np.stack([c[at : at + BLOCK] for c in columns]).astype("<i8")
        rows[0, 1:] = np.diff(rows[0])
        block = compress(np.ascontiguousarray(rows.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes())  # like bytes together
        out += [len(block).to_bytes(4, "little"), block]
    return b"".join(out)


def blocks(run: bytes, columns: int) -> Iterator[np.ndarray]:
    """The blocks of a run, one at a time, as (columns, rows)."""
    at, expand = 0, zstandard.ZstdDecompressor().decompress
    while at < len(run):
        end = at + 4 + int.from_bytes(run[at : at + 4], "little")
        raw = np.frombuffer(expand(run[at + 4 : end]), np.uint8).reshape(8, -1)
        rows = np.ascontiguousarray(raw.T).view("<i8").reshape(columns, -1).copy()
        rows[0] = np.cumsum(rows[0])
        at = end
        yield rows


def whole(run: bytes, columns: int) -> np.ndarray:
    return np.concatenate([np.zeros((columns, 0), np.int64), *blocks(run, columns)], axis=1)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def merge(runs: list[bytes]) -> np.ndarray:
    """One list of pairs and counts (2, pairs) from many runs.

    A heap tells which open block ends first. Up to its last pair every run's part is known, and is summed.
    """
    sources = [blocks(run, 2) for run in runs]
    open_blocks = [next(source, None) for source in sources]
    heap = [(int(block[0, -1]), i) for i, block in enumerate(open_blocks) if block is not None]
    heapq.heapify(heap)
    out = [np.zeros((2, 0), np.int64)]
    while heap:
        last = heap[0][0]
        ready = []
        for _, i in heap:
            end = np.searchsorted(open_blocks[i][0], last, side="right")
            ready.append(open_blocks[i][:, :end])
            open_blocks[i] = open_blocks[i][:, end:]
        out.append(np.stack(summed(*np.concatenate(ready, axis=1))))
        while heap and heap[0][0] == last:
            _, i = heapq.heappop(heap)
            if (block := next(sources[i], None)) is not None:
                open_blocks[i] = block
                heapq.heappush(heap, (int(block[0, -1]), i))
    return np.concatenate(out, axis=1)


def merged_counts(runs: DataFrame, n_runs: int) -> DataFrame:
    """One run for each part (part, pairs) from ``runs`` (part, run, pairs), by merging about FAN_IN at a time."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "run": rows["group"].iloc[:1], "pairs": [packed(*merge(rows["pairs"].tolist()))]})

    while n_runs > 1:
        n_runs = -(-n_runs // FAN_IN)
        grouped = runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(n_runs)))
        runs = grouped.groupBy("part", "group").applyInPandas(join, "part int, run long, pairs binary")
    return runs.select("part", "pairs")


def best_of_side(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each count is the highest of its token on side B; pairs are in order."""
    side = pairs >> 24
    first = np.flatnonzero(np.concatenate([[True], side[1:] != side[:-1]]))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff([*first, len(side)]))


def counts_for_runs(runs: DataFrame, totals: DataFrame, n_runs: int) -> DataFrame:
    """For every run and part, the corpus counts of its pairs and whether each is best (run, part, found).

    The counts of a part stand before up to about FAN_IN * FAN_IN runs, which are looked up in turn.
    """

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = keys = counts = best = None
        for batch in batches:
            out = []
            for row in batch.itertuples():
                if row.run < 0:
                    part, (keys, counts) = row.part, whole(row.pairs, 2)
                    best = best_of_side(keys, counts)
                    continue
                if row.part != part:
                    raise ValueError(f"the counts of part {row.part} are missing")
                at = np.searchsorted(keys, whole(row.pairs, 2)[0])
                out.append((row.run, row.part, packed(np.arange(len(at)), counts[at], best[at])))
            yield pd.DataFrame(out, columns=["run", "part", "found"])

    groups = -(-n_runs // (FAN_IN * FAN_IN))
    heads = totals.select("part", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"), F.lit(-1).cast("long").alias("run"), "pairs")
    rows = heads.unionByName(runs.select("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("group"), "run", "pairs"))
    placed = rows.repartition("part", "group").sortWithinPartitions("part", "group", "run")
    return placed.mapInPandas(look_up, "run long, part int, found binary")


def align_tokens(documents: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """How two tokenizers' tokens lie over every document, and how usual its pairs of tokens are.

    ``documents`` needs doc_id and text. ``tokenizer_a`` is the file of a byte-level tokenizer, which gets each text with a
    space before it; ``model_b`` that of a sentencepiece model, which puts it there itself. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair has the highest count of its B token, ties included), count_sum (of the links'
    counts) and groups_sha256 of the groups as ``a1,a2|b1;a3|b2``. A text that is null or empty, or whose bytes either side
    changes, has zeros and an empty checksum. Repeated rows are counted each; an empty table gives no rows.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast({"files": [Path(tokenizer_a).read_text(encoding="utf-8"), Path(model_b).read_bytes()]})
    counted = ["n_a", "n_b", "n_groups", "n_links"]
    kinds = [("run", "long"), ("at", "long"), *((c, "long") for c in counted), ("groups_sha256", "string"), ("part", "integer"), ("pairs", "binary"), ("records", "binary")]
    stored_type = documents.select("doc_id").schema
    for name, kind in kinds:
        stored_type = stored_type.add(name, kind)
    schema = to_arrow_schema(stored_type)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Three kinds of rows: one for each document, one for each part of a run, and one for each run's records."""
        align, run, rest = made_once(shared, Aligner), TaskContext.get().partitionId() << 36, dict.fromkeys(schema.names)
        for rows in portions(batches, SLICE):
            counts, sums, owners, links = align(rows["text"].tolist())
            out = [{"at": np.arange(len(rows)), "doc_id": rows["doc_id"].to_numpy(), **dict(zip(counted, counts.T, strict=True)), "groups_sha256": sums}]
            if len(links):
                pairs, place = np.unique(links, return_inverse=True)
                records, n = np.unique(place << 24 | owners, return_counts=True)
                totals = np.bincount(place, minlength=len(pairs))
                parts, first = np.unique(pairs >> 48, return_index=True)
                runs = [packed(pairs[i:j], totals[i:j]) for i, j in zip(first, [*first[1:], len(pairs)], strict=True)]
                out += [{"part": parts, "pairs": runs}, {"records": [packed(records >> 24, records & 0xFFFFFF, n)]}]
            for made in out:
                yield pa.RecordBatch.from_pandas(pd.DataFrame({**rest, **made, "run": run}), schema, preserve_index=False)
            run += 1

    def give_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, counts, best = np.concatenate([whole(f["found"], 3) for f in sorted(row.parts, key=lambda f: f["part"])], axis=1)
                pair, owner, n = whole(row.records, 3)
                sums = np.zeros((2, owner.max() + 1), np.int64)
                np.add.at(sums[0], owner, n * best[pair])
                np.add.at(sums[1], owner, n * counts[pair])
                at = np.unique(owner)
                yield pd.DataFrame({"run": row.run, "at": at, "n_best": sums[0, at], "count_sum": sums[1, at]})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    stored = kept(texts.mapInArrow(read, stored_type), "aligned-documents")
    records = stored.where("records is not null").select("run", "records")
    runs, n_runs = stored.where("part is not null").select("part", "run", "pairs"), max(1, records.count())
    found = counts_for_runs(runs, kept(merged_counts(runs, n_runs), "pair-counts"), n_runs)
    found = found.groupBy("run").agg(F.collect_list(F.struct("part", "found")).alias("parts"))
    sums = records.join(found, "run").mapInPandas(give_back, "run long, at long, n_best long, count_sum long")
    rows = stored.where("at is not null").select("run", "at", "doc_id", *counted, "groups_sha256").join(sums, ["run", "at"], "left")
    none = F.lit(0).cast("long")
    return rows.select("doc_id", *counted, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
