"""Passages that repeat across documents, wherever in a text they stand.

A passage repeats where RUN words in a row are the same in two documents. Any two copies of 50
words or more have such a run in common, even edited ones, as long as their sets of SHINGLE
words in a row are SIMILARITY percent equal. Equal runs have equal hashes, so a group of copies needs no comparison of pairs,
however large it is.

To spare hashing every run of every text, texts are first marked at ANCHOR words in a row that are
chosen by their surroundings alone: every run holds at least one anchor, the same in all its copies. Only runs
around anchors that two documents share are then looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mastery.llm.hashing import WordHasher, mixed
from mastery.llm.language import slices
from mastery.llm.tables import intermediates_removed, kept

RUN = 24
SHINGLE, SIMILARITY = 5, 80
ANCHOR = 12
SPREAD = RUN - ANCHOR + 1  # anchors that lie in a run


def sliding(x: np.ndarray, size: int, least: np.ufunc = np.minimum) -> np.ndarray:
    """The least of every ``size`` neighbours, by windows of doubling length."""
    have = 1
    while have < size:
        add = min(have, size - have)
        x = least(x[: len(x) - add], x[add:])
        have += add
    return x


def run_hashes(hasher: WordHasher, words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, by running sums."""
    n = max(0, len(words) - size + 1)
    terms = words * hasher.power[: len(words)]
    sums = np.cumsum(terms)
    return mixed((sums[size - 1 :] - sums[:n] + terms[:n]) * hasher.inverse[:n])


def anchors_of(hasher: WordHasher, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and hash of every anchor: those whose hash is the least of any run that holds them."""
    hashes = run_hashes(hasher, words, ANCHOR)
    if len(hashes) < SPREAD:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(SPREAD - 1, np.uint64)
    lowest = np.concatenate([edge, sliding(hashes, SPREAD), edge])
    chosen = np.flatnonzero(sliding(lowest, SPREAD, np.maximum) == hashes)
    text = np.searchsorted(first, chosen, side="right") - 1
    inside = chosen + ANCHOR <= first[text + 1]
    return chosen[inside], text[inside], hashes[chosen[inside]].view(np.int64)


def runs_around(anchors: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First words of all runs that hold one of the anchors and lie within its text."""
    low, high = np.maximum(anchors + ANCHOR - RUN, first[text]), np.minimum(anchors, first[text + 1] - RUN)
    low, high = low[high >= low], high[high >= low]
    n = int(first[-1]) + 1
    return np.flatnonzero(np.cumsum(np.bincount(low, minlength=n) - np.bincount(high + 1, minlength=n)) > 0)


def continues(in_text: WindowSpec) -> Column:
    """Whether a span and the one before it are one edited passage: both go on in the same document, and their shingle sets as a whole are similar."""
    before = lambda name: F.lag(name).over(in_text)
    gap, of_gap = F.col("at") - before("until"), F.col("head.of_at") - before("tail").of_at - RUN
    shared = F.col("until") - F.col("at") + before("until") - before("at") - 2 * (SHINGLE - 1)
    either = shared + gap + of_gap + 2 * (SHINGLE - 1)
    return (F.col("head.copy_of") == before("tail").copy_of) & (of_gap >= 0) & (100 * shared >= SIMILARITY * either)


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """Spans of text that repeat a passage of another document, which keeps it.

    ``documents`` needs doc_id (whole numbers, each expected once; rows without one are left out) and text.
    Returns for every span doc_id, start and end (code points, end exclusive), copy_of (the document that keeps the
    passage, the one with the smallest id) and component_id (the same for equal spans). Overlapping
    runs are joined into one span, and so are runs around an edit if the whole is similar enough; what an
    edit leaves of a passage's end, if shorter than a run, is not part of the span. Texts that are null, empty or shorter than a run have none; an
    empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch["text"], 1 << 20):
                docs = batch.iloc[part]
                words, first, *_ = hasher(docs["text"].tolist())
                _, text, key = anchors_of(hasher, words, first)
                yield pd.DataFrame({"key": key, "doc_id": docs["doc_id"].to_numpy()[text]}).drop_duplicates()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for part in slices(batch["text"], 1 << 20):
                docs = batch.iloc[part]
                texts = docs["text"].tolist()
                words, first, start, end, data = hasher(texts)
                at, text, key = anchors_of(hasher, words, first)
                shared = np.isin(key, np.concatenate(docs["keys"].tolist()))
                at = runs_around(at[shared], text[shared], first)
                text = np.searchsorted(first, at, side="right") - 1
                points = np.cumsum((data & 0xC0) != 0x80)  # code points up to each byte, itself included
                sizes = np.cumsum([0, *(len(t) + 1 for t in texts)])
                yield pd.DataFrame({
                    "key": run_hashes(hasher, words, RUN)[at].view(np.int64), "doc_id": docs["doc_id"].to_numpy()[text], "at": at - first[text],
                    "start": points[start[at]] - 1 - sizes[text], "end": points[end[at + RUN - 1] - 1] - sizes[text],
                })

    # What a step has read is removed after it, as these tables together are larger than the texts.
    with intermediates_removed(documents.sparkSession):
        with intermediates_removed(documents.sparkSession):
            anchors = kept(texts.mapInPandas(mark, "key long, doc_id long"), "anchors")
            shared = kept(anchors.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key"), "shared-anchors")
            asked = kept(anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "anchors-by-document")
            runs = kept(texts.join(asked, "doc_id").mapInPandas(read, "key long, doc_id long, at int, start int, end int"), "runs")
        keepers = runs.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where("last > first.doc_id")
        keepers = kept(keepers.select("key", F.col("first.doc_id").alias("copy_of"), F.col("first.at").alias("of_at")), "passage-keepers")
        copies = kept(runs.join(keepers, "key").where("doc_id != copy_of"), "passage-copies")
    in_text = Window.partitionBy("doc_id").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_text) >= RUN, F.lit(True))
    spans = copies.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(in_text))
    place = F.struct("copy_of", "of_at")
    spans = spans.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("key", "copy_of")).alias("kept"), F.min("at").alias("at"),
        (F.max("at") + RUN).alias("until"), F.min_by(place, "at").alias("head"), F.max_by(place, "at").alias("tail"),
    )
    spans = spans.withColumn("opens", F.when(continues(in_text), 0).otherwise(1)).withColumn("passage", F.sum("opens").over(in_text))
    spans = spans.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("kept").alias("kept"))
    return spans.select("doc_id", "start", "end", "kept.copy_of", F.col("kept.key").alias("component_id"))


def without_passages(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the spans of find_repeated_passages() cut out of their texts."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text: str | None, gone: list | None) -> str | None:
            if text is None or gone is None:
                return text
            edges = [0, *(e for s in sorted(gone, key=lambda s: s["start"]) for e in (s["start"], s["end"])), len(text)]
            return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))

        return pd.Series([rest(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    gone = spans.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_list(F.struct("start", "end")).alias("__gone"))
    joined = documents.join(gone, F.col("doc_id") == F.col("__of"), "left")
    return joined.withColumn("text", cut("text", "__gone")).select(documents.columns)
