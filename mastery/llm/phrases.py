"""Collocations: phrases whose words stand together far more often than their parts would by chance.

The score of a phrase can't exceed what the counts of its first and its last word allow: neither part
of any cut is rarer than the phrase. Rare words therefore have the highest bounds, and phrases are
grown from them first. A frontier of words, rarest first, is expanded in each language until its last wanted
score beats the bound of every word outside; then no phrase that is left could still enter the list.

Growth takes two readings of the texts. The first counts pairs of words at the frontier; the second
counts phrases whose pairs are all frequent. Which words and pairs are frequent is known to the tasks by
bit sets of fixed size. Two that share a bit only cause needless counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.hashing import WordHasher, mixed
from mastery.llm.language import UNKNOWN
from mastery.llm.tables import kept, portions

BREAKS = b".,;:!?\n\v\f\r"
LONGEST = 5
FILTER_BITS = 26
SLICE = 1 << 22  # bytes counted together in a task
HASHED_AT_ONCE = 1 << 19
REACH = 1 / 3  # the first frontier has so many of a language's words; each later one has twice as many
WORDS_AT_ONCE = 5_000_000  # languages with fewer words are expanded whole at once


class Reader:
    """Words of texts as numbers that also tell their language."""

    def __init__(self):
        self.hasher, self.languages = WordHasher([*b" \t", *BREAKS]), {}
        self.is_break = np.isin(np.arange(256), list(BREAKS))

    def _language(self, lang: str) -> int:
        if lang not in self.languages:
            self.languages[lang] = int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8).digest(), "big")
        return self.languages[lang]

    def __call__(self, texts: list[str], langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[np.ndarray], list[str]]]:
        """Key of every word, the number of its piece, its text, and a function that spells words by their places."""
        found, pieces, bytes_before, raw = [], 0, 0, []
        size = np.cumsum([len(t) for t in texts]) // HASHED_AT_ONCE
        for first, end in zip(edges := np.unique(size, return_index=True)[1], [*edges[1:], len(texts)], strict=True):
            words, at, start, stop, data = self.hasher(texts[first:end])
            text = np.repeat(np.arange(first, end), np.diff(at))
            keys = mixed(words ^ np.array([self._language(lang) for lang in langs[first:end]], np.uint64)[text - first])
            breaks = np.cumsum(self.is_break[data], dtype=np.int32)
            found.append((keys, breaks[start] + pieces, text, start + bytes_before, stop + bytes_before))
            raw.append(data.tobytes())
            pieces, bytes_before = pieces + int(breaks[-1]), bytes_before + len(data)
        keys, piece, text, start, stop = (np.concatenate(column) for column in zip(*found, strict=True))
        whole = b"".join(raw)
        return keys, piece, text, lambda at: [whole[a:b].lower().decode("utf-8", "replace") for a, b in zip(start[at].tolist(), stop[at].tolist(), strict=True)]


def counted_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n) of every distinct word; word and key are null in the row that counts all of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader()
        for rows in portions(batches, SLICE):
            langs = rows["lang"].tolist()
            keys, _, text, spell = read(rows["text"].tolist(), langs)
            distinct, at, n = np.unique(keys, return_index=True, return_counts=True)
            found = pd.DataFrame({"lang": np.array(langs, object)[text[at]], "word": spell(at), "key": distinct.view(np.int64), "n": n})
            total = found.groupby("lang", as_index=False)["n"].sum().assign(word=None, key=None)
            for counted in (found, total):
                yield pa.RecordBatch.from_pandas(counted, schema, preserve_index=False)

    schema = pa.schema({"lang": pa.string(), "word": pa.string(), "key": pa.int64(), "n": pa.int64()})
    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def bit_set(keys: DataFrame) -> np.ndarray:
    """The first bits of all ``key`` values as a set of 2**FILTER_BITS bits, however many keys there are."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, 4096)
    for row in blocks.toLocalIterator():
        out[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * np.uint64(0x9E3779B97F4A7C15) + b)


def counted_pairs(texts: DataFrame, frequent: Broadcast, frontier: Broadcast) -> DataFrame:
    """(key, n) of the pairs of frequent words of which one is at the frontier."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader()
        for rows in portions(batches, SLICE):
            keys, piece, *_ = read(rows["text"].tolist(), rows["lang"].tolist())
            known, near = has(frequent.value, keys), has(frontier.value, keys)
            good = (piece[1:] == piece[:-1]) & known[1:] & known[:-1] & (near[1:] | near[:-1])
            pairs, n = np.unique(paired(keys[:-1][good], keys[1:][good]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def counted_phrases(texts: DataFrame, frequent: Broadcast, frontier: Broadcast, pairs: Broadcast) -> DataFrame:
    """(phrase, n) of phrases of 2 to LONGEST words that begin or end at the frontier.

    ``phrase`` has eight bytes for each word. Phrases with a pair that is known to be infrequent are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader()
        for rows in portions(batches, SLICE):
            keys, piece, *_ = read(rows["text"].tolist(), rows["lang"].tolist())
            known, near = has(frequent.value, keys), has(frontier.value, keys)
            linked = (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
            linked &= has(pairs.value, paired(keys[:-1], keys[1:])) | ~(near[1:] | near[:-1])
            whole, code = np.ones(len(keys), bool), keys
            for size in range(2, LONGEST + 1):
                code = paired(code[:-1], keys[size - 1 :])
                whole = whole[:-1] & linked[size - 2 :]
                at = np.flatnonzero(whole & (near[: len(whole)] | near[size - 1 :]))
                _, first, n = np.unique(code[at], return_index=True, return_counts=True)
                words = keys[at[first][:, None] + np.arange(size)].astype(">u8")
                phrase = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * size), len(n), [None, pa.py_buffer(words.tobytes())])
                yield pa.RecordBatch.from_arrays([phrase.cast(pa.binary()), pa.array(n)], ["phrase", "n"])

    return texts.mapInArrow(count, "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def words_of(phrase: str, first: str, n: str) -> Column:
    """``n`` words of a phrase, from the word numbered ``first`` on."""
    return F.expr(f"substring({phrase}, 8 * ({first}) - 7, 8 * ({n}))")


def scored(counts: DataFrame, words: DataFrame, languages: DataFrame) -> DataFrame:
    """Phrases that no longer one covers, with both ends at the frontier: lang, phrase, a, l, r, n, score.

    ``counts`` (phrase, n) has all frequent phrases at the frontier, ``words`` every frequent word (lang,
    phrase, n, rarity) and ``languages`` (lang, total, reached) the rarity that the frontier reaches.
    """
    size = F.expr("octet_length(phrase) div 8")
    sized = counts.withColumn("size", size)
    longer = sized.where("size > 2")
    covered = longer.select(words_of("phrase", "1", "size - 1").alias("phrase"), "n").unionByName(longer.select(words_of("phrase", "2", "size - 1").alias("phrase"), "n"))
    ends = words.join(languages, "lang").where("rarity <= reached")
    open_end = ends.select(F.col("phrase").alias("last"))
    rows = sized.join(covered.distinct(), ["phrase", "n"], "left_anti")
    rows = rows.withColumn("first", words_of("phrase", "1", "1")).withColumn("last", words_of("phrase", "size", "1"))
    rows = rows.join(ends.select(F.col("phrase").alias("first"), "lang", "total"), "first").join(open_end, "last", "left_semi")
    rows = rows.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    rows = rows.withColumn("head", words_of("phrase", "1", "cut")).withColumn("tail", words_of("phrase", "cut + 1", "size - cut"))
    every = counts.unionByName(words.select("phrase", "n"))
    rows = rows.join(every.select(F.col("phrase").alias("head"), F.col("n").alias("l")), "head")
    rows = rows.join(every.select(F.col("phrase").alias("tail"), F.col("n").alias("r")), "tail")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    rows = rows.withColumn("above", wide("n") * wide("total") * 1000).withColumn("below", wide("l") * wide("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("lowest")
    best = rows.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n")).agg(lowest)
    return best.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def find_phrases(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much its words belong together.

    ``documents`` needs text and lang. Texts (A-Z in lower case; null: empty) are cut at ``.,;:!?``
    and line ends into pieces, and those at spaces and tabs into words. A phrase has 2 to LONGEST words of one
    piece and occurs at least ``least`` times. Cutting it in two gives the score floor(1000 * a * n / (l * r)) from
    its count a, the counts l and r of both parts and the n words of the language; the lowest cut counts. Phrases that always
    stand inside a longer one are dropped. Returns lang (``und`` for null), rank, phrase, a, l, r, n and
    score, by score and a, highest first, then by phrase. An empty table gives no rows; repeated rows
    count each.

    Words are told apart by 64-bit hashes: all else is exact.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = kept(counted_words(texts).where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    # Rarity goes up by one for every fifth of a doubling, so a language has few hundred steps at most.
    words = counted.where("word is not null").withColumn("rarity", F.floor(5 * F.log2("n")).cast("int"))
    words = kept(words.withColumn("phrase", F.expr("unhex(lpad(hex(key), 16, '0'))")), "frequent-words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    steps = words.groupBy("lang", "rarity").agg(F.sum("n").alias("n"), F.min("n").alias("least")).join(totals, "lang")
    rising = Window.partitionBy("lang").orderBy("rarity")
    steps = steps.withColumn("before", F.sum("n").over(rising) - F.col("n")).withColumn("next", F.lead("least").over(rising))
    steps = kept(steps, "rarity-steps")
    spark, reach, settled = documents.sparkSession, REACH, []
    frequent = spark.sparkContext.broadcast(bit_set(words))
    while True:
        # The last step that starts within reach; ``next`` is the count of the rarest word beyond it.
        inside = F.col("before") <= F.greatest(F.col("total") * reach, F.lit(WORDS_AT_ONCE))
        languages = kept(steps.where(inside).groupBy("lang", "total").agg(F.max(F.struct("rarity", "next")).alias("edge")), "frontier")
        languages = languages.select("lang", "total", F.col("edge.rarity").alias("reached"), "edge.next")
        near = words.join(languages, "lang").where("rarity <= reached")
        frontier = spark.sparkContext.broadcast(bit_set(near))
        pairs = spark.sparkContext.broadcast(bit_set(counted_pairs(texts, frequent, frontier).where(F.col("n") >= least)))
        counts = kept(counted_phrases(texts, frequent, frontier, pairs).where(F.col("n") >= least), "phrase-counts")
        by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
        found = kept(scored(counts, words, languages).withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top), "best-phrases")
        lists = found.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("last"))
        bound = F.expr("(cast(1000 as decimal(19,0)) * total) div next")
        done = F.col("next").isNull() | ((F.coalesce("found", F.lit(0)) >= top) & (F.col("last") > bound))
        unsettled = kept(languages.join(lists, "lang", "left").where(~F.coalesce(done, F.lit(False))).select("lang"), "unsettled-languages")
        settled.append(found.join(unsettled, "lang", "left_anti"))
        if unsettled.isEmpty():
            break
        texts, steps, reach = texts.join(unsettled, "lang", "left_semi"), steps.join(unsettled, "lang", "left_semi"), 2 * reach
    best = settled[0]
    for more in settled[1:]:
        best = best.unionByName(more)
    spelled = best.select("lang", "phrase", F.explode(F.expr("sequence(1, octet_length(phrase) div 8)")).alias("at"))
    spelled = spelled.withColumn("one", words_of("phrase", "at", "1")).join(words.select(F.col("phrase").alias("one"), "word"), "one")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = best.join(spelled.groupBy("lang", "phrase").agg(text.alias("text")), ["lang", "phrase"])
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
