"""Exact nearest vectors by inner product, in three phases under one cutoff per query.

Vectors lie in blocks. First every block scores the queries against a few of its vectors, and the
lists together give each query a cutoff: its k-th best score so far, which its true k-th best can't
be below. The cutoffs then go to all blocks, and each returns the vectors that reach them, few
more than needed. Last, these entries are ranked, which settles every place exactly.

Blocks travel in stripes: each task multiplies one stripe of queries with one of vectors, so that a block is sent
once for each opposite stripe, and a task holds no more than two stripes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.tables import kept

QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
STRIPE = 1 << 23  # components in a stripe
LEAST_STRIPES = 16  # of vectors, if they have as many blocks, so that small tables keep several tasks busy
LISTS_AT_ONCE = 64
KINDS = {1: np.int8, 2: np.int16, 8: np.float64}


def matrix(packed: bytes, rows: int, width: int = 8) -> np.ndarray:
    return np.frombuffer(packed, KINDS[width]).reshape(rows, -1)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first of equal ones."""
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > last)
        return np.concatenate([above, np.flatnonzero(scores == last)[: k - len(above)]])
    return np.arange(len(scores))


def blocks_of(vectors: DataFrame, blocks: int) -> DataFrame:
    """Vectors packed into ``blocks`` by a hash: block, dims, ids (ascending) and matrix, whose numbers have ``width`` bytes."""
    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        codes = np.stack(part["codes"].to_numpy()).astype(np.float64)
        width = next((w for w in (1, 2) if -(1 << 8 * w - 1) <= codes.min() and codes.max() < 1 << 8 * w - 1), 8)
        packed = codes.astype(KINDS[width]).tobytes()
        return pd.DataFrame({"block": [key[0]], "dims": [key[1]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "width": [width], "matrix": [packed]})

    groups = numbered.withColumn("dims", F.size("codes")).groupBy("block", "dims")
    return groups.applyInPandas(pack, "block long, dims int, ids binary, width int, matrix binary")


def products(asked: tuple, block: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a block of queries and of one of vectors, and their scores; a query's own row has none."""
    asking, ids = np.frombuffer(asked.ids, np.int64), np.frombuffer(block.ids, np.int64)
    # Sums of fewer than 1024 products of single bytes stay below 2**24, up to which 32 bits are exact.
    kind = np.float32 if asked.width == block.width == 1 and asked.dims < 1024 else np.float64
    scores = matrix(asked.matrix, len(asking), asked.width).astype(kind) @ matrix(block.matrix, len(ids), block.width).astype(kind).T
    for own in np.flatnonzero(np.isin(asking, ids)):
        scores[own, ids == asking[own]] = -np.inf
    return asking, ids, scores


def best_of_each(entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of every row of queries (``q``), equal ones by the smaller vec_id."""
    ordered = entries.iloc[np.lexsort((entries["vec_id"], -entries["score"], entries["q"]))]
    return ordered[ordered.groupby("q").cumcount() < k]


def best_lists(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` best scores per query of LISTS_AT_ONCE neighbouring lists each: (q_block, dims, part, scores, n), with part counted anew."""

    def merge(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        scores = np.concatenate([matrix(s, n) for s, n in zip(lists["scores"], lists["n"], strict=True)], axis=1)
        top = -np.partition(-scores, min(k, scores.shape[1]) - 1)[:, :k]
        return pd.DataFrame({"q_block": [key[0]], "dims": [key[1]], "part": [key[2]], "scores": [top.tobytes()], "n": [len(top)]})

    groups = lists.withColumn("part", F.floor(F.col("part") / LISTS_AT_ONCE)).groupBy("q_block", "dims", "part")
    return groups.applyInPandas(merge, "q_block long, dims int, part long, scores binary, n long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, sample: int = 256) -> DataFrame:
    """The ``k`` best vectors for every query row: query_id, rank from 1, vec_id and score.

    ``vectors`` needs vec_id (whole numbers) and embedding. A component x counts as floor(scale * x),
    so scores are whole numbers; they are exact while below 2**53. A query's own row is no candidate. Equal scores
    go by the smaller vec_id. Vectors that are null, empty or hold a null or non-finite component take no part, and
    vectors of different lengths never meet. Where a vec_id occurs twice, no row of it answers it.
    A query with fewer than ``k`` candidates gets all.
    """
    whole = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    coded = kept(vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes"), is_query.alias("asks")), "vector-codes")
    rows, questions, size, asked_size = coded.agg(
        F.count("*"), F.count_if("asks"), F.sum(F.size("codes")), F.sum(F.when(F.col("asks"), F.size("codes")))
    ).first()
    v_blocks, q_blocks = max(1, -(-rows // VECTOR_BLOCK)), max(1, -(-questions // QUERY_BLOCK))
    v_stripes = min(v_blocks, max(LEAST_STRIPES, -(-(size or 0) // STRIPE)))
    q_stripes = min(q_blocks, max(1, -(-(asked_size or 0) // STRIPE)))
    stored, asked = kept(blocks_of(coded, v_blocks), "vector-blocks"), kept(blocks_of(coded.where("asks"), q_blocks), "query-blocks")

    def met(asked: DataFrame, stored: DataFrame, score: Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """``score`` of every stripe of queries with every stripe of vectors."""
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        asked = asked.withColumn("q_stripe", F.col("block") % q_stripes).withColumn("v_stripe", each(v_stripes))
        stored = stored.withColumn("v_stripe", F.col("block") % v_stripes).withColumn("q_stripe", each(q_stripes))
        cell = ["dims", "q_stripe", "v_stripe"]
        return asked.groupBy(cell).cogroup(stored.groupBy(cell)).applyInPandas(score, schema)

    def first_scores(cell: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        for questions in asked.itertuples() if len(stored) else ():
            top = np.zeros((len(questions.ids) // 8, 0))
            for block in stored.itertuples():
                top = np.concatenate([top, products(questions, block)[2]], axis=1)
                top = -np.partition(-top, min(k, top.shape[1]) - 1)[:, :k]
            found.append((questions.block, cell[0], cell[2], top.astype(np.float64).tobytes(), len(top)))
        return pd.DataFrame(found, columns=["q_block", "dims", "part", "scores", "n"])

    def cut_off(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left in batch.itertuples():
                scores = matrix(left.scores, left.n)
                cut = scores.min(1) if scores.shape[1] >= k else np.full(len(scores), -np.inf)
                yield pd.DataFrame({"block": [left.q_block], "dims": [left.dims], "cutoffs": [cut.tobytes()]})

    heads = stored.withColumn("ids", F.substring("ids", 1, 8 * sample)).withColumn("matrix", F.substring("matrix", F.lit(1), F.col("dims") * F.col("width") * sample))
    lists, parts = best_lists(met(asked, heads, first_scores, "q_block long, dims int, part long, scores binary, n long"), k), -(-v_stripes // LISTS_AT_ONCE)
    while parts > 1:
        lists, parts = best_lists(lists, k), -(-parts // LISTS_AT_ONCE)
    cutoffs = kept(lists.mapInPandas(cut_off, "block long, dims int, cutoffs binary"), "vector-cutoffs")

    def enough(cell: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for questions in asked.itertuples():
            entries = []
            for block in stored.itertuples():
                asking, ids, scores = products(questions, block)
                # Rounded to the type of the scores, a cutoff still lies on the same side of each.
                reached = scores >= np.maximum(np.frombuffer(questions.cutoffs), np.finfo(np.float32).min).astype(scores.dtype)[:, None]
                # Where many equal vectors reach a cutoff, no more than k of one block can count.
                for crowded in np.flatnonzero(reached.sum(1) > k):
                    at = np.flatnonzero(reached[crowded])
                    reached[crowded] = False
                    reached[crowded, at[best(scores[crowded, at], k)]] = True
                q, v = np.nonzero(reached)
                entries.append(pd.DataFrame({"q": q, "query_id": asking[q], "vec_id": ids[v], "score": scores[q, v].astype(np.int64)}))
            if entries:
                found.append(best_of_each(pd.concat(entries), k).drop(columns="q"))
        return pd.concat(found)

    entries = met(asked.join(cutoffs, ["block", "dims"]), stored, enough, "query_id long, vec_id long, score long")
    ranked = entries.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
