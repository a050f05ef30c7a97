"""Sharding along a Hilbert curve over document metadata.

Each metadata column is cut into a few levels of about equal weight. The cells of that grid are
visited along a Hilbert curve, on which neighbours stay close in every dimension, and the curve is
cut into runs of equal row counts. A shard then covers a narrow range of every column at once, and
a reader can skip it by its minimum and maximum whichever column a filter names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastery.llm.tables import kept

BUCKET_BITS = 6


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells on the Hilbert curve; ``levels`` is (cells, dimensions), each below 2**bits.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the
    highest bit down, Gray-decode across the dimensions, then interleave the bits.
    """
    x = levels.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(dims):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def level_of(rows: DataFrame, column: str, levels: int) -> Column:
    """An expression that cuts ``column`` into up to ``levels`` ranges of values, null lowest.

    Numbers are cut at their quantiles. Names are cut by their distinct values in order. At most
    ``levels`` - 1 cut points reach the driver.
    """
    if dict(rows.dtypes)[column] == "string":
        tile = F.ntile(levels).over(Window.orderBy(column))
        tops = rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn("tile", tile)
        cuts = [r[0] for r in tops.groupBy("tile").agg(F.max(column)).orderBy("tile").select(f"max({column})").collect()][:-1]
    else:
        at = [i / levels for i in range(1, levels)]
        cuts = sorted(set(rows.agg(F.percentile_approx(column, at)).first()[0] or []))
    above = F.lit(0)
    for cut in cuts:
        above = above + F.when(F.col(column) > F.lit(cut), 1).otherwise(0)
    return above


def assign_shards(documents: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "size"), shards: int = 8, bits: int = 4) -> DataFrame:
    """Shard and slot of every document, the shards' row counts at most one apart.

    ``documents`` needs doc_id, text and the named dimensions; ``size`` is the text's UTF-8 bytes
    plus 1. Returns doc_id, size, text_crc32, curve_index, shard and slot, gapless from 0 in each shard.
    Null metadata is the lowest level; a null text counts as empty; repeated rows each get a slot of
    their own; an empty table gives no rows.

    Row numbers along the curve are summed by cell and by range of a hash before any document is
    ordered, so a cell that holds a third of the corpus is still sorted in many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [d for d in dimensions if d != "size"]
    rows = kept(
        documents.select(
            "doc_id", *columns, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64("doc_id").alias("order"),
        ).withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS)),
        "shard-metadata",
    )

    @F.pandas_udf("long")
    def curve(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(hilbert_index(np.stack(part, axis=1), bits))

    placed = rows.withColumn("curve_index", curve(*[level_of(rows, d, 1 << bits).cast("long") for d in dimensions]))
    placed = kept(placed.select("doc_id", "size", "text_crc32", "order", "bucket", "curve_index"), "shard-cells")
    buckets = placed.groupBy("curve_index", "bucket").agg(F.count("*").alias("rows"))
    until = (Window.unboundedPreceding, -1)
    cells = buckets.groupBy("curve_index").agg(F.sum("rows").alias("in_cell"))
    cells = cells.select(
        "curve_index",
        F.coalesce(F.sum("in_cell").over(Window.orderBy("curve_index").rowsBetween(*until)), F.lit(0)).alias("first"),
        F.sum("in_cell").over(Window.partitionBy()).alias("all"),
    )
    in_cell = Window.partitionBy("curve_index").orderBy("bucket").rowsBetween(*until)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("rows").over(in_cell), F.lit(0))).join(cells, "curve_index")
    in_bucket = Window.partitionBy("curve_index", "bucket").orderBy("order", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("nth", F.row_number().over(in_bucket) - 1).join(buckets, ["curve_index", "bucket"])
    ranked = ranked.withColumn("place", F.col("first") + F.col("before") + F.col("nth"))
    ranked = ranked.withColumn("shard", F.expr(f"place * {shards} div all"))
    slot = F.col("place") - F.expr(f"(shard * all + {shards - 1}) div {shards}")
    return ranked.select("doc_id", "size", "text_crc32", "curve_index", F.col("shard").cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(documents: DataFrame, path: str, **options) -> None:
    """Write ``documents``, in which a doc_id is expected once, as one folder of Parquet per shard, in slot order."""
    places = assign_shards(documents, **options).select(F.col("doc_id").alias("__of"), "shard", "slot")
    placed = documents.join(places, F.col("doc_id") == F.col("__of")).drop("__of")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
