"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.session import new_run_dir

# The characters that separate words; a word is a longest run of any others.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

Made = TypeVar("Made")

made_folders: list[str] = []
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back.

    What is read several times is then computed once, and a lost executor costs only a new read.
    The shuffle files that led to the rows are of no more use and are dropped at once. Zstandard takes about half the space that
    Spark's usual compression takes for texts.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, name)
    made_folders.append(folder)
    path = f"{folder}/rows"
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediates_removed(spark: SparkSession, results: int = 1) -> Iterator[None]:
    """Removes at its end what :func:`kept` has stored inside it, but for the last table or ``results`` tables.

    After an error everything stays, for a look at what went wrong. Blocks may lie within each other: the result of an
    inner one is an intermediate table of the outer one.
    """
    first = len(made_folders)
    yield
    for folder in made_folders[first:-results]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    del made_folders[first:-results]


def with_row_keys(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` stored with a unique whole number for each in the column ``key``, whatever their own ids are."""
    return kept(rows.withColumn(key, F.monotonically_increasing_id()), name)


def joined_in_place(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The inner join of ``rows`` with ``found`` by ``key``, without a shuffle of ``rows``.

    ``key`` is a column of :func:`with_row_keys`, each number at most once in ``found``, whose other columns should have few
    distinct values. All tasks get a bitmap of the keys for each of these: about one bit for each row.
    """
    numbered = found.withColumn("__bucket", F.bitmap_bucket_number(key)).repartition("__bucket")
    others = [c for c in found.columns if c != key]
    bitmaps = numbered.groupBy("__bucket", *others).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("__bits"))
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.bit_get(byte, (place % 8).cast("int")) == 1
    return rows.withColumn("__bucket", F.bitmap_bucket_number(key)).join(F.broadcast(bitmaps), "__bucket").where(is_set).drop("__bucket", "__bits")


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pd.DataFrame]:
    """The rows of Arrow batches in order, with about ``size`` bytes of ``text`` at a time (more only for a single text).

    Only one portion at a time is turned into Python strings.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, to - at).to_pandas(integer_object_nulls=True)
            at = to


def made_once(shared: Broadcast, make: Callable[..., Made]) -> Made:
    """``make(*files)`` of a broadcast dictionary with ``files``, made once in each Python worker.

    Workers keep broadcast values from task to task, and with them what such an object has learnt.
    """
    if "made" not in shared.value:
        shared.value["made"] = make(*shared.value["files"])
    return shared.value["made"]
