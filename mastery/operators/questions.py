"""Question-bank operators: pack choices for serving and draw repeatable random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHOICES = ("choice_1", "choice_2", "choice_3", "choice_4", "choice_5")
BANK_COLUMNS = ("id", "context", "question", *CHOICES, "answer", "explanation")


def pack_choices(bank: DataFrame) -> DataFrame:
    """Typed fields with the five choice columns packed, in order, into ``choices``."""
    return bank.select(
        F.col("id").cast("long"),
        "context",
        "question",
        F.array(*[F.col(c) for c in CHOICES]).alias("choices"),
        F.col("answer").cast("long"),
        "explanation",
    )


def sample_questions(bank: DataFrame, n: int = 1, seed: int = 0) -> DataFrame:
    """``n`` distinct bank rows drawn uniformly at random, the same rows for the same seed.

    Each row gets a 64-bit hash of the seed and all its values as a random key; the rows with
    the smallest keys win. The key ignores row order and file layout, and ``orderBy().limit()``
    is planned as a per-partition top-n followed by one small merge.
    """
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in BANK_COLUMNS])
    ordered = bank.select(*BANK_COLUMNS).withColumn("_key", key)
    tie_break = [F.col(c).asc_nulls_first() for c in BANK_COLUMNS]
    picked = ordered.orderBy(F.col("_key"), *tie_break).limit(int(n)).drop("_key")
    return pack_choices(picked)
