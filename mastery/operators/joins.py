"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner", spread_by: str = "answer_id") -> DataFrame:
    """Join ``rows`` to ``groups``, one row per ``keys``, with the rows of each group dealt over SPREAD parts.

    The groups come from an aggregate on the same keys, and Spark can't split a skewed side of such
    a join by itself. Each group row is repeated for every part instead.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    repeated = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_part", part).join(repeated, [*keys, "_part"], how).drop("_part")
