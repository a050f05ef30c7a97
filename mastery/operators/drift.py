"""Has the data changed? Missing values and distributions of the latest answers against those before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastery.operators.mart import DEFAULT_AS_OF, as_of_literal

# Compared columns, and whether their values have an order.
COLUMNS = {"topic_id": False, "is_correct": False, "time_sec": True, "confidence": True, "device": False}


def column_drift(fact: DataFrame, as_of=DEFAULT_AS_OF, recent_days: int = 7, before_days: int = 28) -> DataFrame:
    """One row per compared column: rows and share of nulls in both periods, and how far the values shifted.

    The recent period ends the day before ``as_of``; the other one ends where it begins. ``shift`` runs from 0 (equal) to
    1 (nothing in common): the largest gap between the cumulative shares of ordered values, else half the summed
    differences of the shares. It is null when a period has no values. Only counts per distinct value are compared.
    """
    today = F.to_date(as_of_literal(as_of))
    recent = F.col("date_id") >= F.date_sub(today, recent_days)
    rows = fact.where((F.col("date_id") < today) & (F.col("date_id") >= F.date_sub(today, recent_days + before_days)))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in COLUMNS])
    counts = rows.select(recent.alias("is_recent"), F.inline(values)).groupBy("column_name", "value")
    counts = counts.agg(F.count_if("is_recent").alias("recent"), F.count_if(~F.col("is_recent")).alias("before"))
    known = F.col("value").isNotNull()
    sums = [F.sum(p).alias(f"n_{p}") for p in ("recent", "before")] + [F.coalesce(F.sum(F.when(known, F.col(p))), F.lit(0)).alias(f"known_{p}") for p in ("recent", "before")]
    totals = counts.groupBy("column_name").agg(*sums)
    shares = counts.where(known).join(totals, "column_name")
    gap = lambda recent, before: F.abs(F.try_divide(recent, F.col("known_recent")) - F.try_divide(before, F.col("known_before")))
    ordered = F.col("column_name").isin([c for c, has_order in COLUMNS.items() if has_order])
    rising = Window.partitionBy("column_name").orderBy(F.col("value").cast("long"))  # few values: seconds up to two hours, and confidence
    steps = shares.where(ordered).withColumn("gap", gap(F.sum("recent").over(rising), F.sum("before").over(rising)))
    shifts = steps.groupBy("column_name").agg(F.max("gap").alias("shift")).unionByName(
        shares.where(~ordered).groupBy("column_name").agg((F.sum(gap(F.col("recent"), F.col("before"))) / 2).alias("shift"))
    )
    every = fact.sparkSession.createDataFrame([(c,) for c in COLUMNS], "column_name string")
    found = every.join(totals, "column_name", "left").join(shifts, "column_name", "left")
    count = lambda p: F.coalesce(f"n_{p}", F.lit(0)).cast("long").alias(f"n_{p}")
    nulls = lambda p: F.try_divide(F.col(f"n_{p}") - F.col(f"known_{p}"), F.col(f"n_{p}")).alias(f"null_share_{p}")
    return found.select("column_name", count("recent"), count("before"), nulls("recent"), nulls("before"), "shift")
