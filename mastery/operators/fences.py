"""Answer-time fences from counts per time, which merge: new answers only add to what is stored.

Times are whole seconds from 0 to 7200, so a learner and topic have at most 7,201 counts however many
answers they have. Whether a time is an outlier depends on learner, topic and time alone. The few outlying times are
therefore joined to the answers by all three, which spreads even the busiest learner over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["user_id_hash", "topic_id"]


def time_counts(raw: DataFrame) -> DataFrame:
    """How often each answer time occurs per learner and topic: user_id_hash, topic_id, time_sec, n."""
    return raw.groupBy(*GROUP, "time_sec").agg(F.count("*").alias("n"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row per learner, topic and time from the counts of several loads."""
    return counts.groupBy(*GROUP, "time_sec").agg(F.sum("n").alias("n"))


def with_quartiles(counts: DataFrame) -> DataFrame:
    """Adds n_rows, q1 and q3 of the group to merged counts: the smallest times with a quarter (three) of the rows at or below."""
    group = Window.partitionBy(*GROUP)
    rows = counts.withColumn("n_rows", F.sum("n").over(group)).withColumn("_seen", F.sum("n").over(group.orderBy("time_sec")))
    quartile = lambda quarters: F.min(F.when(4 * F.col("_seen") >= quarters * F.col("n_rows"), F.col("time_sec"))).over(group)
    return rows.withColumn("q1", quartile(1)).withColumn("q3", quartile(3)).drop("_seen")


def outlying_times(counts: DataFrame, k: float) -> DataFrame:
    """The learner, topic and time of every merged count outside [q1 - k * IQR, q3 + k * IQR]."""
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    outside = (F.col("time_sec") < F.col("q1") - reach) | (F.col("time_sec") > F.col("q3") + reach)
    return with_quartiles(counts).where(outside).select(*GROUP, "time_sec")


def flag_outlying(rows: DataFrame, outlying: DataFrame) -> DataFrame:
    """Adds time_outlier_flag: whether the row's time is among the outlying ones of its learner and topic."""
    marked = outlying.withColumn("time_outlier_flag", F.lit(True))
    joined = rows.join(marked, [*GROUP, "time_sec"], "left")
    return joined.withColumn("time_outlier_flag", F.coalesce("time_outlier_flag", F.lit(False)))
