"""Star-schema views over the answer fact: topic KPIs, expected score, weak topics, weekly score.

All views group by learner, so every learner is served by one plan. Aggregation happens before
the topic dimension joins in wherever the formula allows it, so the join sees one row per
learner and topic instead of one per answer. Spark broadcasts the topic dimension while its size
in bytes allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastery.functions.rounding import round_half_away
from mastery.operators.mart import DEFAULT_AS_OF, as_of_literal

TOPIC_ATTRS = ("major_category", "minor_category", "weight", "target_pass_rate")
PERF_DAYS = 30
MIN_ATTEMPTS = 5
CV_LIMIT = 0.5


def topics_side(dim_topic: DataFrame) -> DataFrame:
    return dim_topic.select("topic_id", *TOPIC_ATTRS)


def with_topics(fact: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Inner star join adding categories, weight and target; unknown topics drop out."""
    return fact.join(topics_side(dim_topic), "topic_id", "inner").select(
        *fact.columns, *TOPIC_ATTRS
    )


def clean_answers(fact: DataFrame, user: str | None = None) -> DataFrame:
    """Non-outlier answers over all history (unknown topics kept), optionally for one learner."""
    out = fact.where(~F.col("time_outlier_flag"))
    if user is not None:
        out = out.where(F.col("user_id_hash") == F.lit(user))
    return out.select("answer_id", "user_id_hash", "topic_id", "time_sec", "is_correct")


def recent_facts(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = PERF_DAYS) -> DataFrame:
    """Facts answered at or after as_of - days (no upper bound).

    The matching ``date_id`` bound is added as well, so a fact stored partitioned by date_id
    (the UTC date of answered_at) is pruned at the scan.
    """
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return fact.where((F.col("date_id") >= F.to_date(cutoff)) & (F.col("answered_at") >= cutoff))


def topic_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, correct answers, accuracy, mean, sample SD and CV of time_sec per ``keys``."""
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_attempt"),
        F.count_if(F.col("is_correct")).alias("n_correct"),
        F.avg("time_sec").alias("mean_time_sec"),
        F.stddev_samp("time_sec").alias("sd_time_sec"),
    )
    return agg.select(
        *keys,
        "n_attempt",
        "n_correct",
        (F.col("n_correct") / F.col("n_attempt")).alias("accuracy"),
        "mean_time_sec",
        "sd_time_sec",
        F.try_divide(F.col("sd_time_sec"), F.col("mean_time_sec")).alias("cv_time"),
    )


def topic_perf(fact: DataFrame, dim_topic: DataFrame, as_of=DEFAULT_AS_OF, days: int = PERF_DAYS) -> DataFrame:
    """Per learner and known topic over the last ``days``: attempts, accuracy, time mean/SD/CV.

    Outliers are left out of every measure. Nothing is rounded.
    """
    rows = recent_facts(fact, as_of, days).where(~F.col("time_outlier_flag"))
    stats = topic_stats(rows, ["user_id_hash", "topic_id"])
    joined = stats.join(topics_side(dim_topic), "topic_id", "inner")
    return joined.select(
        "user_id_hash", "topic_id", *TOPIC_ATTRS, "n_attempt", "n_correct", "accuracy",
        "mean_time_sec", "sd_time_sec", "cv_time",
    )


def expected_score(perf: DataFrame) -> DataFrame:
    """Weight-averaged accuracy and weighted share of on-target topics per learner, in percent."""
    agg = perf.groupBy("user_id_hash").agg(
        F.sum(F.col("accuracy") * F.col("weight")).alias("_aw"),
        F.sum("weight").alias("_w"),
        F.sum(F.when(F.col("accuracy") >= F.col("target_pass_rate"), F.col("weight")).otherwise(0.0)).alias("_pw"),
        F.sum("n_attempt").alias("total_attempts_30d"),
    )

    def pct(num: str):
        return F.when(F.col("_w") != 0, F.lit(100.0) * F.col(num) / F.col("_w"))

    return agg.select(
        "user_id_hash",
        round_half_away(pct("_aw"), 1).alias("expected_score"),
        round_half_away(pct("_pw"), 1).alias("topic_pass_coverage_pct"),
        F.col("total_attempts_30d").cast("long"),
    )


def weak_topics(perf: DataFrame, min_attempts: int = MIN_ATTEMPTS, cv_limit: float = CV_LIMIT) -> DataFrame:
    """Rounded topic KPIs with ``unstable_flag``: on target but CV above the limit (unrounded)."""
    unstable = F.coalesce(
        (F.col("accuracy") >= F.col("target_pass_rate")) & (F.col("cv_time") > F.lit(cv_limit)),
        F.lit(False),
    )
    return perf.where(F.col("n_attempt") >= min_attempts).select(
        "user_id_hash",
        "topic_id",
        "major_category",
        "minor_category",
        "n_attempt",
        round_half_away("accuracy", 3).alias("accuracy"),
        round_half_away("mean_time_sec", 1).alias("mean_time_sec"),
        round_half_away("sd_time_sec", 1).alias("sd_time_sec"),
        round_half_away("cv_time", 3).alias("cv_time"),
        unstable.alias("unstable_flag"),
    )


def weekly_score(fact: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Percent of topic weight answered correctly per learner and Monday-based week.

    Each attempt counts with its topic's weight; all history; outliers and unknown topics out.
    """
    rows = fact.where(~F.col("time_outlier_flag")).select("user_id_hash", "topic_id", "date_id", "is_correct")
    rows = rows.join(topics_side(dim_topic).select("topic_id", "weight"), "topic_id", "inner")
    agg = rows.groupBy("user_id_hash", F.trunc("date_id", "week").alias("week_start")).agg(
        F.sum(F.when(F.col("is_correct"), F.col("weight")).otherwise(0.0)).alias("_cw"),
        F.sum("weight").alias("_w"),
        F.count(F.lit(1)).alias("n_attempt"),
    )
    score = F.when(F.col("_w") != 0, F.lit(100.0) * F.col("_cw") / F.col("_w"))
    return agg.select(
        "user_id_hash", "week_start",
        round_half_away(score, 1).alias("weekly_expected_score"),
        "n_attempt",
    )


def rank_within_learner(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based rank per learner. Inputs are per (learner, topic), so partitions stay small."""
    w = Window.partitionBy("user_id_hash").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def with_dated_weights(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds to each fact the weight that its topic had on its date_id.

    ``versions`` has dated catalogue entries (topic_id, effective_from, entry_id, weight). An entry holds until the topic's next
    one, and of several with the same date the one published last counts. A topic's entries travel as one list, so each fact joins one
    row by topic_id and picks the latest entry there. Facts from before a topic's first entry drop out, as do unknown topics.
    """
    entries = F.array_sort(F.collect_list(F.struct("effective_from", "entry_id", "weight"))).alias("_entries")
    joined = fact.join(versions.groupBy("topic_id").agg(entries), "topic_id")
    held = F.filter("_entries", lambda entry: entry["effective_from"] <= F.col("date_id"))
    return joined.withColumn("weight", F.try_element_at(held, F.lit(-1))["weight"]).drop("_entries").where(F.col("weight").isNotNull())


def weekly_score_dated(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Weekly score with every attempt weighted by the topic weight valid on its day."""
    rows = fact.where(~F.col("time_outlier_flag")).select("user_id_hash", "topic_id", "date_id", "is_correct")
    rows = with_dated_weights(rows, versions)
    agg = rows.groupBy("user_id_hash", F.trunc("date_id", "week").alias("week_start")).agg(
        F.sum(F.when(F.col("is_correct"), F.col("weight")).otherwise(0.0)).alias("_cw"),
        F.sum("weight").alias("_w"),
        F.count(F.lit(1)).alias("n_attempt"),
    )
    score = F.when(F.col("_w") != 0, F.lit(100.0) * F.col("_cw") / F.col("_w"))
    return agg.select(
        "user_id_hash", "week_start", round_half_away(score, 1).alias("weekly_expected_score"), "n_attempt"
    )
