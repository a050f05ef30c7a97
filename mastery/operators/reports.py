"""Dashboard and report operators over the facts: rankings, scopes, activity and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastery.operators.mart import DEFAULT_AS_OF, as_of_literal
from mastery.operators.views import rank_within_learner, recent_facts, topics_side

BINS = 30


def accuracy_cv_points(perf: DataFrame, accuracy_line: float = 0.7, cv_line: float = 0.5) -> DataFrame:
    """Accuracy against timing CV per learner and topic, compared with the target and fixed lines."""
    return perf.select(
        "user_id_hash", "topic_id", "accuracy", "cv_time", "n_attempt",
        (F.col("accuracy") >= F.col("target_pass_rate")).alias("meets_target"),
        (F.col("accuracy") >= F.lit(accuracy_line)).alias("meets_070"),
        F.coalesce(F.col("cv_time") > F.lit(cv_line), F.lit(False)).alias("cv_over_050"),
    )


SCOPES = {"7d": 7, "30d": 30, "all": None}


def filter_scope(fact: DataFrame, dim_topic: DataFrame, as_of=DEFAULT_AS_OF, scope: str = "30d",
                 major_category: str | None = None) -> DataFrame:
    """Facts in a dashboard scope (last 7 days, 30 days or all), optionally one major category."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}")
    days = SCOPES[scope]
    out = fact if days is None else recent_facts(fact, as_of, days)
    if major_category is not None:
        topics = topics_side(dim_topic.where(F.col("major_category") == F.lit(major_category)))
        out = out.join(topics.select("topic_id"), "topic_id", "left_semi")
    return out.select(*fact.columns)


def rank_topic_perf(perf: DataFrame, k: int | None = None) -> DataFrame:
    """Topic KPIs per learner ranked by unrounded CV descending (nulls last, then topic_id)."""
    ranked = rank_within_learner(
        perf.select("user_id_hash", "topic_id", "n_attempt", "accuracy", "mean_time_sec", "cv_time"),
        [F.col("cv_time").desc_nulls_last(), F.col("topic_id").asc()],
    )
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def unstable_topics(weak: DataFrame) -> DataFrame:
    """Flagged topics per learner, ranked by rounded CV descending, then topic_id."""
    flagged = weak.where(F.col("unstable_flag")).select(
        "user_id_hash", "topic_id", "major_category", "minor_category", "n_attempt", "accuracy", "cv_time"
    )
    return rank_within_learner(flagged, [F.col("cv_time").desc_nulls_last(), F.col("topic_id").asc()])


def top_weak_topics(weak: DataFrame, k: int = 10) -> DataFrame:
    """Each learner's ``k`` topics with the highest rounded CV, flagged or not."""
    ranked = rank_within_learner(
        weak.select("user_id_hash", "topic_id", "n_attempt", "accuracy", "cv_time", "unstable_flag"),
        [F.col("cv_time").desc_nulls_last(), F.col("topic_id").asc()],
    )
    return ranked.where(F.col("rank") <= k)


def daily_attempts(fact: DataFrame) -> DataFrame:
    """Answers per learner per UTC day (all facts, outliers included)."""
    return fact.groupBy("user_id_hash", "date_id").agg(F.count(F.lit(1)).alias("n_attempt"))


def cumulative_attempts(daily: DataFrame) -> DataFrame:
    """Running total of daily attempts per learner, over the days they answered."""
    w = Window.partitionBy("user_id_hash").orderBy("date_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "user_id_hash", "date_id", "n_attempt",
        F.sum("n_attempt").over(w).cast("long").alias("cumulative_attempts"),
    )


def shakyo_trend(fact_shakyo: DataFrame) -> DataFrame:
    """Drills, repetitions and recorded duration per learner per day."""
    return fact_shakyo.groupBy("user_id_hash", "date_id").agg(
        F.count(F.lit(1)).alias("n_drills"),
        F.sum("repetition_count").cast("long").alias("total_repetitions"),
        F.sum("duration_sec").cast("long").alias("total_duration_sec"),
    )


def shakyo_vs_cv(perf: DataFrame, fact_shakyo: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Each learner-topic's timing CV beside its drill count and repetitions over the window.

    Drills are aggregated per (learner, topic) before the join, so the join is one row per key
    on each side.
    """
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    drills = (
        fact_shakyo.where((F.col("date_id") >= F.to_date(cutoff)) & (F.col("executed_at") >= cutoff))
        .groupBy("user_id_hash", "topic_id")
        .agg(F.count(F.lit(1)).alias("n_drills"), F.sum("repetition_count").alias("drill_repetitions"))
    )
    joined = perf.select("user_id_hash", "topic_id", "n_attempt", "accuracy", "cv_time").join(
        drills, ["user_id_hash", "topic_id"], "left"
    )
    return joined.select(
        "user_id_hash", "topic_id", "n_attempt", "accuracy", "cv_time",
        F.coalesce(F.col("n_drills"), F.lit(0)).cast("long").alias("n_drills"),
        F.coalesce(F.col("drill_repetitions"), F.lit(0)).cast("long").alias("drill_repetitions"),
    )


def accuracy_by_confidence(fact: DataFrame) -> DataFrame:
    """Accuracy and mean time per learner and self-rated confidence (null is its own level)."""
    agg = fact.where(~F.col("time_outlier_flag")).groupBy("user_id_hash", "confidence").agg(
        F.count(F.lit(1)).alias("n_attempt"),
        F.count_if(F.col("is_correct")).alias("n_correct"),
        F.avg("time_sec").alias("mean_time_sec"),
    )
    return agg.select(
        "user_id_hash", "confidence", "n_attempt", "n_correct",
        (F.col("n_correct") / F.col("n_attempt")).alias("accuracy"), "mean_time_sec",
    )


def days_until_exam(dim_date: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The calendar row of the UTC date of ``as_of``: today's exam countdown."""
    return dim_date.where(F.col("date_id") == F.to_date(as_of_literal(as_of))).select(
        "date_id", "days_until_exam"
    )


def _histogram(counts: DataFrame, value: str, bins: int, exact_integer: bool) -> DataFrame:
    """Equal-width histogram per learner from per-(learner, value) counts, empty bins as 0.

    ``counts`` has one row per learner and distinct value, so the work after the first
    aggregation is bounded by the number of distinct values, not by the number of answers.
    """
    rng = counts.groupBy("user_id_hash").agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    constant = F.col("_min") == F.col("_max")
    rng = rng.select(
        "user_id_hash", "_min", "_max",
        F.when(constant, F.col("_min") - 0.5).otherwise(F.col("_min")).cast("double").alias("lo"),
        F.when(constant, F.col("_max") + 0.5).otherwise(F.col("_max")).cast("double").alias("hi"),
    )
    joined = counts.join(rng, "user_id_hash")
    if exact_integer:
        # Integer values: 2 * bins * (v - lo) / (2 * (hi - lo)) with every term an integer.
        num = F.lit(2 * bins) * (F.col(value) - F.col("_min")) + F.when(constant, F.lit(bins)).otherwise(0)
        den = F.when(constant, F.lit(2)).otherwise(F.lit(2) * (F.col("_max") - F.col("_min")))
        raw_bin = F.lit(1) + F.floor(num.cast("long") / den.cast("long"))
    else:
        raw_bin = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo")))
    binned = joined.select(
        "user_id_hash", F.least(F.lit(bins), raw_bin.cast("long")).alias("bin"), "c"
    ).groupBy("user_id_hash", "bin").agg(F.sum("c").alias("n"))
    grid = rng.select("user_id_hash", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("long"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(binned, ["user_id_hash", "bin"], "left").select(
        "user_id_hash", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def time_histogram(clean: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins of answer time per learner; the maximum lands in the last bin."""
    counts = clean.groupBy("user_id_hash", "time_sec").agg(F.count(F.lit(1)).alias("c"))
    return _histogram(counts, "time_sec", bins, exact_integer=True)


def log_time_histogram(clean: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins of ln(time_sec) per learner, positive times only."""
    counts = (
        clean.where(F.col("time_sec") > 0)
        .groupBy("user_id_hash", "time_sec")
        .agg(F.count(F.lit(1)).alias("c"))
        .select("user_id_hash", F.ln(F.col("time_sec")).alias("v"), "c")
    )
    return _histogram(counts, "v", bins, exact_integer=False)


def session_summary(fact: DataFrame) -> DataFrame:
    """Per learner and client session: answers, correct answers, accuracy and time span.

    Answers without a session label are left out; outliers count, since they are real attempts.
    """
    agg = fact.where(F.col("session_id").isNotNull()).groupBy("user_id_hash", "session_id").agg(
        F.count(F.lit(1)).alias("n_attempt"),
        F.count_if(F.col("is_correct")).alias("n_correct"),
        F.min("answered_at").alias("first_answered_at"),
        F.max("answered_at").alias("last_answered_at"),
        F.sum("time_sec").alias("total_time_sec"),
    )
    return agg.select(
        "user_id_hash", "session_id", "n_attempt", "n_correct",
        (F.col("n_correct") / F.col("n_attempt")).alias("accuracy"),
        "first_answered_at", "last_answered_at",
        F.col("total_time_sec").cast("long").alias("total_time_sec"),
    )


def recall_by_gap(fact: DataFrame) -> DataFrame:
    """Accuracy per learner by days since the learner's previous answer on the same topic, outliers left out.

    The previous answer is the latest with a strictly earlier time, so of a topic's answers on one
    day only those at the day's first instant look back to an earlier day. One row per learner,
    topic and day is therefore enough for the window, however many answers a learner gives.
    """
    topic = ["user_id_hash", "topic_id"]
    sums = lambda n, correct: F.struct(n.alias("n"), correct.alias("correct"))
    instants = fact.where("not time_outlier_flag").groupBy(*topic, "answered_at").agg(
        F.count("*").alias("n"), F.count_if("is_correct").alias("correct")
    )
    days = instants.groupBy(*topic, F.to_date("answered_at").alias("day")).agg(
        sums(F.sum("n"), F.sum("correct")).alias("all"),
        F.min_by(F.struct("n", "correct"), "answered_at").alias("first"),
    )
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(*topic).orderBy("day")))
    later = F.struct(F.lit(0).alias("gap_days"), (F.col("all.n") - F.col("first.n")).alias("n"),
                     (F.col("all.correct") - F.col("first.correct")).alias("correct"))
    first = F.struct(F.col("gap").alias("gap_days"), F.col("first.n").alias("n"), F.col("first.correct").alias("correct"))
    found = days.withColumn("gap", gap).select("user_id_hash", F.inline(F.array(later, first)))
    found = found.where("gap_days is not null and n > 0").groupBy("user_id_hash", F.col("gap_days").cast("long").alias("gap_days"))
    found = found.agg(F.sum("n").alias("n_answers"), F.sum("correct").alias("n_correct"))
    return found.withColumn("accuracy", F.col("n_correct") / F.col("n_answers"))
