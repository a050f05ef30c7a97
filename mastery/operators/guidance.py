"""What learners are told about the way ahead: when to review, what the exam asks for, and where others stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An exam question of a past year: the year, perhaps the month, and the question's number.
PAST_PAPER = r"\A[0-9]{4}(-[0-9]{2})?-Q[0-9]+\z"


def review_schedule(fact: DataFrame, recall: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """When each learner should review each topic that they have answered, by how long their own recall has lasted.

    ``recall`` has the rows of :func:`mastery.operators.reports.recall_by_gap`. A learner's recall
    curve is the one that fits their accuracies best and never rises with the days between answers; a
    topic is due after the most days for which the curve still reaches the topic's target, or after one.

    The curve itself need not be built: it reaches a target up to the very day until which the
    learner's correct answers exceed that share of all answers by most.
    """
    so_far = Window.partitionBy("user_id_hash").orderBy("gap_days")
    sums = recall.where("gap_days >= 1").select(
        "user_id_hash", "gap_days", F.sum("n_answers").over(so_far).alias("n"), F.sum("n_correct").over(so_far).alias("correct")
    )
    curves = sums.groupBy("user_id_hash").agg(F.collect_list(F.struct("gap_days", "n", "correct")).alias("curve"))
    last = fact.where("not time_outlier_flag").groupBy("user_id_hash", "topic_id").agg(F.max(F.to_date("answered_at")).alias("last_answered"))
    rows = last.join(dim_topic.select("topic_id", "target_pass_rate"), "topic_id").join(curves, "user_id_hash", "left")
    # A curve that misses the target by a rounding error reaches it.
    best = F.expr("array_max(transform(curve, c -> struct(c.correct - (target_pass_rate - 1e-9) * c.n as ahead, c.gap_days as days)))")
    rows = rows.withColumn("best", best).withColumn("review_after_days", F.when(F.col("best.ahead") >= 0, F.col("best.days")).otherwise(1).cast("long"))
    return rows.select(
        "user_id_hash", "topic_id", "last_answered", "review_after_days", F.date_add("last_answered", F.col("review_after_days").cast("int")).alias("due_date")
    )


def reweigh_topics(fact: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Exam weight of every topic by its number of past-paper questions, the largest being 1, beside its present weight.

    A question counts once, for the known topic that most of its answers carry (the smallest on a tie).
    Without any past-paper question all new weights are null.
    """
    asked = fact.where(F.col("question_id").rlike(PAST_PAPER)).groupBy("question_id", "topic_id").agg(F.count("*").alias("n"))
    asked = asked.join(dim_topic.select("topic_id"), "topic_id", "left_semi")
    owners = asked.groupBy("question_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "topic_id")).alias("first"))
    counts = owners.groupBy(F.col("first.topic_id").alias("topic_id")).agg(F.count("*").alias("asked"))
    rows = dim_topic.select("topic_id", F.col("weight").alias("old_weight")).join(counts, "topic_id", "left")
    rows = rows.withColumn("n_questions", F.coalesce("asked", F.lit(0)).cast("long"))
    new = F.try_divide(F.col("n_questions"), F.max("n_questions").over(Window.partitionBy()))  # one row per topic
    return rows.select("topic_id", "n_questions", "old_weight", new.alias("new_weight"))


def community_progress(scores: DataFrame, epsilon: float = 1.0) -> DataFrame:
    """How many learners stand in each band of ten points of expected score, with noise that hides any single one.

    ``scores`` has one row per learner. Laplace noise of scale 1 / ``epsilon`` makes every output nearly as likely
    with a learner as without. It is drawn anew for each band and call, and left as it is: unrounded,
    perhaps negative. Learners without a score count nowhere.
    """
    band = F.least(F.floor(F.col("expected_score") / 10), F.lit(9)) * 10
    counts = scores.where("expected_score is not null").groupBy(band.alias("band_start")).agg(F.count("*").alias("n"))
    bands = scores.sparkSession.range(0, 100, 10, 1).withColumnRenamed("id", "band_start")
    # The difference of two exponential variables; 1 - rand() is never 0.
    noise = (F.log(1 - F.rand()) - F.log(1 - F.rand())) / F.lit(float(epsilon))
    return bands.join(counts, "band_start", "left").select("band_start", (F.coalesce("n", F.lit(0)) + noise).alias("n_learners"))
