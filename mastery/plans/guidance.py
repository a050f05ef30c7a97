"""Guidance for learners and for those who run the course, from the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastery.operators import drivers, guidance, reports, trend
from mastery.plans import analysis
from mastery.plans.context import Tables


def learning_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Do steady timing and copy-out drills explain how accurate learners are a month later?"""
    t = Tables(spark, root)
    return drivers.learning_drivers(drivers.monthly_cases(t.fact_answer, t.fact_shakyo, t.dim_topic))


def pooled_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exam-day forecasts also for learners with few weeks."""
    return trend.pooled_learning_curve(analysis.elapsed_weeks(spark, root))


def review_schedule(spark: SparkSession, root: str) -> DataFrame:
    """When each learner should review each topic."""
    t = Tables(spark, root)
    return guidance.review_schedule(t.fact_answer, reports.recall_by_gap(t.fact_answer), t.dim_topic)


def reweigh_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic weights from what past exams asked."""
    t = Tables(spark, root)
    return guidance.reweigh_topics(t.fact_answer, t.dim_topic)


def community_progress(spark: SparkSession, root: str) -> DataFrame:
    """Where all learners stand, without telling whether any one takes part."""
    return guidance.community_progress(analysis.expected_score(spark, root))


# Reference SQL (DuckDB dialect) for the jobs above; tests compare each job with its statement.

REWEIGH_TOPICS_SQL = """
WITH a AS (SELECT question_id, topic_id, count(*) AS n FROM fact_answer
           WHERE regexp_full_match(question_id, '[0-9]{4}(-[0-9]{2})?-Q[0-9]+') AND topic_id IN (SELECT topic_id FROM dim_topic)
           GROUP BY 1, 2),
o AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY n DESC, topic_id) = 1),
c AS (SELECT d.topic_id, count(o.question_id) AS n_questions, any_value(d.weight) AS old_weight
      FROM dim_topic d LEFT JOIN o ON o.topic_id = d.topic_id GROUP BY 1)
SELECT topic_id, n_questions, old_weight, n_questions / nullif((SELECT max(n_questions) FROM c), 0) AS new_weight FROM c
"""

# The recall curve at a day is the least, over all earlier or equal days, of the highest mean accuracy from there to any later or equal day.
REVIEW_SCHEDULE_SQL = f"""
WITH g AS (SELECT * FROM ({analysis.RECALL_BY_GAP_SQL}) WHERE gap_days >= 1),
c AS (SELECT *, sum(n_answers) OVER w AS n, sum(n_correct) OVER w AS s FROM g WINDOW w AS (PARTITION BY user_id_hash ORDER BY gap_days)),
tops AS (SELECT i.user_id_hash, i.gap_days, a.gap_days AS since, max((b.s - a.s + a.n_correct) / (b.n - a.n + a.n_answers)) AS top
         FROM c i JOIN c a ON a.user_id_hash = i.user_id_hash AND a.gap_days <= i.gap_days
                  JOIN c b ON b.user_id_hash = i.user_id_hash AND b.gap_days >= i.gap_days GROUP BY 1, 2, 3),
curve AS (SELECT user_id_hash, gap_days, min(top) AS value FROM tops GROUP BY 1, 2),
l AS (SELECT f.user_id_hash, f.topic_id, d.target_pass_rate, max(CAST(timezone('UTC', answered_at) AS DATE)) AS last_answered
      FROM fact_answer f JOIN dim_topic d ON d.topic_id = f.topic_id WHERE NOT time_outlier_flag GROUP BY 1, 2, 3),
r AS (SELECT l.user_id_hash, l.topic_id, l.last_answered, coalesce(max(gap_days) FILTER (value >= target_pass_rate - 1e-9), 1) AS review_after_days
      FROM l LEFT JOIN curve ON curve.user_id_hash = l.user_id_hash GROUP BY 1, 2, 3)
SELECT *, last_answered + CAST(review_after_days AS INTEGER) AS due_date FROM r
"""

POOLED_LEARNING_CURVE_SQL = f"""
WITH p AS (SELECT user_id_hash, ln(1 + elapsed_weeks) AS x, weekly_expected_score AS y, week_start - CAST(7 * elapsed_weeks AS INTEGER) AS start
           FROM ({analysis.ELAPSED_WEEKS_SQL}) WHERE weekly_expected_score IS NOT NULL),
f AS (SELECT user_id_hash, count(*) AS n_weeks, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy,
             avg(x) AS mx, avg(y) AS my, min(start) AS start FROM p GROUP BY 1),
b AS (SELECT *, CASE WHEN n_weeks >= 2 THEN sxy / sxx END AS b FROM f),
s AS (SELECT count(*) AS k, sum(syy - b * sxy) / sum(n_weeks - 2) AS s2 FROM b WHERE n_weeks >= 2),
v AS (SELECT b.*, s.k, s.s2 / sxx AS v FROM b, s),
m AS (SELECT sum(b / v) / sum(1 / v) AS m FROM v WHERE n_weeks >= 2),
t AS (SELECT greatest(0, (sum((b - m) ** 2 / v) - count(*) + 1) / (sum(1 / v) - sum(1 / v ** 2) / sum(1 / v))) AS t2 FROM v, m WHERE n_weeks >= 2),
u AS (SELECT sum(b / (v + t2)) / sum(1 / (v + t2)) AS mu, any_value(t2) AS t2 FROM v, t WHERE n_weeks >= 2),
r AS (SELECT v.*, CASE WHEN n_weeks >= 2 THEN (t2 * b + v * mu) / (t2 + v) ELSE mu END AS slope FROM v, u)
SELECT user_id_hash, n_weeks, b AS own_slope, slope, my - slope * mx AS intercept,
       my - slope * mx + slope * ln(1 + date_diff('day', start, DATE '2026-07-31') / 7) AS forecast FROM r
"""
