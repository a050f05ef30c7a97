"""Analysis jobs over the mart: views, reports, variance tests and the exam-day projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.operators import drift, reports, trend, variance, views
from mastery.functions.rounding import round_half_away_sql
from mastery.operators.quality import data_quality_checks as quality_checks
from mastery.plans.context import Tables


def _perf(t: Tables) -> DataFrame:
    return views.topic_perf(t.fact_answer, t.dim_topic)


def _weekly(t: Tables) -> DataFrame:
    return views.weekly_score(t.fact_answer, t.dim_topic)


def _elapsed(t: Tables) -> DataFrame:
    return trend.elapsed_weeks(trend.weekly_series(_weekly(t)))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return variance.sample_counts(Tables(spark, root).fact_answer)


def with_topics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.with_topics(t.fact_answer, t.dim_topic)


def clean_answers(spark: SparkSession, root: str) -> DataFrame:
    return views.clean_answers(Tables(spark, root).fact_answer)


def topic_perf_30d(spark: SparkSession, root: str) -> DataFrame:
    return _perf(Tables(spark, root))


def expected_score(spark: SparkSession, root: str) -> DataFrame:
    return views.expected_score(_perf(Tables(spark, root)))


def weak_topics(spark: SparkSession, root: str) -> DataFrame:
    return views.weak_topics(_perf(Tables(spark, root)))


def weekly_score(spark: SparkSession, root: str) -> DataFrame:
    return _weekly(Tables(spark, root))


def accuracy_cv_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.accuracy_cv_points(_perf(Tables(spark, root)))


def filter_scope(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the last 7 days in the 'Testing' category."""
    t = Tables(spark, root)
    return reports.filter_scope(t.fact_answer, t.dim_topic, scope="7d", major_category="Testing")


def rank_topic_perf(spark: SparkSession, root: str) -> DataFrame:
    return reports.rank_topic_perf(_perf(Tables(spark, root)))


def unstable_topics(spark: SparkSession, root: str) -> DataFrame:
    return reports.unstable_topics(views.weak_topics(_perf(Tables(spark, root))))


def top_weak_topics(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_weak_topics(views.weak_topics(_perf(Tables(spark, root))), k=10)


def daily_attempts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_attempts(Tables(spark, root).fact_answer)


def cumulative_attempts(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_attempts(reports.daily_attempts(Tables(spark, root).fact_answer))


def shakyo_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.shakyo_trend(Tables(spark, root).fact_shakyo)


def shakyo_vs_cv(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.shakyo_vs_cv(_perf(t), t.fact_shakyo)


def accuracy_by_confidence(spark: SparkSession, root: str) -> DataFrame:
    return reports.accuracy_by_confidence(Tables(spark, root).fact_answer)


def recall_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """When should a learner review? Accuracy by days since the topic was last practised."""
    return reports.recall_by_gap(Tables(spark, root).fact_answer)


def time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.time_histogram(views.clean_answers(Tables(spark, root).fact_answer))


def log_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.log_time_histogram(views.clean_answers(Tables(spark, root).fact_answer))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_summary(Tables(spark, root).fact_answer)


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality_checks(t.answer_log, t.fact_answer, t.dim_topic)


def iqr_trim(spark: SparkSession, root: str) -> DataFrame:
    return variance.iqr_trim(views.clean_answers(Tables(spark, root).fact_answer))


def anova_sample(spark: SparkSession, root: str) -> DataFrame:
    return variance.anova_sample(Tables(spark, root).fact_answer)


def levene_test(spark: SparkSession, root: str) -> DataFrame:
    return variance.levene_test(_counts(spark, root))


def one_way_anova(spark: SparkSession, root: str) -> DataFrame:
    return variance.one_way_anova(_counts(spark, root))


def cv_ranking(spark: SparkSession, root: str) -> DataFrame:
    return variance.cv_ranking(_counts(spark, root))


def anova_weak_topics(spark: SparkSession, root: str) -> DataFrame:
    return variance.anova_weak_topics(_counts(spark, root))


def kruskal_wallis_topics(spark: SparkSession, root: str) -> DataFrame:
    return variance.kruskal_wallis(_counts(spark, root))


def log_time_anova(spark: SparkSession, root: str) -> DataFrame:
    return variance.log_time_anova(_counts(spark, root))


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return trend.weekly_series(_weekly(Tables(spark, root)))


def elapsed_weeks(spark: SparkSession, root: str) -> DataFrame:
    return _elapsed(Tables(spark, root))


def score_trend(spark: SparkSession, root: str) -> DataFrame:
    return trend.score_trend(_elapsed(Tables(spark, root)))


def project_score(spark: SparkSession, root: str) -> DataFrame:
    return trend.project_score(_elapsed(Tables(spark, root)))


def score_projection(spark: SparkSession, root: str) -> DataFrame:
    return trend.score_projection(_weekly(Tables(spark, root)))


def log_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    return trend.log_learning_curve(_elapsed(Tables(spark, root)))


def learner_report_of(fact: DataFrame, dim_topic: DataFrame, as_of=None, exam_date=trend.EXAM_DATE) -> DataFrame:
    """One row per learner with a 30-day score: score, coverage, unstable topics, forecast.

    The topic KPIs feed three parts of the report; they are one row per learner and topic, so
    they are materialised once in the checkpoint folder rather than recomputed from the fact.
    """
    perf = views.topic_perf(fact, dim_topic) if as_of is None else views.topic_perf(fact, dim_topic, as_of)
    perf = perf.checkpoint()
    score = views.expected_score(perf)
    weak = views.weak_topics(perf)
    unstable = weak.groupBy("user_id_hash").agg(F.count_if(F.col("unstable_flag")).alias("n_unstable_topics"))
    top = reports.top_weak_topics(weak, k=1).select("user_id_hash", F.col("topic_id").alias("most_unstable_topic"))
    proj = trend.score_projection(views.weekly_score(fact, dim_topic), exam_date).select(
        "user_id_hash", "forecast", "pi_low", "pi_high", "at_risk"
    )
    out = score.join(unstable, "user_id_hash", "left").join(top, "user_id_hash", "left").join(
        proj, "user_id_hash", "left"
    )
    return out.select(
        "user_id_hash", "expected_score", "topic_pass_coverage_pct", "total_attempts_30d",
        F.coalesce(F.col("n_unstable_topics"), F.lit(0)).cast("long").alias("n_unstable_topics"),
        "most_unstable_topic", "forecast", "pi_low", "pi_high", "at_risk",
    )


def learner_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return learner_report_of(t.fact_answer, t.dim_topic)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over tables registered as
# views under their names, with the default as_of 2026-04-01 00:00 UTC. Tests compare each job
# with its statement.

_R = round_half_away_sql
_AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

RECALL_BY_GAP_SQL = """
WITH r AS (SELECT user_id_hash, topic_id, answered_at, is_correct FROM fact_answer WHERE NOT time_outlier_flag),
i AS (SELECT user_id_hash, topic_id, answered_at,
             lag(answered_at) OVER (PARTITION BY user_id_hash, topic_id ORDER BY answered_at) AS previous
      FROM (SELECT DISTINCT user_id_hash, topic_id, answered_at FROM r))
SELECT r.user_id_hash, date_diff('day', CAST(timezone('UTC', previous) AS DATE), CAST(timezone('UTC', r.answered_at) AS DATE)) AS gap_days,
       count(*) AS n_answers, count(*) FILTER (is_correct) AS n_correct,
       count(*) FILTER (is_correct) / count(*) AS accuracy
FROM r JOIN i ON r.user_id_hash = i.user_id_hash AND r.topic_id = i.topic_id AND r.answered_at = i.answered_at
WHERE previous IS NOT NULL GROUP BY 1, 2
"""

TOPIC_PERF_30D_SQL = f"""
WITH s AS (
  SELECT user_id_hash, topic_id, count(*) AS n_attempt,
         count(*) FILTER (WHERE is_correct) AS n_correct,
         avg(time_sec) AS mean_time_sec, stddev_samp(time_sec) AS sd_time_sec
  FROM fact_answer
  WHERE answered_at >= {_AS_OF} - INTERVAL 30 DAY AND NOT time_outlier_flag
  GROUP BY user_id_hash, topic_id)
SELECT s.user_id_hash, s.topic_id, d.major_category, d.minor_category, d.weight, d.target_pass_rate,
       s.n_attempt, s.n_correct, s.n_correct / s.n_attempt AS accuracy, s.mean_time_sec,
       s.sd_time_sec, CASE WHEN s.mean_time_sec <> 0 THEN s.sd_time_sec / s.mean_time_sec END AS cv_time
FROM s JOIN dim_topic d ON s.topic_id = d.topic_id
"""

EXPECTED_SCORE_SQL = f"""
WITH perf AS ({TOPIC_PERF_30D_SQL}),
a AS (
  SELECT user_id_hash, sum(accuracy * weight) AS aw, sum(weight) AS w,
         sum(CASE WHEN accuracy >= target_pass_rate THEN weight ELSE 0 END) AS pw,
         sum(n_attempt) AS n
  FROM perf GROUP BY user_id_hash)
SELECT user_id_hash,
       CASE WHEN w <> 0 THEN {_R('100 * aw / w', 1)} END AS expected_score,
       CASE WHEN w <> 0 THEN {_R('100 * pw / w', 1)} END AS topic_pass_coverage_pct,
       CAST(n AS BIGINT) AS total_attempts_30d
FROM a
"""

WEAK_TOPICS_SQL = f"""
WITH perf AS ({TOPIC_PERF_30D_SQL})
SELECT user_id_hash, topic_id, major_category, minor_category, n_attempt,
       {_R('accuracy', 3)} AS accuracy, {_R('mean_time_sec', 1)} AS mean_time_sec,
       {_R('sd_time_sec', 1)} AS sd_time_sec, {_R('cv_time', 3)} AS cv_time,
       coalesce(accuracy >= target_pass_rate AND cv_time > 0.5, false) AS unstable_flag
FROM perf WHERE n_attempt >= 5
"""

WEEKLY_SCORE_SQL = f"""
WITH a AS (
  SELECT f.user_id_hash, CAST(date_trunc('week', f.date_id) AS DATE) AS week_start,
         sum(CASE WHEN f.is_correct THEN d.weight ELSE 0 END) AS cw, sum(d.weight) AS w,
         count(*) AS n_attempt
  FROM fact_answer f JOIN dim_topic d ON f.topic_id = d.topic_id
  WHERE NOT f.time_outlier_flag
  GROUP BY 1, 2)
SELECT user_id_hash, week_start,
       CASE WHEN w <> 0 THEN {_R('100 * cw / w', 1)} END AS weekly_expected_score, n_attempt
FROM a
"""

WITH_TOPICS_SQL = """
SELECT f.*, d.major_category, d.minor_category, d.weight, d.target_pass_rate
FROM fact_answer f JOIN dim_topic d ON f.topic_id = d.topic_id
"""

CLEAN_ANSWERS_SQL = """
SELECT answer_id, user_id_hash, topic_id, time_sec, is_correct
FROM fact_answer WHERE NOT time_outlier_flag
"""

ACCURACY_CV_POINTS_SQL = f"""
WITH perf AS ({TOPIC_PERF_30D_SQL})
SELECT user_id_hash, topic_id, accuracy, cv_time, n_attempt,
       accuracy >= target_pass_rate AS meets_target, accuracy >= 0.7 AS meets_070,
       coalesce(cv_time > 0.5, false) AS cv_over_050
FROM perf
"""

FILTER_SCOPE_SQL = f"""
SELECT f.* FROM fact_answer f
WHERE f.answered_at >= {_AS_OF} - INTERVAL 7 DAY
  AND f.topic_id IN (SELECT topic_id FROM dim_topic WHERE major_category = 'Testing')
"""

RANK_TOPIC_PERF_SQL = f"""
WITH perf AS ({TOPIC_PERF_30D_SQL})
SELECT user_id_hash, topic_id, n_attempt, accuracy, mean_time_sec, cv_time,
       row_number() OVER (PARTITION BY user_id_hash ORDER BY cv_time DESC NULLS LAST, topic_id) AS rank
FROM perf
"""

UNSTABLE_TOPICS_SQL = f"""
WITH weak AS ({WEAK_TOPICS_SQL})
SELECT user_id_hash, topic_id, major_category, minor_category, n_attempt, accuracy, cv_time,
       row_number() OVER (PARTITION BY user_id_hash ORDER BY cv_time DESC NULLS LAST, topic_id) AS rank
FROM weak WHERE unstable_flag
"""

TOP_WEAK_TOPICS_SQL = f"""
WITH weak AS ({WEAK_TOPICS_SQL}),
r AS (SELECT user_id_hash, topic_id, n_attempt, accuracy, cv_time, unstable_flag,
             row_number() OVER (PARTITION BY user_id_hash ORDER BY cv_time DESC NULLS LAST, topic_id) AS rank
      FROM weak)
SELECT * FROM r WHERE rank <= 10
"""

DAILY_ATTEMPTS_SQL = """
SELECT user_id_hash, date_id, count(*) AS n_attempt FROM fact_answer GROUP BY user_id_hash, date_id
"""

CUMULATIVE_ATTEMPTS_SQL = f"""
WITH d AS ({DAILY_ATTEMPTS_SQL})
SELECT user_id_hash, date_id, n_attempt,
       CAST(sum(n_attempt) OVER (PARTITION BY user_id_hash ORDER BY date_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_attempts
FROM d
"""

SHAKYO_TREND_SQL = """
SELECT user_id_hash, date_id, count(*) AS n_drills,
       CAST(sum(repetition_count) AS BIGINT) AS total_repetitions,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec
FROM fact_shakyo GROUP BY user_id_hash, date_id
"""

SHAKYO_VS_CV_SQL = f"""
WITH perf AS ({TOPIC_PERF_30D_SQL}),
d AS (SELECT user_id_hash, topic_id, count(*) AS n_drills, sum(repetition_count) AS reps
      FROM fact_shakyo WHERE executed_at >= {_AS_OF} - INTERVAL 30 DAY
      GROUP BY user_id_hash, topic_id)
SELECT p.user_id_hash, p.topic_id, p.n_attempt, p.accuracy, p.cv_time,
       CAST(coalesce(d.n_drills, 0) AS BIGINT) AS n_drills,
       CAST(coalesce(d.reps, 0) AS BIGINT) AS drill_repetitions
FROM perf p LEFT JOIN d ON p.user_id_hash = d.user_id_hash AND p.topic_id = d.topic_id
"""

SESSION_SUMMARY_SQL = """
SELECT user_id_hash, session_id, count(*) AS n_attempt, count(*) FILTER (WHERE is_correct) AS n_correct,
       count(*) FILTER (WHERE is_correct) / count(*) AS accuracy, min(answered_at) AS first_answered_at,
       max(answered_at) AS last_answered_at, CAST(sum(time_sec) AS BIGINT) AS total_time_sec
FROM fact_answer WHERE session_id IS NOT NULL GROUP BY user_id_hash, session_id
"""

ACCURACY_BY_CONFIDENCE_SQL = """
SELECT user_id_hash, confidence, count(*) AS n_attempt, count(*) FILTER (WHERE is_correct) AS n_correct,
       count(*) FILTER (WHERE is_correct) / count(*) AS accuracy, avg(time_sec) AS mean_time_sec
FROM fact_answer WHERE NOT time_outlier_flag GROUP BY user_id_hash, confidence
"""

IQR_TRIM_SQL = f"""
WITH c AS ({CLEAN_ANSWERS_SQL}),
q AS (SELECT user_id_hash, topic_id, quantile_cont(time_sec, 0.25) AS q1, quantile_cont(time_sec, 0.75) AS q3
      FROM c GROUP BY user_id_hash, topic_id)
SELECT c.* FROM c JOIN q ON c.user_id_hash = q.user_id_hash AND c.topic_id = q.topic_id
WHERE c.time_sec BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

ANOVA_SAMPLE_SQL = f"""
WITH t AS ({IQR_TRIM_SQL}),
g AS (SELECT user_id_hash, topic_id FROM t GROUP BY user_id_hash, topic_id HAVING count(*) >= 5),
u AS (SELECT user_id_hash FROM g GROUP BY user_id_hash HAVING count(*) >= 2)
SELECT t.* FROM t
WHERE EXISTS (SELECT 1 FROM g JOIN u ON g.user_id_hash = u.user_id_hash
              WHERE g.user_id_hash = t.user_id_hash AND g.topic_id = t.topic_id)
"""

CV_RANKING_SQL = f"""
WITH s AS ({ANOVA_SAMPLE_SQL}),
g AS (SELECT user_id_hash, topic_id, count(*) AS n, avg(time_sec) AS m, stddev_samp(time_sec) AS sd
      FROM s GROUP BY user_id_hash, topic_id),
r AS (SELECT user_id_hash, topic_id, n, {_R('m', 1)} AS mean_sec, {_R('sd', 1)} AS sd_sec,
             CASE WHEN m <> 0 THEN {_R('sd / m', 3)} END AS cv FROM g)
SELECT *, row_number() OVER (PARTITION BY user_id_hash ORDER BY cv DESC NULLS LAST, topic_id) AS rank FROM r
"""

ONE_WAY_ANOVA_STATS_SQL = f"""
WITH s AS ({ANOVA_SAMPLE_SQL}),
g AS (SELECT user_id_hash, topic_id, count(*) AS n, avg(time_sec) AS m, var_samp(time_sec) AS v
      FROM s GROUP BY user_id_hash, topic_id),
gm AS (SELECT *, sum(n * m) OVER (PARTITION BY user_id_hash) / sum(n) OVER (PARTITION BY user_id_hash) AS grand FROM g)
SELECT user_id_hash, count(*) AS n_groups, CAST(sum(n) AS BIGINT) AS n_total,
       sum(n * (m - grand) * (m - grand)) AS ssb, sum((n - 1) * v) AS ssw
FROM gm GROUP BY user_id_hash
"""

WEEKLY_SERIES_SQL = f"""
WITH w AS ({WEEKLY_SCORE_SQL})
SELECT user_id_hash, week_start, weekly_expected_score, n_attempt,
       row_number() OVER (PARTITION BY user_id_hash ORDER BY week_start) AS week_index
FROM w WHERE n_attempt >= 5
"""

ELAPSED_WEEKS_SQL = f"""
WITH s AS ({WEEKLY_SERIES_SQL})
SELECT user_id_hash, week_start, weekly_expected_score,
       CAST(date_diff('day', min(week_start) OVER (PARTITION BY user_id_hash), week_start) / 7 AS BIGINT) AS elapsed_weeks
FROM s
"""

LOG_LEARNING_CURVE_SQL = f"""
WITH e AS ({ELAPSED_WEEKS_SQL}),
a AS (SELECT user_id_hash, count(*) AS n,
             regr_sxx(weekly_expected_score, ln(1 + elapsed_weeks)) AS sxx,
             regr_syy(weekly_expected_score, ln(1 + elapsed_weeks)) AS syy,
             regr_sxy(weekly_expected_score, ln(1 + elapsed_weeks)) AS sxy,
             avg(ln(1 + elapsed_weeks)) AS mx, avg(weekly_expected_score) AS my
      FROM e GROUP BY user_id_hash)
SELECT user_id_hash, n AS n_weeks, sxy / sxx AS slope, my - sxy / sxx * mx AS intercept,
       CASE WHEN syy <> 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM a WHERE n >= 3
"""


def _histogram_sql(values: str) -> str:
    return f"""
WITH v AS ({values}),
r AS (SELECT user_id_hash,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM v GROUP BY user_id_hash),
b AS (SELECT v.user_id_hash, least(30, 1 + CAST(floor(30 * (v.v - r.lo) / (r.hi - r.lo)) AS BIGINT)) AS bin,
             count(*) AS n
      FROM v JOIN r ON v.user_id_hash = r.user_id_hash GROUP BY 1, 2),
grid AS (SELECT r.user_id_hash, r.lo, r.hi, CAST(g.bin AS BIGINT) AS bin
         FROM r CROSS JOIN generate_series(1, 30) AS g(bin))
SELECT grid.user_id_hash, grid.bin,
       grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 30 AS bin_low,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 30 AS bin_high,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN b ON grid.user_id_hash = b.user_id_hash AND grid.bin = b.bin
"""


TIME_HISTOGRAM_SQL = _histogram_sql(
    "SELECT user_id_hash, CAST(time_sec AS DOUBLE) AS v FROM fact_answer WHERE NOT time_outlier_flag"
)
LOG_TIME_HISTOGRAM_SQL = _histogram_sql(
    "SELECT user_id_hash, ln(time_sec) AS v FROM fact_answer WHERE NOT time_outlier_flag AND time_sec > 0"
)


def _quality_sql(table: str, not_null: tuple[str, ...]) -> str:
    parts = [f"SELECT 'null:{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM {table}"
             for c in not_null]
    parts += [
        f"SELECT 'duplicate:answer_id', count(*) - count(DISTINCT answer_id) FROM {table}",
        f"SELECT 'unknown:topic_id', count(*) FILTER (WHERE topic_id IS NULL OR topic_id NOT IN (SELECT topic_id FROM dim_topic)) FROM {table}",
        f"SELECT 'range:time_sec', count(*) FILTER (WHERE time_sec < 0 OR time_sec > 7200) FROM {table}",
        f"SELECT 'range:confidence', count(*) FILTER (WHERE confidence IS NOT NULL AND confidence NOT BETWEEN 1 AND 5) FROM {table}",
        f"SELECT 'accepted:device', count(*) FILTER (WHERE device IS NOT NULL AND device NOT IN ('line_inapp', 'external_browser')) FROM {table}",
    ]
    body = "\nUNION ALL ".join(parts)
    return f"""SELECT '{table}' AS table_name, c.check_name, CAST(c.failing_rows AS BIGINT) AS failing_rows,
       (SELECT count(*) FROM {table}) AS total_rows
FROM ({body}) AS c"""


DATA_QUALITY_CHECKS_SQL = (
    _quality_sql("answer_log", ("answer_id", "user_id_hash", "question_id", "topic_id", "answered_at", "is_correct", "time_sec"))
    + "\nUNION ALL\n"
    + _quality_sql("fact_answer", ("answer_id", "user_id_hash", "question_id", "topic_id", "answered_at", "date_id",
                                   "is_correct", "time_sec", "time_outlier_flag"))
)


def effective_dated_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weekly scores with each answer weighted by the topic weight valid on its day, from the dated catalogue."""
    t = Tables(spark, root)
    return views.weekly_score_dated(t.fact_answer, t.topic_versions)


def backtest_projection(spark: SparkSession, root: str) -> DataFrame:
    """Do the forecasts hold? Their errors on weeks that have passed, by how far ahead they looked."""
    return trend.backtest_projection(_elapsed(Tables(spark, root)))


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    """Does last week's data look like that of the four weeks before?"""
    return drift.column_drift(Tables(spark, root).fact_answer)


def requests_to_scores(spark: SparkSession, root: str) -> DataFrame:
    """Ingest new answer requests, refresh the answer fact, recompute expected scores.

    The raw log and the fact are first copied into partitioned storage in a fresh run folder;
    rejected requests go to its quarantine table.
    """
    from mastery.plans.context import run_dir, salt_of
    from mastery.plans.ingest import ingest_batch
    from mastery.plans.mart import refresh_answers
    from mastery.sources import storage

    t = Tables(spark, root)
    out = run_dir(spark, "requests_to_scores")
    raw_path, fact_path = f"{out}/answer_log", f"{out}/fact_answer"
    t.answer_log.withColumn(storage.LOG_PARTITION, F.to_date("answered_at")).write.partitionBy(
        storage.LOG_PARTITION
    ).parquet(raw_path)
    storage.write_fact(t.fact_answer, fact_path)
    ingest_batch(t.answer_requests, "answer", salt_of(spark), raw_path, f"{out}/quarantine")
    raw = storage.read_raw(spark, raw_path, "answer_log")
    refresh_answers(spark, raw, fact_path)
    fact = storage.read_fact(spark, fact_path, "fact_answer")
    return views.expected_score(views.topic_perf(fact, t.dim_topic))

EFFECTIVE_DATED_WEIGHTS_SQL = f"""
WITH v AS (SELECT topic_id, effective_from, arg_max(weight, entry_id) AS weight FROM topic_versions GROUP BY ALL),
a AS (
  SELECT f.user_id_hash, CAST(date_trunc('week', f.date_id) AS DATE) AS week_start,
         sum(CASE WHEN f.is_correct THEN v.weight ELSE 0 END) AS cw, sum(v.weight) AS w, count(*) AS n_attempt
  FROM (SELECT * FROM fact_answer WHERE NOT time_outlier_flag) f
  ASOF JOIN v ON f.topic_id = v.topic_id AND f.date_id >= v.effective_from
  GROUP BY 1, 2)
SELECT user_id_hash, week_start, CASE WHEN w <> 0 THEN {_R('100 * cw / w', 1)} END AS weekly_expected_score, n_attempt
FROM a
"""

_DRIFT_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS v, {order} AS o, date_id >= DATE '2026-03-25' AS r FROM d"
    for c, order in (("topic_id", 0), ("is_correct", 0), ("time_sec", "time_sec"), ("confidence", "confidence"), ("device", 0))
)

COLUMN_DRIFT_SQL = f"""
WITH d AS (SELECT * FROM fact_answer WHERE date_id >= DATE '2026-02-25' AND date_id < DATE '2026-04-01'),
s AS ({_DRIFT_SHARES_SQL}),
t AS (SELECT column_name, count(*) FILTER (r) AS nr, count(*) FILTER (NOT r) AS nb,
             count(v) FILTER (r) AS kr, count(v) FILTER (NOT r) AS kb FROM s GROUP BY 1),
c AS (SELECT column_name, v, o, count(*) FILTER (r) AS cr, count(*) FILTER (NOT r) AS cb FROM s WHERE v IS NOT NULL GROUP BY ALL),
g AS (SELECT column_name, abs(cr / kr - cb / kb) AS gap,
             abs(sum(cr) OVER w / kr - sum(cb) OVER w / kb) AS step
      FROM c JOIN t USING (column_name) WINDOW w AS (PARTITION BY column_name ORDER BY o)),
h AS (SELECT column_name, CASE WHEN column_name IN ('time_sec', 'confidence') THEN max(step) ELSE sum(gap) / 2 END AS shift FROM g GROUP BY 1)
SELECT column_name, nr AS n_recent, nb AS n_before, (nr - kr) / nr AS null_share_recent, (nb - kb) / nb AS null_share_before, shift
FROM t LEFT JOIN h USING (column_name)
"""

BACKTEST_PROJECTION_SQL = f"""
WITH e AS (SELECT * FROM ({ELAPSED_WEEKS_SQL}) WHERE weekly_expected_score IS NOT NULL),
f AS (SELECT a.user_id_hash, a.elapsed_weeks AS last_x, regr_slope(b.weekly_expected_score, b.elapsed_weeks) AS slope,
             regr_intercept(b.weekly_expected_score, b.elapsed_weeks) AS start
      FROM e a JOIN e b ON a.user_id_hash = b.user_id_hash AND b.elapsed_weeks <= a.elapsed_weeks
      GROUP BY 1, 2 HAVING count(*) >= 3),
p AS (SELECT e.user_id_hash, e.elapsed_weeks - last_x AS horizon_weeks, start + slope * e.elapsed_weeks - e.weekly_expected_score AS error
      FROM f JOIN e ON e.user_id_hash = f.user_id_hash AND e.elapsed_weeks > last_x)
SELECT horizon_weeks, count(*) AS n_forecasts, count(DISTINCT user_id_hash) AS n_learners, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM p GROUP BY 1
"""
