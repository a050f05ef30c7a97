"""Raw-to-mart jobs: lookback, dedup, fences, outlier flags, fact merges and the hourly refresh."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mastery.operators import mart as ops
from mastery.operators.mart import ANSWER_FACT_COLUMNS, ANSWER_UPDATED_COLUMNS, DEFAULT_AS_OF, DEFAULT_DAYS
from mastery.plans.context import Tables, run_dir
from mastery.sources import storage


def lookback(spark: SparkSession, root: str) -> DataFrame:
    """Raw answers inside the 7-day lookback of the default as_of, with date_id."""
    return ops.lookback(Tables(spark, root).answer_log)


def dedup_latest_answers(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_latest_answers(Tables(spark, root).answer_log)


def dedup_latest_shakyo(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_latest_shakyo(Tables(spark, root).shakyo_log)


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    return ops.iqr_fences(Tables(spark, root).answer_log)


def iqr_fences_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.iqr_fences_approx(Tables(spark, root).answer_log)


def fences_min_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.fences_min_count(Tables(spark, root).answer_log, min_rows=10)


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_outliers(Tables(spark, root).answer_log)


def flag_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_outliers_approx(Tables(spark, root).answer_log)


def merge_fact_answer(spark: SparkSession, root: str) -> DataFrame:
    """The answer fact after upserting the flagged lookback (returned, not written)."""
    t = Tables(spark, root)
    return ops.merge_fact_answer(t.fact_answer, ops.flag_outliers(t.answer_log))


def merge_fact_shakyo(spark: SparkSession, root: str) -> DataFrame:
    """The drill fact after inserting drills first seen in the lookback (returned, not written)."""
    t = Tables(spark, root)
    return ops.merge_fact_shakyo(t.fact_shakyo, ops.shakyo_source(t.shakyo_log))


def write_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the answer fact partitioned by date_id and clustered by learner and topic.

    Returns the table as read back.
    """
    path = f"{run_dir(spark, 'write_fact')}/fact_answer"
    fact = Tables(spark, root).fact_answer
    storage.write_fact(fact, path)
    return storage.read_fact(spark, path, "fact_answer")


def _is_change() -> F.Column:
    """An insert, or a match that changes one of the updatable columns."""
    differs = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in ANSWER_UPDATED_COLUMNS],
    )
    return F.col("_t_date").isNull() | differs


@contextmanager
def _of_known_size(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once and cached, so that the planner knows their size in bytes.

    A small lookback is then shipped to the stored fact, which need not be shuffled to find the
    rows that it already holds.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def refresh_answers(spark: SparkSession, raw: DataFrame, fact_path: str, as_of=DEFAULT_AS_OF,
                    days: int | None = DEFAULT_DAYS, counts: DataFrame | None = None) -> list[Row]:
    """Upsert the flagged lookback into the stored answer fact, rewriting touched partitions only.

    A partition is touched when it gains a row or one of its rows changes value. The touched
    dates are bounded by the calendar (the lookback's dates plus the stored dates of resent
    answers), so they are collected and used to prune the partitions that are read and
    rewritten. Returns (date_id, inserted, changed) for each; an empty list means nothing changed.
    With stored ``counts`` of answer times only the lookback of ``raw`` is read.
    """
    target = storage.read_fact(spark, fact_path, "fact_answer")
    with _of_known_size(ops.flag_outliers(raw, as_of, days, partition_col=storage.LOG_PARTITION, counts=counts)) as source:
        held = target.join(source.select("answer_id"), "answer_id", "left_semi")
        held = held.select("answer_id", F.col("date_id").alias("_t_date"), *[F.col(c).alias(f"_t_{c}") for c in ANSWER_UPDATED_COLUMNS])
        src = source.join(held, "answer_id", "left")
        is_new = F.col("_t_date").isNull()
        changes = src.where(_is_change()).groupBy(F.coalesce("_t_date", "date_id").alias("date_id"))
        changes = changes.agg(F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("changed")).collect()
        touched = [r.date_id for r in changes]
        if touched:
            relevant = src.where(is_new | F.col("_t_date").isin(touched)).select(*ANSWER_FACT_COLUMNS)
            merged = ops.merge_fact_answer(target.where(F.col("date_id").isin(touched)), relevant)
            storage.overwrite_partitions(merged, fact_path)
    return sorted(changes)


def refresh_shakyo(spark: SparkSession, raw: DataFrame, fact_path: str,
                   as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_DAYS) -> list[Row]:
    """Insert drills first seen in the lookback; only partitions that gain rows are rewritten.

    Returns (date_id, inserted) for each of them.
    """
    target = storage.read_fact(spark, fact_path, "fact_shakyo")
    with _of_known_size(ops.shakyo_source(raw, as_of, days, partition_col=storage.LOG_PARTITION)) as source:
        held = target.select("shakyo_id").join(source.select("shakyo_id"), "shakyo_id", "left_semi")
        fresh = source.join(held, "shakyo_id", "left_anti")
        changes = fresh.groupBy("date_id").agg(F.count("*").alias("inserted")).collect()
        touched = [r.date_id for r in changes]
        if touched:
            current = target.where(F.col("date_id").isin(touched))
            storage.overwrite_partitions(current.unionByName(fresh.select(*ops.SHAKYO_FACT_COLUMNS)), fact_path)
    return sorted(changes)


def refresh_mart_tables(spark: SparkSession, raw_answers: DataFrame, raw_shakyo: DataFrame,
                        fact_dir: str, as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_DAYS) -> dict:
    """One idempotent refresh of both facts stored under ``fact_dir``; returns the dates rewritten in each."""
    answers = refresh_answers(spark, raw_answers, f"{fact_dir}/fact_answer", as_of, days)
    drills = refresh_shakyo(spark, raw_shakyo, f"{fact_dir}/fact_shakyo", as_of, days)
    return {"fact_answer": [r.date_id for r in answers], "fact_shakyo": [r.date_id for r in drills]}


def stage_mart(spark: SparkSession, root: str, job: str) -> tuple[Tables, str]:
    """Copy the given facts into partitioned storage under a fresh run folder."""
    t = Tables(spark, root)
    out = run_dir(spark, job)
    storage.write_fact(t.fact_answer, f"{out}/fact_answer")
    storage.write_fact(t.fact_shakyo, f"{out}/fact_shakyo")
    return t, out


def refresh_mart(spark: SparkSession, root: str) -> DataFrame:
    """Hourly refresh of both facts from the raw logs; returns the new answer fact as stored.

    The given facts are first placed in partitioned storage; the refresh then rewrites only the
    partitions that gain or change rows. A second run with the same inputs changes nothing.
    """
    t, out = stage_mart(spark, root, "refresh_mart")
    refresh_mart_tables(spark, t.answer_log, t.shakyo_log, out)
    return storage.read_fact(spark, f"{out}/fact_answer", "fact_answer")


def backfill_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both facts from all raw history into empty storage; returns the answer fact."""
    t = Tables(spark, root)
    out = run_dir(spark, "backfill_mart")
    storage.write_fact(ops.backfill_answers(t.answer_log), f"{out}/fact_answer")
    storage.write_fact(ops.backfill_shakyo(t.shakyo_log), f"{out}/fact_shakyo")
    return storage.read_fact(spark, f"{out}/fact_answer", "fact_answer")


def preview_raw(spark: SparkSession, root: str) -> DataFrame:
    """The first rows of the raw answer log in a stable order, as a load check."""
    return ops.preview_raw(Tables(spark, root).answer_log, n=5)


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered as views under their
# names, with as_of 2026-04-01 00:00 UTC and a 7-day lookback. Tests compare each job with it.

_LOOKBACK_START = "DATE '2026-03-25'"
_ANSWER_ORDER = (
    "ingested_at DESC NULLS LAST, answered_at DESC NULLS LAST, time_sec DESC NULLS LAST, "
    "is_correct DESC NULLS LAST, confidence DESC NULLS LAST, device DESC NULLS LAST, "
    "session_id DESC NULLS LAST, question_id DESC NULLS LAST, user_id_hash DESC NULLS LAST, "
    "topic_id DESC NULLS LAST"
)
_SHAKYO_ORDER = (
    "ingested_at DESC NULLS LAST, executed_at DESC NULLS LAST, repetition_count DESC NULLS LAST, "
    "duration_sec DESC NULLS LAST, target_type DESC NULLS LAST, target_ref DESC NULLS LAST, "
    "topic_id DESC NULLS LAST, user_id_hash DESC NULLS LAST"
)
_FACT_COLS = ", ".join(ANSWER_FACT_COLUMNS)
_SHAKYO_COLS = ", ".join(ops.SHAKYO_FACT_COLUMNS)

LOOKBACK_SQL = f"""
SELECT *, CAST(timezone('UTC', answered_at) AS DATE) AS date_id FROM answer_log
WHERE CAST(timezone('UTC', answered_at) AS DATE) >= {_LOOKBACK_START}
"""

DEDUP_LATEST_ANSWERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY {_ANSWER_ORDER}) AS rn FROM answer_log)
WHERE rn = 1
"""

DEDUP_LATEST_SHAKYO_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shakyo_id ORDER BY {_SHAKYO_ORDER}) AS rn FROM shakyo_log)
WHERE rn = 1
"""

IQR_FENCES_SQL = """
WITH q AS (SELECT user_id_hash, topic_id, count(*) AS n_rows,
                  CAST(quantile_disc(time_sec, 0.25) AS BIGINT) AS q1,
                  CAST(quantile_disc(time_sec, 0.75) AS BIGINT) AS q3
           FROM answer_log GROUP BY user_id_hash, topic_id)
SELECT *, CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS lower_fence, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS upper_fence
FROM q
"""

FENCES_MIN_COUNT_SQL = f"""
WITH own AS ({IQR_FENCES_SQL}),
t AS (SELECT topic_id, CAST(quantile_disc(time_sec, 0.25) AS BIGINT) AS tq1,
             CAST(quantile_disc(time_sec, 0.75) AS BIGINT) AS tq3
      FROM answer_log GROUP BY topic_id),
m AS (SELECT own.user_id_hash, own.topic_id, own.n_rows,
             CASE WHEN own.n_rows >= 10 THEN own.q1 ELSE t.tq1 END AS q1,
             CASE WHEN own.n_rows >= 10 THEN own.q3 ELSE t.tq3 END AS q3,
             CASE WHEN own.n_rows >= 10 THEN 'own' ELSE 'topic' END AS fence_source
      FROM own LEFT JOIN t ON own.topic_id = t.topic_id)
SELECT user_id_hash, topic_id, n_rows, q1, q3, CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS lower_fence,
       CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS upper_fence, fence_source
FROM m
"""


def _flag_sql(rows_sql: str) -> str:
    return f"""
WITH lb AS ({rows_sql}),
d AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY {_ANSWER_ORDER}) AS rn FROM lb)
      WHERE rn = 1),
f AS ({IQR_FENCES_SQL})
SELECT d.answer_id, d.user_id_hash, d.question_id, d.topic_id, d.answered_at, d.date_id, d.is_correct,
       d.time_sec,
       coalesce(d.time_sec < f.q1 - 1.5 * (f.q3 - f.q1) OR d.time_sec > f.q3 + 1.5 * (f.q3 - f.q1), false)
         AS time_outlier_flag,
       d.confidence, d.device, d.session_id
FROM d LEFT JOIN f ON d.user_id_hash = f.user_id_hash AND d.topic_id = f.topic_id
"""


FLAG_OUTLIERS_SQL = _flag_sql(LOOKBACK_SQL)

BACKFILL_MART_SQL = _flag_sql(
    "SELECT *, CAST(timezone('UTC', answered_at) AS DATE) AS date_id FROM answer_log"
)

MERGE_FACT_ANSWER_SQL = f"""
WITH s AS ({FLAG_OUTLIERS_SQL})
SELECT coalesce(t.answer_id, s.answer_id) AS answer_id,
       CASE WHEN t.answer_id IS NOT NULL THEN t.user_id_hash ELSE s.user_id_hash END AS user_id_hash,
       CASE WHEN t.answer_id IS NOT NULL THEN t.question_id ELSE s.question_id END AS question_id,
       CASE WHEN t.answer_id IS NOT NULL THEN t.topic_id ELSE s.topic_id END AS topic_id,
       CASE WHEN t.answer_id IS NOT NULL THEN t.answered_at ELSE s.answered_at END AS answered_at,
       CASE WHEN t.answer_id IS NOT NULL THEN t.date_id ELSE s.date_id END AS date_id,
       CASE WHEN s.answer_id IS NOT NULL THEN s.is_correct ELSE t.is_correct END AS is_correct,
       CASE WHEN s.answer_id IS NOT NULL THEN s.time_sec ELSE t.time_sec END AS time_sec,
       CASE WHEN s.answer_id IS NOT NULL THEN s.time_outlier_flag ELSE t.time_outlier_flag END AS time_outlier_flag,
       CASE WHEN s.answer_id IS NOT NULL THEN s.confidence ELSE t.confidence END AS confidence,
       CASE WHEN t.answer_id IS NOT NULL THEN t.device ELSE s.device END AS device,
       CASE WHEN t.answer_id IS NOT NULL THEN t.session_id ELSE s.session_id END AS session_id
FROM fact_answer t FULL OUTER JOIN s ON t.answer_id = s.answer_id
"""

REFRESH_MART_SQL = MERGE_FACT_ANSWER_SQL

MERGE_FACT_SHAKYO_SQL = f"""
WITH s AS (
  SELECT {_SHAKYO_COLS} FROM (
    SELECT *, CAST(timezone('UTC', executed_at) AS DATE) AS date_id,
           row_number() OVER (PARTITION BY shakyo_id ORDER BY {_SHAKYO_ORDER}) AS rn
    FROM shakyo_log WHERE CAST(timezone('UTC', executed_at) AS DATE) >= {_LOOKBACK_START})
  WHERE rn = 1)
SELECT {_SHAKYO_COLS} FROM fact_shakyo
UNION ALL
SELECT {_SHAKYO_COLS} FROM s WHERE shakyo_id NOT IN (SELECT shakyo_id FROM fact_shakyo)
"""

WRITE_FACT_SQL = f"SELECT {_FACT_COLS} FROM fact_answer"

PREVIEW_RAW_SQL = """
SELECT * FROM answer_log
ORDER BY answer_id, ingested_at NULLS FIRST, user_id_hash NULLS FIRST, question_id NULLS FIRST,
         topic_id NULLS FIRST, answered_at NULLS FIRST, is_correct NULLS FIRST, time_sec NULLS FIRST,
         confidence NULLS FIRST, device NULLS FIRST, session_id NULLS FIRST
LIMIT 5
"""
