"""Dimension jobs: topic catalogue, calendar, learner dimension, exam countdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastery.operators import dims, reports
from mastery.plans.context import Tables, run_dir
from mastery.plans.stored_mart import insert_stored
from mastery.schemas import TABLES
from mastery.sources.tables import read_path


def load_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic-dimension rows from the catalogue release; fails on an empty catalogue."""
    return dims.load_topics(Tables(spark, root).topic_release)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return read_path(spark, path, name)


def upsert_dim_topic(spark: SparkSession, root: str) -> DataFrame:
    """Apply the catalogue release to the topic dimension and write the merged dimension."""
    t = Tables(spark, root)
    merged = dims.upsert_dim_topic(t.dim_topic, dims.load_topics(t.topic_release))
    return _write_and_read(spark, merged, "upsert_dim_topic", "dim_topic")


def merged_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dims.merge_dim_date(t.dim_date, dims.build_dim_date(spark))


def merge_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Insert the missing 2025-2026 calendar dates into the stored date dimension; what it has stays as it is."""
    path = f"{run_dir(spark, 'merge_dim_date')}/dim_date"
    Tables(spark, root).dim_date.write.parquet(path)
    insert_stored(spark, path, "dim_date", dims.build_dim_date(spark))
    return read_path(spark, path, "dim_date")


def days_until_exam(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_until_exam(merged_calendar(spark, root))


def fill_dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Insert the learners seen in either raw log into the stored learner dimension, which starts empty."""
    t = Tables(spark, root)
    path = f"{run_dir(spark, 'fill_dim_user')}/dim_user"
    spark.createDataFrame([], TABLES["dim_user"]).write.parquet(path)
    insert_stored(spark, path, "dim_user", dims.fill_dim_user(t.answer_log, t.shakyo_log))
    return read_path(spark, path, "dim_user")


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered as views under their
# names. Tests compare each job with it.

LOAD_TOPICS_SQL = """
SELECT topic_id, major_category, minor_category, CAST(weight AS DOUBLE) AS weight,
       CAST(target_pass_rate AS DOUBLE) AS target_pass_rate
FROM topic_release
"""

UPSERT_DIM_TOPIC_SQL = """
SELECT * FROM dim_topic WHERE topic_id NOT IN (SELECT topic_id FROM topic_release)
UNION ALL
SELECT topic_id, major_category, minor_category, weight, target_pass_rate FROM topic_release
"""

MERGE_DIM_DATE_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS date_id FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS g(d))
SELECT * FROM dim_date
UNION ALL
SELECT date_id, CAST(weekofyear(date_id) AS BIGINT), CAST(dayofweek(date_id) + 1 AS BIGINT),
       dayofweek(date_id) IN (0, 6), CAST(date_diff('day', date_id, DATE '2026-07-31') AS BIGINT)
FROM cal WHERE date_id NOT IN (SELECT date_id FROM dim_date)
"""

DAYS_UNTIL_EXAM_SQL = f"""
SELECT date_id, days_until_exam FROM ({MERGE_DIM_DATE_SQL}) WHERE date_id = DATE '2026-04-01'
"""

FILL_DIM_USER_SQL = """
SELECT user_id_hash, CAST(NULL AS VARCHAR) AS display_name, CAST(NULL AS DATE) AS target_exam_date,
       min(seen) AS created_at
FROM (SELECT user_id_hash, coalesce(ingested_at, answered_at) AS seen FROM answer_log
      UNION ALL
      SELECT user_id_hash, coalesce(ingested_at, executed_at) FROM shakyo_log)
GROUP BY user_id_hash
"""
