"""Dimension operators: topic catalogue, calendar, learner dimension and their merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.operators.mart import insert_new

TOPIC_COLUMNS = ("topic_id", "major_category", "minor_category", "weight", "target_pass_rate")
DATE_COLUMNS = ("date_id", "iso_week", "day_of_week", "is_weekend", "days_until_exam")
USER_COLUMNS = ("user_id_hash", "display_name", "target_exam_date", "created_at")

CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
CALENDAR_EXAM = dt.date(2026, 7, 31)


class EmptyCatalogueError(ValueError):
    """Raised when a topic catalogue has no rows; nothing is written."""


def load_topics(catalogue: DataFrame, id_col: str = "topic_id") -> DataFrame:
    """Typed topic-dimension rows from a catalogue release; an empty catalogue is an error."""
    if catalogue.isEmpty():
        raise EmptyCatalogueError("the topic catalogue has no rows")
    return catalogue.select(
        F.col(id_col).cast("string").alias("topic_id"),
        F.col("major_category").cast("string"),
        F.col("minor_category").cast("string"),
        F.col("weight").cast("double"),
        F.col("target_pass_rate").cast("double"),
    )


def upsert_dim_topic(target: DataFrame, seed: DataFrame) -> DataFrame:
    """Seed topics overwrite matching rows and are inserted when new; nothing is deleted."""
    s = seed.select(*TOPIC_COLUMNS)
    kept = target.select(*TOPIC_COLUMNS).join(s.select("topic_id"), "topic_id", "left_anti")
    return kept.unionByName(s)


def build_dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END, exam_date=CALENDAR_EXAM) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive: ISO week, weekday (Sunday = 1),
    weekend flag and days until the exam (negative after it)."""
    n_days = (end - start).days + 1
    base = spark.range(n_days).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_id")
    )
    dow = F.dayofweek("date_id")
    return base.select(
        "date_id",
        F.weekofyear("date_id").cast("long").alias("iso_week"),
        dow.cast("long").alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        F.datediff(F.lit(exam_date.isoformat()).cast("date"), F.col("date_id")).cast("long").alias("days_until_exam"),
    )


def merge_dim_date(target: DataFrame, calendar: DataFrame) -> DataFrame:
    """Insert calendar dates the dimension lacks; existing rows stay as they are."""
    return insert_new(target, calendar, "date_id", DATE_COLUMNS)


def first_sightings(answer_log: DataFrame, shakyo_log: DataFrame) -> DataFrame:
    """Every learner in either raw log with the earliest arrival (event time where unknown)."""
    a = answer_log.select("user_id_hash", F.coalesce("ingested_at", "answered_at").alias("seen_at"))
    s = shakyo_log.select("user_id_hash", F.coalesce("ingested_at", "executed_at").alias("seen_at"))
    return a.unionByName(s).groupBy("user_id_hash").agg(F.min("seen_at").alias("created_at"))


def fill_dim_user(answer_log: DataFrame, shakyo_log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert-only learner dimension stamped with first sighting; no input carries names or dates."""
    seen = first_sightings(answer_log, shakyo_log).select(
        "user_id_hash",
        F.lit(None).cast("string").alias("display_name"),
        F.lit(None).cast("date").alias("target_exam_date"),
        "created_at",
    )
    if existing is None:
        return seen
    return insert_new(existing, seen, "user_id_hash", USER_COLUMNS)
