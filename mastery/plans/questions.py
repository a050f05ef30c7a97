"""Question-bank jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastery.operators import questions
from mastery.plans.context import Tables

SAMPLE_SEED = 42


def read_question_bank(spark: SparkSession, root: str) -> DataFrame:
    """Every stored question, read with the declared schema."""
    return Tables(spark, root).question_bank


def pack_choices(spark: SparkSession, root: str) -> DataFrame:
    return questions.pack_choices(Tables(spark, root).question_bank)


def sample_questions(spark: SparkSession, root: str) -> DataFrame:
    """One question drawn at random, repeatably, with a fixed seed."""
    return questions.sample_questions(Tables(spark, root).question_bank, n=1, seed=SAMPLE_SEED)


# Reference SQL (DuckDB dialect) for the jobs above. Tests compare each job with it.

READ_QUESTION_BANK_SQL = "SELECT * FROM question_bank"

PACK_CHOICES_SQL = """
SELECT id, context, question, [choice_1, choice_2, choice_3, choice_4, choice_5] AS choices, answer, explanation
FROM question_bank
"""
