"""Question-bank source: a quoted UTF-8 CSV with a header, read with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastery import schemas


def read_question_bank_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the bank from CSV; quoted fields may hold commas, doubled quotes and line breaks."""
    return (
        spark.read.schema(schemas.nullable_copy(schemas.QUESTION_BANK))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
