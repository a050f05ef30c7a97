"""Declared schemas of every table. Tables are always read with these; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


REQUESTS = _s(
    ("subject", StringType(), False),
    ("body", StringType(), False),
    ("received_at", TimestampType(), False),
)

ANSWER_LOG = _s(
    ("answer_id", StringType(), False),
    ("user_id_hash", StringType(), False),
    ("question_id", StringType(), False),
    ("topic_id", StringType(), False),
    ("answered_at", TimestampType(), False),
    ("is_correct", BooleanType(), False),
    ("time_sec", LongType(), False),
    ("confidence", LongType(), True),
    ("device", StringType(), True),
    ("session_id", StringType(), True),
    ("ingested_at", TimestampType(), True),
)

SHAKYO_LOG = _s(
    ("shakyo_id", StringType(), False),
    ("user_id_hash", StringType(), False),
    ("topic_id", StringType(), False),
    ("target_type", StringType(), False),
    ("target_ref", StringType(), False),
    ("executed_at", TimestampType(), False),
    ("repetition_count", LongType(), False),
    ("duration_sec", LongType(), True),
    ("ingested_at", TimestampType(), True),
)

FACT_ANSWER = _s(
    ("answer_id", StringType(), False),
    ("user_id_hash", StringType(), False),
    ("question_id", StringType(), False),
    ("topic_id", StringType(), False),
    ("answered_at", TimestampType(), False),
    ("date_id", DateType(), False),
    ("is_correct", BooleanType(), False),
    ("time_sec", LongType(), False),
    ("time_outlier_flag", BooleanType(), False),
    ("confidence", LongType(), True),
    ("device", StringType(), True),
    ("session_id", StringType(), True),
)

FACT_SHAKYO = _s(
    ("shakyo_id", StringType(), False),
    ("user_id_hash", StringType(), False),
    ("topic_id", StringType(), False),
    ("target_type", StringType(), False),
    ("target_ref", StringType(), False),
    ("executed_at", TimestampType(), False),
    ("date_id", DateType(), False),
    ("repetition_count", LongType(), False),
    ("duration_sec", LongType(), True),
)

DIM_TOPIC = _s(
    ("topic_id", StringType(), False),
    ("major_category", StringType(), False),
    ("minor_category", StringType(), False),
    ("weight", DoubleType(), False),
    ("target_pass_rate", DoubleType(), False),
)

DIM_USER = _s(
    ("user_id_hash", StringType(), False),
    ("display_name", StringType(), True),
    ("target_exam_date", DateType(), True),
    ("created_at", TimestampType(), False),
)

DIM_DATE = _s(
    ("date_id", DateType(), False),
    ("iso_week", LongType(), True),
    ("day_of_week", LongType(), True),
    ("is_weekend", BooleanType(), True),
    ("days_until_exam", LongType(), True),
)

QUESTION_BANK = _s(
    ("id", LongType(), False),
    ("context", StringType(), True),
    ("question", StringType(), True),
    ("choice_1", StringType(), True),
    ("choice_2", StringType(), True),
    ("choice_3", StringType(), True),
    ("choice_4", StringType(), True),
    ("choice_5", StringType(), True),
    ("answer", LongType(), True),
    ("explanation", StringType(), True),
)

QUARANTINE = _s(
    ("kind", StringType(), False),
    ("user_id_hash", StringType(), False),
    ("body", StringType(), False),
    ("received_at", TimestampType(), False),
    ("error", StringType(), False),
)

PACKED_QUESTION = _s(
    ("id", LongType(), False),
    ("context", StringType(), True),
    ("question", StringType(), True),
    ("choices", ArrayType(StringType(), True), False),
    ("answer", LongType(), True),
    ("explanation", StringType(), True),
)

TOPIC_VERSIONS = _s(
    ("entry_id", StringType(), False),
    ("topic_id", StringType(), False),
    ("major_category", StringType(), False),
    ("minor_category", StringType(), False),
    ("weight", DoubleType(), False),
    ("target_pass_rate", DoubleType(), False),
    ("effective_from", DateType(), False),
)

TABLES = {
    "answer_requests": REQUESTS,
    "shakyo_requests": REQUESTS,
    "answer_log": ANSWER_LOG,
    "shakyo_log": SHAKYO_LOG,
    "fact_answer": FACT_ANSWER,
    "fact_shakyo": FACT_SHAKYO,
    "dim_topic": DIM_TOPIC,
    "topic_release": DIM_TOPIC,
    "topic_versions": TOPIC_VERSIONS,
    "dim_user": DIM_USER,
    "dim_date": DIM_DATE,
    "question_bank": QUESTION_BANK,
}


def nullable_copy(schema: StructType) -> StructType:
    """The same schema with every field nullable, as Parquet readers hand it back."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def non_nullable_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
