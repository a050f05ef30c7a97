"""Data-quality counts for the raw answer log and the answer fact, in one aggregate pass each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastery import schemas

DEVICES = ("line_inapp", "external_browser")


def _checks(table: DataFrame, name: str, schema, dim_topic: DataFrame) -> DataFrame:
    known = dim_topic.select("topic_id").distinct().withColumn("_known", F.lit(True))
    rows = table.join(known, "topic_id", "left")
    checks = [
        (f"null:{c}", F.count_if(F.col(c).isNull())) for c in schemas.non_nullable_columns(schema)
    ]
    checks += [
        ("duplicate:answer_id", F.count(F.lit(1)) - F.countDistinct("answer_id")),
        ("unknown:topic_id", F.count_if(F.col("_known").isNull())),
        ("range:time_sec", F.count_if((F.col("time_sec") < 0) | (F.col("time_sec") > 7200))),
        ("range:confidence", F.count_if(F.col("confidence").isNotNull() & ~F.col("confidence").between(1, 5))),
        ("accepted:device", F.count_if(F.col("device").isNotNull() & ~F.col("device").isin(*DEVICES))),
    ]
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[expr.cast("long").alias(f"c{i}") for i, (_, expr) in enumerate(checks)],
    )
    stacked = agg.select(
        "total_rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias("check_name"), F.col(f"c{i}").alias("failing_rows"))
                for i, (label, _) in enumerate(checks)
            ])
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(name).alias("table_name"), "_c.check_name", "_c.failing_rows",
        F.col("total_rows").cast("long"),
    )


def data_quality_checks(answer_log: DataFrame, fact_answer: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Null, uniqueness, reference, range and accepted-value failures per table and check."""
    parts = [
        _checks(answer_log, "answer_log", schemas.ANSWER_LOG, dim_topic),
        _checks(fact_answer, "fact_answer", schemas.FACT_ANSWER, dim_topic),
    ]
    return reduce(DataFrame.unionByName, parts)
