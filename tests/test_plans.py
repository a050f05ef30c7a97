"""Physical plans: partition pruning, pushed filters, broadcast dimensions, no collect of data."""

import os

from mastery.operators import mart
from mastery.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fences = mart.iqr_fences(read_table(spark, root, "answer_log"))
    text = _formatted(fences)
    assert "ReadSchema: struct<user_id_hash:string,topic_id:string,time_sec:bigint>" in text


def test_quartiles_aggregate_partially_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(mart.iqr_fences(read_table(spark, root, "answer_log")))
    assert "partial_percentile_disc" in plan


def test_dedup_trims_copies_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(mart.dedup_latest_answers(read_table(spark, root, "answer_log")))
    assert plan.count("WindowGroupLimit") >= 2
