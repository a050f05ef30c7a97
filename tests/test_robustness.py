"""Cases in which one odd row or setting must not spoil the rest. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mastery.operators import trend
from mastery.operators.joins import SPREAD, join_groups
from mastery.plans import context, streams


def weeks(spark, scores):
    rows = [(who, dt.date(2026, 1, 5) + dt.timedelta(weeks=i), i, float(s)) for who, found in scores.items() for i, s in enumerate(found)]
    return spark.createDataFrame(rows, "user_id_hash string, week_start date, elapsed_weeks int, weekly_expected_score double")


def test_straight_trends_leave_other_learners_alone(spark):
    normal = {"n": (50, 70, 55, 80)}
    alone = trend.score_trend(weeks(spark, normal)).first()
    found = {r.user_id_hash: r for r in trend.score_trend(weeks(spark, normal | {"flat": (100, 100, 100), "line": (50, 60, 70)})).collect()}
    assert tuple(found["n"])[4:] == pytest.approx(tuple(alone)[4:])
    assert found["flat"].slope == 0 and found["flat"].slope_se == 0 and found["flat"].p_value is None
    assert found["line"].slope == pytest.approx(10) and found["line"].slope_se == 0 and found["line"].p_value == 0
    forecasts = {r.user_id_hash: r for r in trend.project_score(weeks(spark, normal | {"flat": (100, 100, 100)})).collect()}
    assert forecasts["flat"].pi_low == forecasts["flat"].pi_high == pytest.approx(100)


def test_live_counts_can_be_asked_twice(spark, data_dir):
    first, second = (streams.live_daily_attempts(spark, f"{data_dir}/sf0.001").collect() for _ in range(2))
    assert sorted(first) == sorted(second) and first


def test_a_missing_salt_is_an_error(spark, monkeypatch):
    monkeypatch.delenv("MASTERY_SALT")
    with pytest.raises(ValueError, match="salt"):
        context.salt_of(spark)


def test_rows_of_one_group_are_spread(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("answer_id"), F.lit("g").alias("k"))
    groups = spark.createDataFrame([("g", 7)], "k string, v int")
    joined = join_groups(rows, groups, ["k"])
    assert joined.columns == ["k", "answer_id", "v"] and joined.where("v = 7").count() == 1000
    assert rows.select(F.pmod(F.xxhash64("answer_id"), F.lit(SPREAD))).distinct().count() == SPREAD
