"""Worked values of the variance tests, the trend fit and the forecast."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from mastery.operators import trend

GROUPS = {"T01": [30, 32, 34, 36, 38], "T08": [40, 45, 50, 55, 60], "T22": [20, 30, 40, 50, 70]}


def _sample(spark, groups, user="u1"):
    rows = []
    for topic, times in groups.items():
        for i, t in enumerate(times):
            rows.append((f"{user}-{topic}-{i}", user, topic, t, True))
    return spark.createDataFrame(rows, "answer_id string, user_id_hash string, topic_id string, time_sec bigint, is_correct boolean")


def _kruskal_brute(groups):
    values = sorted(v for g in groups.values() for v in g)
    n = len(values)
    rank = {}
    i = 0
    while i < n:
        j = i
        while j < n and values[j] == values[i]:
            j += 1
        rank[values[i]] = (i + 1 + j) / 2
        i = j
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in g) ** 2 / len(g) for g in groups.values()) - 3 * (n + 1)
    ties = {}
    for v in values:
        ties[v] = ties.get(v, 0) + 1
    c = 1 - sum(t**3 - t for t in ties.values()) / (n**3 - n)
    return h / c


def _weeks(spark):
    rows = [("u1", dt.date(2026, 6, 1), 50.0, 0), ("u1", dt.date(2026, 6, 8), 54.0, 1),
            ("u1", dt.date(2026, 6, 15), 55.0, 2), ("u1", dt.date(2026, 6, 29), 63.0, 4)]
    return spark.createDataFrame(rows, "user_id_hash string, week_start date, weekly_expected_score double, elapsed_weeks bigint")


def test_score_trend_worked_case(spark):
    r = trend.score_trend(_weeks(spark)).first()
    assert r.slope == pytest.approx(3.142857, abs=1e-6)
    assert r.intercept == pytest.approx(50, abs=1e-9)
    assert r.r2 == pytest.approx(0.971108, abs=1e-6)
    assert r.slope_se == pytest.approx(0.383326, abs=1e-6)
    assert r.p_value == pytest.approx(0.014552, abs=1e-6)


def test_projection_worked_case(spark):
    r = trend.project_score(_weeks(spark), exam_date=dt.date(2026, 7, 31)).first()
    assert r.x_exam == pytest.approx(8.571429, abs=1e-6)
    assert r.forecast == pytest.approx(76.938776, abs=1e-6)
    assert r.pi_low == pytest.approx(64.435529, abs=1e-6)
    assert r.pi_high == pytest.approx(89.442022, abs=1e-6)
    assert r.at_risk is False


def test_too_few_weeks_gives_no_row(spark):
    two = _weeks(spark).where(F.col("elapsed_weeks") < 2)
    assert trend.score_trend(two).count() == 0


def test_elapsed_weeks_count_gaps(spark):
    series = _weeks(spark).drop("elapsed_weeks").withColumn("n_attempt", F.lit(5).cast("long"))
    out = trend.elapsed_weeks(trend.weekly_series(series)).orderBy("week_start").collect()
    assert [r.elapsed_weeks for r in out] == [0, 1, 2, 4]
