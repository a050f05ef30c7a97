"""Drivers of learning, review dates, exam weights, pooled curves and hidden counts, on small made-up rows."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastery.operators import drivers, guidance, trend
from mastery.plans.context import Tables

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def cases(spark, rows):
    return spark.createDataFrame(rows, "outcome double, accuracy double, cv_time double, drills double").repartition(3)


def test_the_regression_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    accuracy, cv, drills = rng.random(60), rng.random(60), rng.integers(0, 9, 60).astype(float)
    x = np.column_stack([np.ones(60), accuracy, cv, drills, cv * drills])
    y = x @ [0.2, 0.5, -0.1, 0.01, 0.03] + rng.normal(0, 0.05, 60)
    want, residual, *_ = np.linalg.lstsq(x, y)
    error = np.sqrt(residual[0] / 55 * np.diag(np.linalg.inv(x.T @ x)))
    found = {r.term: r for r in drivers.learning_drivers(cases(spark, np.column_stack([y, accuracy, cv, drills]).tolist())).collect()}
    assert [found[t].coefficient for t in drivers.TERMS] == pytest.approx(want)
    assert [found[t].std_error for t in drivers.TERMS] == pytest.approx(error)
    assert {r.n_cases for r in found.values()} == {60} and found["drills"].r2 == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())
    assert found["accuracy"].p_value < 1e-9 and 0 <= found["cv_time"].p_value <= 1


@pytest.mark.parametrize("rows", [[], [(0.5, 0.1 * i, 0.2 * i * i, float(i)) for i in range(5)], [(0.1 * i, 0.1 * i, 0.3, float(i)) for i in range(20)]])
def test_no_fit_without_enough_independent_cases(spark, rows):
    found = drivers.learning_drivers(cases(spark, rows)).collect()
    assert sorted(r.term for r in found) == sorted(drivers.TERMS)
    assert {(r.coefficient, r.std_error, r.p_value, r.n_cases, r.r2) for r in found} == {(None, None, None, len(rows), None)}


def test_periods_hold_their_start_but_not_their_end(spark):
    ago = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(days=30), dt.timedelta(days=30, microseconds=1), dt.timedelta(days=60)]
    times = spark.createDataFrame([(AS_OF - a,) for a in ago], "at timestamp")
    assert [r[0] for r in times.select(drivers.period_before("at", AS_OF, 30)).collect()] == [-1, 0, 0, 1, 1]


def test_cases_equal_a_plain_count(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    answers, drills = (t.fact_answer.where("not time_outlier_flag").toPandas(), t.fact_shakyo.toPandas())
    known, end = {r.topic_id for r in t.dim_topic.collect()}, np.datetime64("2026-04-01")
    period = lambda at: [int(np.ceil((end - np.datetime64(x.tz_localize(None) if x.tzinfo else x)) / np.timedelta64(30, "D"))) - 1 for x in at]
    answers["period"], drills["period"] = period(answers["answered_at"]), period(drills["executed_at"])
    groups = {k: g for k, g in answers[answers["period"] >= 0].groupby(["user_id_hash", "topic_id", "period"]) if len(g) >= 5 and k[1] in known}
    repeated = drills.groupby(["user_id_hash", "topic_id", "period"])["repetition_count"].sum().to_dict()
    want = {
        (u, topic, k): (groups[u, topic, k - 1]["is_correct"].mean(), g["is_correct"].mean(), g["time_sec"].std() / g["time_sec"].mean(), repeated.get((u, topic, k), 0))
        for (u, topic, k), g in groups.items() if (u, topic, k - 1) in groups and g["time_sec"].mean() > 0
    }
    found = {(r.user_id_hash, r.topic_id, r.period): (r.outcome, r.accuracy, r.cv_time, r.drills) for r in drivers.monthly_cases(t.fact_answer, t.fact_shakyo, t.dim_topic).collect()}
    assert found.keys() == want.keys() and want and all(found[k] == pytest.approx(want[k]) for k in want)


def test_a_topic_is_due_while_recall_still_reaches_its_target(spark):
    """Recall of 8 in 10 after a day, 9 in 10 after two and 3 in 10 after five is a curve of 0.85, 0.85 and 0.3."""
    recall = spark.createDataFrame([("u", 0, 9, 0), ("u", 1, 10, 8), ("u", 2, 10, 9), ("u", 5, 10, 3)], "user_id_hash string, gap_days long, n_answers long, n_correct long")
    targets = {"T1": 0.6, "T2": 0.85, "T3": 0.86, "T4": 0.3}
    topics = spark.createDataFrame(list(targets.items()), "topic_id string, target_pass_rate double")
    fact = [(u, t, dt.datetime(2026, 3, d, 9), False) for u, t, d in [*(("u", t, 1) for t in targets), ("v", "T1", 2), ("u", "T99", 1)]] + [("u", "T1", dt.datetime(2026, 3, 9), True)]
    fact = spark.createDataFrame(fact, "user_id_hash string, topic_id string, answered_at timestamp, time_outlier_flag boolean")
    found = {(r.user_id_hash, r.topic_id): (r.review_after_days, str(r.due_date)) for r in guidance.review_schedule(fact, recall, topics).collect()}
    assert found == {("u", "T1"): (2, "2026-03-03"), ("u", "T2"): (2, "2026-03-03"), ("u", "T3"): (1, "2026-03-02"), ("u", "T4"): (5, "2026-03-06"), ("v", "T1"): (1, "2026-03-03")}


def test_past_paper_questions_set_the_weights(spark):
    answers = [("2024-Q1", "T1"), ("2024-Q1", "T1"), ("2024-Q1", "T2"), ("2024-06-Q15", "T2"), ("2024-06-Q15", "T1"), ("2023-Q2", "T2"), ("2022-Q7", "T9")]
    answers += [("2024-q1", "T2"), (" 2024-Q3", "T2"), ("2024-Q3\n", "T2"), ("２０２４-Q4", "T2"), ("Q5", "T2"), (None, "T2")]
    fact = spark.createDataFrame(answers, "question_id string, topic_id string")
    topics = spark.createDataFrame([("T1", 0.5), ("T2", 0.7), ("T3", 0.1)], "topic_id string, weight double")
    assert sorted(map(tuple, guidance.reweigh_topics(fact, topics).collect())) == [("T1", 2, 0.5, 1.0), ("T2", 1, 0.7, 0.5), ("T3", 0, 0.1, 0.0)]
    assert {r.new_weight for r in guidance.reweigh_topics(fact.limit(0), topics).collect()} == {None}


def test_single_learners_are_hidden_in_the_counts(spark):
    scores = spark.createDataFrame([(s,) for s in (0.0, 9.9, 10.0, 100.0, 95.0, None)], "expected_score double")
    once = {r.band_start: r.n_learners for r in guidance.community_progress(scores).collect()}
    assert sorted(once) == list(range(0, 100, 10)) and len(set(once.values())) == 10 and all(abs(n) < 22 for n in once.values())
    assert once != {r.band_start: r.n_learners for r in guidance.community_progress(scores).collect()}
    exact = {r.band_start: r.n_learners for r in guidance.community_progress(scores, epsilon=1e9).collect()}
    assert exact == pytest.approx({b: {0: 2, 10: 1, 90: 2}.get(b, 0) for b in range(0, 100, 10)}, abs=1e-6)


def weeks(spark, scores):
    rows = [(user, dt.date(2026, 1, 5) + dt.timedelta(weeks=x), x, y) for user, points in scores.items() for x, y in points]
    return spark.createDataFrame(rows, "user_id_hash string, week_start date, elapsed_weeks long, weekly_expected_score double")


def test_few_weeks_lean_on_the_group(spark):
    rng = random.Random(2)
    scores = {f"u{i}": [(x, 40 + (4 + i) * float(np.log1p(x)) + rng.gauss(0, 2)) for x in range(12)] for i in range(8)}
    scores |= {"short": [(0, 40.0), (1, 70.0)], "one": [(0, None), (3, 50.0)]}
    found = {r.user_id_hash: r for r in trend.pooled_learning_curve(weeks(spark, scores)).collect()}
    group = found["one"].slope
    assert found["one"].own_slope is None and found["one"].n_weeks == 1 and 4 < group < 14
    pull = {u: (r.own_slope - r.slope) / (r.own_slope - group) for u, r in found.items() if u != "one"}
    assert all(0 <= p <= 1 for p in pull.values()) and pull["short"] > max(p for u, p in pull.items() if u != "short")
    x_exam = (dt.date(2026, 7, 31) - dt.date(2026, 1, 5)).days / 7
    assert found["one"].forecast == pytest.approx(50 + group * (np.log1p(x_exam) - np.log1p(3)))


def test_without_a_group_the_own_slope_stands(spark):
    found = {r.user_id_hash: r for r in trend.pooled_learning_curve(weeks(spark, {"a": [(0, 10.0), (1, 20.0)], "b": [(0, 5.0)]})).collect()}
    assert found["a"].slope == found["a"].own_slope == pytest.approx(10 / np.log(2)) and found["b"].slope is None and found["b"].forecast is None
    assert trend.pooled_learning_curve(weeks(spark, {"a": [(0, 1.0)]}).limit(0)).isEmpty()
