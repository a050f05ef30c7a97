"""View formulas on a hand-built week, and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mastery import schemas
from mastery.functions.rounding import round_half_away
from mastery.operators import reports, views

AS_OF = dt.datetime(2024, 2, 1)


def _fact(spark, rows):
    full = [
        (f"a{i}", user, "Q1", topic, at, at.date(), correct, t, flag, None, None, None)
        for i, (user, topic, at, correct, t, flag) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.nullable_copy(schemas.FACT_ANSWER))


def _topics(spark):
    rows = [("T22", "Sampling", "CLT", 1.0, 0.70), ("T01", "Describing", "Mean", 0.2, 0.60)]
    return spark.createDataFrame(rows, schemas.nullable_copy(schemas.DIM_TOPIC))


def test_expected_score_coverage_and_weekly_score(spark):
    at = dt.datetime(2024, 1, 23, 10)
    rows = [("u", "T22", at, True, 10, False)] * 3 + [("u", "T22", at, False, 12, False), ("u", "T01", at, False, 20, False),
                                                       ("u", "T99", at, True, 20, False), ("u", "T22", at, False, 999, True)]
    fact = _fact(spark, rows)
    perf = views.topic_perf(fact, _topics(spark), AS_OF)
    score = views.expected_score(perf).first()
    assert (score.expected_score, score.topic_pass_coverage_pct, score.total_attempts_30d) == (62.5, 83.3, 5)
    week = views.weekly_score(fact, _topics(spark)).first()
    assert week.weekly_expected_score == 71.4 and week.week_start == dt.date(2024, 1, 22) and week.n_attempt == 5
    one = perf.where("topic_id = 'T01'").first()
    assert one.sd_time_sec is None and one.cv_time is None
    assert views.weak_topics(perf).where("topic_id = 'T01'").count() == 0


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.285,), (-0.285,), (2.5,), (-2.5,), (0.1249999999,), (None,)], "x double")
    out = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert out[:5] == [0.29, -0.29, 2.5, -2.5, 0.12]
    assert out[5] is None


def test_histogram_closes_last_bin_and_widens_constant(spark):
    rows = [("u", "T22", dt.datetime(2024, 1, 1), True, t, False) for t in (0, 15, 30)] + \
           [("v", "T22", dt.datetime(2024, 1, 1), True, 7, False)] * 2
    clean = views.clean_answers(_fact(spark, rows))
    hist = {(r.user_id_hash, r.bin): r for r in reports.time_histogram(clean).collect()}
    assert len(hist) == 60
    assert hist[("u", 1)].n == 1 and hist[("u", 16)].n == 1 and hist[("u", 30)].n == 1
    assert hist[("v", 16)].n == 2 and hist[("v", 1)].bin_low == pytest.approx(6.5)
    assert sum(r.n for k, r in hist.items() if k[0] == "u") == 3


def test_topic_join_is_broadcast(spark):
    fact = _fact(spark, [("u", "T22", dt.datetime(2024, 1, 30), True, 10, False)])
    joined = views.with_topics(fact, _topics(spark))
    joined.collect()  # the sizes of these in-memory tables are only known at run time
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_cumulative_attempts_end_at_row_count(spark):
    rows = [("u", "T22", dt.datetime(2024, 1, d), True, 10, d % 2 == 0) for d in range(1, 11)]
    fact = _fact(spark, rows)
    cum = reports.cumulative_attempts(reports.daily_attempts(fact)).orderBy("date_id").collect()
    assert cum[-1].cumulative_attempts == 10
    assert [r.cumulative_attempts for r in cum] == list(range(1, 11))
