"""Stored time counts, dated weights, forecast tests, drift, the catalogue file and salt rotation, on small made-up rows."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from mastery import schemas
from mastery.operators import drift, fences, mart, trend, views
from mastery.operators.dims import EmptyCatalogueError
from mastery.plans import rotation, stored_mart
from mastery.sources import catalogue
from mastery.sources.tables import stream_path

NOON = dt.datetime(2026, 3, 30, 12)


def answers(spark, rows):
    """Raw answers from (id, learner, seconds)."""
    full = [(i, user, "Q1", "T01", NOON, True, seconds, None, None, None, None) for i, user, seconds in rows]
    return spark.createDataFrame(full, schemas.nullable_copy(schemas.ANSWER_LOG))


def test_only_new_answers_are_counted(spark, scratch):
    """Three appends; the flags equal those from the whole log, and a further call without news adds nothing."""
    log, rows = f"{scratch}/log", []
    for load in range(3):
        new = [(f"{load}-{i}", "ab"[i % 2], 10 * load + i) for i in range(20)] + [(f"{load}-x", "a", 3000)]
        rows += new
        answers(spark, new).write.mode("append").parquet(log)
        counts = stored_mart.update_time_counts(spark, stream_path(spark, log, "answer_log"), f"{scratch}/counts")
        added = spark.read.parquet(f"{scratch}/counts/counts/batch={load}").agg(F.sum("n")).first()[0]
        assert added == len(new) and counts.agg(F.sum("n")).first()[0] == len(rows)
    again = stored_mart.update_time_counts(spark, stream_path(spark, log, "answer_log"), f"{scratch}/counts")
    assert sorted(again.collect()) == sorted(fences.time_counts(answers(spark, rows)).collect())
    flags = lambda **by: {r.answer_id for r in mart.flag_outliers(answers(spark, rows), **by).where("time_outlier_flag").collect()}
    assert flags(counts=again) == flags() == flags(fences=mart.iqr_fences(answers(spark, rows))) == {"0-x", "1-x", "2-x"}


def test_weights_follow_the_catalogue_of_the_day(spark):
    """One topic with three dates, of which one was corrected; an answer before the first counts nowhere."""
    day = lambda text: dt.date.fromisoformat(text)
    versions = [("V1", "T01", "2026-01-05", 0.1), ("V2", "T01", "2026-01-14", 0.9), ("V4", "T01", "2026-02-01", 0.5), ("V3", "T01", "2026-02-01", 0.4)]
    versions = spark.createDataFrame([(e, t, day(d), w) for e, t, d, w in versions], "entry_id string, topic_id string, effective_from date, weight double")
    days = ["2026-01-04", "2026-01-05", "2026-01-13", "2026-01-14", "2026-02-01", "2026-03-01"]
    facts = spark.createDataFrame([(day(d), "T01") for d in days] + [(day(days[-1]), "T99")], "date_id date, topic_id string")
    found = {str(r.date_id): r.weight for r in views.with_dated_weights(facts, versions).collect()}
    assert found == dict(zip(days[1:], [0.1, 0.1, 0.9, 0.5, 0.5], strict=True))


def weeks(spark, scores):
    rows = [(user, x, y) for user, points in scores.items() for x, y in points]
    return spark.createDataFrame(rows, "user_id_hash string, elapsed_weeks long, weekly_expected_score double")


def test_forecasts_are_tested_on_later_weeks(spark):
    one = trend.backtest_projection(weeks(spark, {"a": [(0, 50.0), (1, 54.0), (2, 55.0), (4, 63.0)]})).collect()
    assert [(r.horizon_weeks, r.n_forecasts, r.n_learners) for r in one] == [(2, 1, 1)]
    assert (one[0].mean_error, one[0].rmse, one[0].coverage) == pytest.approx((-2.5, 2.5, 1.0))


def test_a_straight_line_has_an_interval_of_no_width(spark):
    line = [(x, 20.0 + 5 * x) for x in range(6)]
    found = {r.horizon_weeks: r for r in trend.backtest_projection(weeks(spark, {"a": line, "b": [*line[:5], (5, 45.1)], "c": line[:3]})).collect()}
    assert {h: (r.n_forecasts, r.n_learners) for h, r in found.items()} == {1: (6, 2), 2: (4, 2), 3: (2, 2)}
    assert found[1].coverage == pytest.approx(5 / 6) and found[1].mean_error == pytest.approx(-0.1 / 6)


FACT = "date_id date, topic_id string, is_correct boolean, time_sec long, confidence long, device string"


def test_drift_by_hand_and_with_an_empty_period(spark):
    before, recent = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    rows = [(before, "T1", True, 1, None, "x"), (before, "T1", True, 2, None, "x"), (recent, "T1", True, 2, 4, None), (recent, "T2", False, 3, None, None), (dt.date(2026, 4, 1), "T9", None, 9, 9, "z")]
    found = {r.column_name: tuple(r)[1:] for r in drift.column_drift(spark.createDataFrame(rows, FACT)).collect()}
    assert found == {
        "topic_id": (2, 2, 0.0, 0.0, 0.5), "is_correct": (2, 2, 0.0, 0.0, 0.5), "time_sec": (2, 2, 0.0, 0.0, 0.5),
        "confidence": (2, 2, 0.5, 1.0, None), "device": (2, 2, 1.0, 0.0, None),
    }
    for given, counts in ((rows[:2], (0, 2, None, 0.0, None)), ([], (0, 0, None, None, None))):
        found = {r.column_name: tuple(r)[1:] for r in drift.column_drift(spark.createDataFrame(given, FACT)).collect()}
        assert len(found) == 5 and found["time_sec"] == counts


CATALOGUE = """# made up for the test
version: 2
topics:
  - {id: T01, major: No, minor: 'it''s, well', weight: 1, target_pass_rate: 0.6, note: x}

  - id: T02   # block form
    major: "確率 \\"x\\""
    minor: 2024
    weight: 0.50
    target_pass_rate: .7
"""


def written(spark, folder, text):
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    return f"{folder}/part-*"


def test_catalogue_file(spark, scratch):
    pytest.importorskip("yaml")
    found = catalogue.read_topic_catalogue(spark, written(spark, f"{scratch}/full", CATALOGUE)).collect()
    assert sorted(map(tuple, found)) == [("T01", "No", "it's, well", 1.0, 0.6), ("T02", '確率 "x"', "2024", 0.5, 0.7)]
    for i, text in enumerate(["version: 1", "topics: []", "topics:", "# nothing"]):
        with pytest.raises(EmptyCatalogueError):
            catalogue.read_topic_catalogue(spark, written(spark, f"{scratch}/{i}", text))
