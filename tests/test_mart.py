"""Refresh semantics on small hand-built logs: lookback, dedup, fences, merges, rewrites."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mastery import schemas
from mastery.operators import mart as ops

AS_OF = dt.datetime(2024, 2, 1)


def _answers(spark, rows):
    """Rows of (answer_id, user, topic, answered_at, time_sec, ingested_at[, confidence, device])."""
    full = []
    for r in rows:
        aid, user, topic, at, t, ing = r[:6]
        conf = r[6] if len(r) > 6 else 3
        device = r[7] if len(r) > 7 else "line_inapp"
        full.append((aid, user, "Q1", topic, at, True, t, conf, device, None, ing))
    return spark.createDataFrame(full, schemas.nullable_copy(schemas.ANSWER_LOG))


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_lookback_boundary(spark):
    raw = _answers(spark, [
        ("a1", "u", "T22", ts("2024-01-25 00:00:00"), 10, ts("2024-01-25 00:00:05")),
        ("a2", "u", "T22", ts("2024-01-24 23:59:59"), 10, ts("2024-01-31 00:00:00")),
        ("a3", "u", "T22", ts("2024-03-01 00:00:00"), 10, ts("2024-03-01 00:00:00")),
    ])
    kept = sorted(r.answer_id for r in ops.lookback(raw, as_of=AS_OF).collect())
    assert kept == ["a1", "a3"]


def test_fences_and_flags(spark):
    times = [10, 20, 30, 40, 70]
    raw = _answers(spark, [(f"a{i}", "u", "T22", ts("2024-01-30 10:00:00"), t, ts("2024-01-30 10:00:01")) for i, t in enumerate(times)])
    f = ops.iqr_fences(raw).first()
    assert (f.q1, f.q3, f.lower_fence, f.upper_fence) == (20, 40, -10.0, 70.0)
    assert ops.flag_outliers(raw, AS_OF).where("time_outlier_flag").count() == 0
    raw2 = _answers(spark, [(f"a{i}", "u", "T22", ts("2024-01-30 10:00:00"), t, ts("2024-01-30 10:00:01")) for i, t in enumerate([10, 20, 30, 40, 71])])
    flagged = [r.time_sec for r in ops.flag_outliers(raw2, AS_OF).where("time_outlier_flag").collect()]
    assert flagged == [71]


def test_dedup_prefers_latest_and_breaks_ties(spark):
    raw = _answers(spark, [
        ("a1", "u", "T22", ts("2024-01-30 10:00:00"), 10, ts("2024-01-30 10:00:01")),
        ("a1", "u", "T22", ts("2024-01-30 10:00:00"), 11, ts("2024-01-30 11:00:01")),
        ("a1", "u", "T22", ts("2024-01-30 10:00:00"), 12, None),
        ("a2", "u", "T22", ts("2024-01-30 10:00:00"), 5, ts("2024-01-30 10:00:01")),
        ("a2", "u", "T22", ts("2024-01-30 10:00:00"), 9, ts("2024-01-30 10:00:01")),
        ("a3", "u", "T22", ts("2024-01-30 10:00:00"), 7, None),
        ("a3", "u", "T22", ts("2024-01-30 10:00:00"), 7, None),
    ])
    out = {r.answer_id: r.time_sec for r in ops.dedup_latest_answers(raw).collect()}
    assert out == {"a1": 11, "a2": 9, "a3": 7}


def _fact_from(raw):
    return ops.flag_outliers(raw, days=None)


def test_merge_updates_only_four_columns(spark):
    first = _answers(spark, [("a1", "u", "T22", ts("2024-01-30 10:00:00"), 30, ts("2024-01-30 10:00:01"), 4, "line_inapp")])
    fact = _fact_from(first)
    resend = _answers(spark, [("a1", "u", "T22", ts("2024-01-31 09:00:00"), 40, ts("2024-01-31 09:00:01"), None, "external_browser")])
    merged = ops.merge_fact_answer(fact, ops.flag_outliers(first.unionByName(resend), AS_OF)).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.time_sec, r.confidence, r.device) == (40, None, "line_inapp")
    assert r.answered_at == ts("2024-01-30 10:00:00") and r.date_id == dt.date(2024, 1, 30)


def test_shakyo_first_load_wins(spark):
    cols = schemas.nullable_copy(schemas.SHAKYO_LOG)
    raw = spark.createDataFrame([
        ("s1", "u", "T22", "code", "ref", ts("2024-01-30 10:00:00"), 1, 60, ts("2024-01-30 10:00:01")),
        ("s1", "u", "T22", "code", "ref", ts("2024-01-30 10:00:00"), 2, 60, ts("2024-01-30 12:00:01")),
        ("s2", "u", "T22", "proof", "ref", ts("2024-01-30 10:00:00"), 3, None, ts("2024-01-30 10:00:01")),
    ], cols)
    fact = ops.backfill_shakyo(raw.where("repetition_count = 1"))
    merged = {r.shakyo_id: r.repetition_count for r in ops.merge_fact_shakyo(fact, ops.shakyo_source(raw, AS_OF)).collect()}
    assert merged == {"s1": 1, "s2": 3}


def _stored_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("date_id="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_approx_fences_exact_for_small_groups(spark, data_dir):
    from mastery.sources.tables import read_table

    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "answer_log")
    exact = ops.iqr_fences(raw).select("user_id_hash", "topic_id", "n_rows", "q1", "q3")
    approx = ops.iqr_fences_approx(raw).select("user_id_hash", "topic_id", "n_rows", "q1", "q3")
    small = exact.where(F.col("n_rows") < 100)
    assert small.exceptAll(approx).count() == 0
