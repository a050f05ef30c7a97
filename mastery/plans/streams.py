"""Streaming jobs run to completion over the tables under a root folder, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastery.plans.context import Tables, run_dir, salt_of
from mastery.plans.mart import stage_mart
from mastery.sources import storage
from mastery.sources.tables import stream_table
from mastery.streaming.ingest import run_until_done, start_ingest_stream
from mastery.streaming.live import read_live_counts, start_live_daily_attempts
from mastery.streaming.refresh import start_refresh_stream

FEED = {"answer": "answer_requests", "shakyo": "shakyo_requests"}
LOG_TABLE = {"answer": "answer_log", "shakyo": "shakyo_log"}


def _ingest_stream_job(spark: SparkSession, root: str, kind: str) -> DataFrame:
    Tables(spark, root)
    out = run_dir(spark, f"ingest_{kind}_stream")
    log_path = f"{out}/{LOG_TABLE[kind]}"
    queries = start_ingest_stream(
        stream_table(spark, root, FEED[kind]), kind, salt_of(spark), log_path, f"{out}/quarantine",
        f"{out}/_checkpoints",
    )
    run_until_done(queries)
    return storage.read_raw(spark, log_path, LOG_TABLE[kind]).drop(storage.LOG_PARTITION)


def ingest_answers_stream(spark: SparkSession, root: str) -> DataFrame:
    """The answer request feed ingested as a stream; returns the raw answer log it wrote."""
    return _ingest_stream_job(spark, root, "answer")


def ingest_shakyo_stream(spark: SparkSession, root: str) -> DataFrame:
    """The drill request feed ingested as a stream; returns the raw drill log it wrote."""
    return _ingest_stream_job(spark, root, "shakyo")


def live_daily_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct answers per learner and UTC day from the raw answer log read as a stream."""
    Tables(spark, root)
    out = run_dir(spark, "live_daily_attempts")
    q = start_live_daily_attempts(stream_table(spark, root, "answer_log"), f"{out}/deltas", f"{out}/_checkpoint")
    q.awaitTermination()
    return read_live_counts(spark, f"{out}/deltas")


def refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw answer log streamed through the continuous refresh; returns the answer fact."""
    t, out = stage_mart(spark, root, "refresh_stream")
    q = start_refresh_stream(
        spark,
        stream_table(spark, root, "answer_log"),
        lambda: t.answer_log,
        lambda: t.shakyo_log,
        out,
        f"{out}/_checkpoint",
        as_of=None,
    )
    q.awaitTermination()
    return storage.read_fact(spark, f"{out}/fact_answer", "fact_answer")
