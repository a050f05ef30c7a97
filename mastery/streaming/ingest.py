"""Continuous ingest: a request feed read as a stream into the raw log and the quarantine.

Each output is its own file-sink query with its own checkpoint, so each is exactly once: a
restart from the checkpoints neither loses nor repeats a request row, and the files of an
unfinished micro-batch are ignored by readers through the sink's commit log. ``ingested_at``
is the timestamp of the micro-batch that wrote the row. Accepted rows and rejects come from
the same narrow projection as the batch job, so the two paths cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mastery.operators import ingest as ops
from mastery.sources import storage

EVENT_TIME = {"answer": "answered_at", "shakyo": "executed_at"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_ingest_stream(
    requests: DataFrame,
    kind: str,
    salt: str,
    log_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the accepted-rows and quarantine queries for one streaming request feed.

    ``trigger`` takes DataStreamWriter.trigger keywords; the default processes what is
    available and stops (``availableNow``). Returns both running queries.
    """
    checked = ops.checked_requests(requests, kind, salt)
    accepted = storage.stamp_ingested(ops.accepted_rows(checked, kind)).withColumn(
        storage.LOG_PARTITION, F.to_date(F.col(EVENT_TIME[kind]))
    )
    rejected = ops.rejected_rows(checked, kind)
    log_query = _trigger(
        accepted.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/log")
        .partitionBy(storage.LOG_PARTITION)
        .outputMode("append"),
        trigger,
    ).start(log_path)
    quarantine_query = _trigger(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append"),
        trigger,
    ).start(quarantine_path)
    return [log_query, quarantine_query]


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
