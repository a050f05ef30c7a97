"""Continuous mart refresh: rerun the idempotent refresh as raw rows arrive.

The raw log folder is watched as a file stream. Each micro-batch triggers one refresh of both
facts over the stored lookback (not just the micro-batch), because new rows move the fences and
resends may replace rows that arrived in earlier batches. The refresh is idempotent, so a
micro-batch replayed after a failure rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mastery.operators.mart import DEFAULT_DAYS


def start_refresh_stream(
    spark: SparkSession,
    raw_answer_stream: DataFrame,
    read_raw_answers,
    read_raw_shakyo,
    fact_dir: str,
    checkpoint_dir: str,
    as_of=None,
    days: int | None = DEFAULT_DAYS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that refreshes the facts under ``fact_dir`` once per micro-batch.

    ``read_raw_answers`` and ``read_raw_shakyo`` return the stored raw logs. ``as_of`` fixes
    the refresh clock; when None, each refresh uses the latest ingested_at in the stored log, so a
    replay of old data follows the data's own clock rather than the wall clock, and a late or
    undated batch never sets the clock back. A log without any ingested_at goes by answered_at.
    """
    from mastery.plans.mart import refresh_mart_tables

    def refresh(batch: DataFrame, batch_id: int) -> None:
        clock = as_of
        if clock is None:
            latest = F.coalesce(F.max("ingested_at"), F.max("answered_at"))
            clock = read_raw_answers().agg(latest).first()[0]
        refresh_mart_tables(spark, read_raw_answers(), read_raw_shakyo(), fact_dir, clock, days)

    writer = raw_answer_stream.select("ingested_at").writeStream.foreachBatch(refresh)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
