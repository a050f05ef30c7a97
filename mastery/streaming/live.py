"""Live count of distinct answers per learner and UTC day, absorbing resends and late rows.

Spark's state store keeps the winning copy of each answer id: the greatest by arrival, then by the
tie order of the batch dedup. Each micro-batch writes the winners that it changed under its batch id
(overwritten on replay), so the sink is idempotent. The greatest stored winner of an id is its
current one, so the counts do not depend on how rows are cut into micro-batches or on arrival order.

State grows with the number of distinct answer ids, as any exact dedup with unbounded
lateness must; configure the RocksDB state store provider for large deployments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from mastery import schemas
from mastery.operators.mart import ANSWER_TIE_ORDER

ORDER = ("ingested_at", *ANSWER_TIE_ORDER)
WINNER_SCHEMA = StructType([
    StructField("answer_id", StringType()),
    StructField("latest", StructType([StructField(c, schemas.ANSWER_LOG[c].dataType) for c in ORDER])),
])


def start_live_daily_attempts(
    raw_stream: DataFrame, winner_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the live count query over a stream of raw answer-log rows."""
    # Structs compare field by field with nulls lowest, which is the order of the dedup.
    winners = raw_stream.groupBy("answer_id").agg(F.max(F.struct(*ORDER)).alias("latest"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{winner_path}/batch_id={batch_id}")

    writer = winners.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).outputMode("update").start()


def read_live_counts(spark: SparkSession, winner_path: str) -> DataFrame:
    """Current number of answers per (learner, date)."""
    stored = spark.read.schema(WINNER_SCHEMA).parquet(winner_path)
    current = stored.groupBy("answer_id").agg(F.max("latest").alias("latest"))
    day = F.to_date("latest.answered_at").alias("answer_date")
    return current.groupBy(F.col("latest.user_id_hash").alias("user_id_hash"), day).agg(F.count("*").alias("n_answers"))
