"""Upkeep of a stored mart: refresh it in place, and rehearse its recovery from the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.operators import dims
from mastery.operators import mart as ops
from mastery.operators.fences import merge_counts, time_counts
from mastery.operators.mart import DEFAULT_AS_OF, DEFAULT_DAYS
from mastery.plans.context import Tables, run_dir
from mastery.plans.mart import BACKFILL_MART_SQL, refresh_answers, refresh_shakyo
from mastery.sources import storage
from mastery.sources.tables import read_path, stream_table

TIME_COUNTS = "user_id_hash string, topic_id string, time_sec long, n long"
REPORT = "table_name string, rows_before long, rows_inserted long, rows_changed long, rows_after long"


def upsert_stored_topics(spark: SparkSession, path: str, release: DataFrame) -> tuple[int, int]:
    """Merge a catalogue release into the stored topic dimension; returns topics inserted and changed."""
    stored, release = read_path(spark, path, "dim_topic"), dims.load_topics(release)
    whole = lambda rows, name: rows.select("topic_id", F.struct(*dims.TOPIC_COLUMNS).alias(name))
    both = whole(release, "new").join(whole(stored, "old"), "topic_id", "left")
    is_new = F.col("old").isNull()
    inserted, changed = both.agg(F.count_if(is_new), F.count_if(~is_new & (F.col("new") != F.col("old")))).first()
    if inserted or changed:
        dims.upsert_dim_topic(stored, release).checkpoint().write.mode("overwrite").parquet(path)
    return inserted, changed


def insert_stored(spark: SparkSession, path: str, name: str, rows: DataFrame) -> tuple[int, int]:
    """Append the rows whose id (first column) the stored dimension lacks; returns their number, and 0 changed."""
    stored = read_path(spark, path, name)
    fresh = rows.select(*stored.columns).join(stored.select(stored.columns[0]), stored.columns[0], "left_anti").checkpoint()
    inserted = fresh.count()
    if inserted:
        fresh.write.mode("append").parquet(path)
    return inserted, 0


def update_time_counts(spark: SparkSession, raw_stream: DataFrame, path: str) -> DataFrame:
    """Counts the answers that reached the raw log since the last call and returns the counts of all.

    ``raw_stream`` reads the raw answer log as a stream. Its checkpoint under ``path`` knows which files are counted, and each
    batch writes a part of its own, so that a repeated batch replaces its part and no row counts twice.
    """
    spark.createDataFrame([], TIME_COUNTS).write.mode("ignore").parquet(f"{path}/counts/batch=-1")

    def add(rows: DataFrame, batch_id: int) -> None:
        time_counts(rows).write.mode("overwrite").parquet(f"{path}/counts/batch={batch_id}")

    writer = raw_stream.select("user_id_hash", "topic_id", "time_sec").writeStream.foreachBatch(add)
    writer.option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start().awaitTermination()
    return merge_counts(spark.read.schema(TIME_COUNTS).parquet(f"{path}/counts"))


def refresh_stored_tables(
    spark: SparkSession, lake: str, raw_answers: DataFrame, raw_shakyo: DataFrame, release: DataFrame,
    as_of=DEFAULT_AS_OF, days: int | None = DEFAULT_DAYS, counts: DataFrame | None = None,
) -> DataFrame:
    """Bring the mart stored under ``lake`` (the layout of ``create_tables``) up to date where it lies.

    Missing tables are created. Returns for each table its rows before and after, and how many were
    inserted or changed. A second run with the same inputs changes nothing. Given the ``counts`` of
    :func:`update_time_counts`, the answer fact's refresh reads only the lookback of the raw log.
    """
    paths = storage.create_tables(spark, lake)
    count = lambda name: read_path(spark, paths[name], name).count()
    total = lambda changes, what: sum(r[what] for r in changes)

    def answers() -> tuple[int, int]:
        changes = refresh_answers(spark, raw_answers, paths["fact_answer"], as_of, days, counts)
        return total(changes, "inserted"), total(changes, "changed")

    def drills() -> tuple[int, int]:
        return total(refresh_shakyo(spark, raw_shakyo, paths["fact_shakyo"], as_of, days), "inserted"), 0

    steps = {
        "dim_topic": lambda: upsert_stored_topics(spark, paths["dim_topic"], release),
        "dim_date": lambda: insert_stored(spark, paths["dim_date"], "dim_date", dims.build_dim_date(spark)),
        "dim_user": lambda: insert_stored(spark, paths["dim_user"], "dim_user", dims.fill_dim_user(raw_answers, raw_shakyo)),
        "fact_answer": answers,
        "fact_shakyo": drills,
    }
    return spark.createDataFrame([(name, count(name), *step(), count(name)) for name, step in steps.items()], REPORT)


def refresh_stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the given mart without its learner dimension, refresh it in place, report what changed."""
    t, lake = Tables(spark, root), run_dir(spark, "stored_mart")
    for name in ("fact_answer", "fact_shakyo"):
        storage.write_fact(getattr(t, name), f"{lake}/mart/{name}")
    for name in ("dim_topic", "dim_date"):
        getattr(t, name).write.parquet(f"{lake}/mart/{name}")
    counts = update_time_counts(spark, stream_table(spark, root, "answer_log"), f"{lake}/mart/answer_times")
    return refresh_stored_tables(spark, lake, t.answer_log, t.shakyo_log, t.topic_release, counts=counts)


def fact_differences(name: str, stored: DataFrame, rebuilt: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows of a fact, by id (the first of ``columns``), that differ between what is stored and what is rebuilt."""
    side = lambda rows, alias: rows.select(F.col(columns[0]).alias("row_id"), F.struct(*columns).alias(alias))
    both = side(stored, "stored").join(side(rebuilt, "rebuilt"), "row_id", "full_outer")
    differs = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"rebuilt.{c}")), F.lit(c)) for c in columns[1:]]
    matched = F.col("stored").isNotNull() & F.col("rebuilt").isNotNull()
    changed = F.when(matched, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    kind = F.when(F.col("rebuilt").isNull(), "only_stored").when(F.col("stored").isNull(), "only_rebuilt").otherwise("changed")
    found = both.select(
        F.lit(name).alias("table_name"), "row_id", kind.alias("difference"), changed.alias("changed_columns"),
        F.col("stored.date_id").alias("stored_date"), F.col("rebuilt.date_id").alias("rebuilt_date"),
    )
    return found.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))


def audit_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both facts from the raw logs and list every row in which the stored ones differ."""
    t = Tables(spark, root)
    answers = fact_differences("fact_answer", t.fact_answer, ops.backfill_answers(t.answer_log), ops.ANSWER_FACT_COLUMNS)
    drills = fact_differences("fact_shakyo", t.fact_shakyo, ops.backfill_shakyo(t.shakyo_log), ops.SHAKYO_FACT_COLUMNS)
    return answers.unionByName(drills)


# Reference SQL (DuckDB dialect): the answers' part of the audit, without the names of changed columns.
AUDIT_ANSWERS_SQL = f"""
WITH r AS ({BACKFILL_MART_SQL}), s AS (SELECT * FROM fact_answer)
SELECT coalesce(s.answer_id, r.answer_id) AS row_id,
       CASE WHEN r.answer_id IS NULL THEN 'only_stored' WHEN s.answer_id IS NULL THEN 'only_rebuilt' ELSE 'changed' END AS difference,
       s.date_id AS stored_date, r.date_id AS rebuilt_date
FROM s FULL JOIN r ON s.answer_id = r.answer_id
WHERE s.answer_id IS NULL OR r.answer_id IS NULL
   OR (s.user_id_hash, s.question_id, s.topic_id, s.answered_at, s.date_id, s.is_correct, s.time_sec, s.time_outlier_flag)
      <> (r.user_id_hash, r.question_id, r.topic_id, r.answered_at, r.date_id, r.is_correct, r.time_sec, r.time_outlier_flag)
   OR s.confidence IS DISTINCT FROM r.confidence OR s.device IS DISTINCT FROM r.device OR s.session_id IS DISTINCT FROM r.session_id
"""
