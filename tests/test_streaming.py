"""Streams equal the batch jobs, survive a restart, and do not depend on batch boundaries."""

import os

from pyspark.sql import functions as F
from mastery.sources.tables import read_table, stream_path
from mastery.streaming.live import read_live_counts, start_live_daily_attempts
from oracle import compare, duck

SALT = "test_salt_value"
COLS = ["answer_id", "user_id_hash", "question_id", "topic_id", "answered_at", "is_correct", "time_sec",
        "confidence", "device", "session_id"]


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one folder per part, to feed a stream file by file."""
    with_part = df.withColumn("_p", F.abs(F.xxhash64("body", "received_at", "subject")) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src_dir, dst_dir, index):
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    for f in files:
        os.rename(os.path.join(src_dir, f), os.path.join(dst_dir, f"batch{index}-{f}"))


LIVE_SQL = """
SELECT user_id_hash, CAST(timezone('UTC', answered_at) AS DATE) AS answer_date, count(*) AS n_answers
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY answer_id ORDER BY ingested_at DESC NULLS LAST,
               answered_at DESC NULLS LAST, time_sec DESC NULLS LAST, is_correct DESC NULLS LAST,
               confidence DESC NULLS LAST, device DESC NULLS LAST, session_id DESC NULLS LAST,
               question_id DESC NULLS LAST, user_id_hash DESC NULLS LAST, topic_id DESC NULLS LAST) AS rn
        FROM answer_log) WHERE rn = 1)
GROUP BY 1, 2
"""


def test_live_counts_in_several_batches_out_of_order(spark, data_dir, scratch):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    root = odd if os.path.isdir(odd) else os.path.join(data_dir, "odd")
    raw = read_table(spark, root, "answer_log")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    with_part = raw.withColumn("_p", F.abs(F.xxhash64("answer_id", "time_sec", "ingested_at")) % 3)
    for p in (2, 0, 1):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{scratch}/parts/{p}")
        _move_in(f"{scratch}/parts/{p}", feed, p)
        q = start_live_daily_attempts(stream_path(spark, feed, "answer_log", 1), f"{scratch}/deltas", f"{scratch}/ck")
        q.awaitTermination()
    problems = compare(read_live_counts(spark, f"{scratch}/deltas"), duck(root), LIVE_SQL)
    assert not problems, problems
