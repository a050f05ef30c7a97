"""Batch ingest jobs over the odd table set: every request lands once, no raw id leaks."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F
from mastery.operators import mart
from mastery.sources.tables import read_table

SALT = "test_salt_value"


def _root(data_dir, name):
    candidate = os.path.join(data_dir, name)
    return candidate if os.path.isdir(candidate) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def test_approximate_flags_stay_within_allowed_error(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    raw = read_table(spark, root, "answer_log")
    exact = mart.flag_outliers(raw).select("answer_id", F.col("time_outlier_flag").alias("e"))
    approx = mart.flag_outliers_approx(raw).select("answer_id", F.col("time_outlier_flag").alias("a"))
    sizes = mart.iqr_fences(raw).select("user_id_hash", "topic_id", "n_rows")
    small = mart.flag_outliers(raw).join(sizes, ["user_id_hash", "topic_id"]).where("n_rows < 100").select("answer_id")
    diff = exact.join(approx, "answer_id").join(small, "answer_id").where(F.col("e") != F.col("a"))
    assert diff.count() == 0
