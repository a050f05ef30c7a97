"""Shared job context: table access, parameters from the session, working folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mastery.session import apply_session_config, new_run_dir, shared_dir
from mastery.sources.tables import read_table

SALT_CONF = "spark.mastery.salt"
SALT_VARIABLE = "MASTERY_SALT"


class Tables:
    """Lazy, declared-schema access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_session_config(spark)
        shared_dir(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def salt_of(spark: SparkSession) -> str:
    """The pseudonymisation salt, from the session or else the environment. There is no default."""
    salt = spark.conf.get(SALT_CONF, None) or os.environ.get(SALT_VARIABLE)
    if not salt:
        raise ValueError(f"set {SALT_CONF} in the session or {SALT_VARIABLE} in the environment; without a salt, ids could be guessed")
    return salt


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
