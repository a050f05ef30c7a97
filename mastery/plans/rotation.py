"""Change of the pseudonymisation salt: every stored learner id gets a new one, and history stays joined.

A new id is a salted hash of the old id, so no raw account id is needed. Ingest applies the same steps after its own
hash and thus gives returning learners the ids that their history has now.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.plans.context import Tables, run_dir
from mastery.sources import storage
from mastery.sources.tables import read_path

NEW_SALT_CONF, NEW_SALT_VARIABLE = "spark.mastery.salt.new", "MASTERY_NEW_SALT"
# Each stored table, the time that dates its partitions (None: date_id), and its partition column.
TABLES = {
    "answer_log": ("answered_at", storage.LOG_PARTITION), "shakyo_log": ("executed_at", storage.LOG_PARTITION),
    "fact_answer": (None, storage.FACT_PARTITION), "fact_shakyo": (None, storage.FACT_PARTITION),
}


def rotated(old_id: Column | str, salt: str) -> Column:
    """The id that replaces ``old_id`` under a new salt: lower-case hex SHA-256 of the salt followed by the old id."""
    return F.sha2(F.concat(F.lit(salt), F.col(old_id) if isinstance(old_id, str) else old_id), 256)


def rotated_through(first_id: Column | str, salts: list[str]) -> Column:
    """The current id of a learner whose id under the first salt is ``first_id``, after rotations to ``salts`` in order."""
    return reduce(rotated, salts, F.col(first_id) if isinstance(first_id, str) else first_id)


def rotate_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, new_salt: str, salt_version: int) -> DataFrame:
    """Writes the tables under their names to ``folder`` with new ids, and the salt's version beside them.

    The old tables stay as they are until the caller points to the new folder, so a failed rotation costs nothing. The version is
    written last and marks a complete set. Returns one row per learner: the new id, the version and the rows in each table.
    """
    counts = []
    for name, rows in tables.items():
        dated_by, partition = TABLES[name]
        rows = rows.withColumn("user_id_hash", rotated("user_id_hash", new_salt))
        if dated_by:
            rows = rows.withColumn(partition, F.to_date(dated_by))
        storage.write_fact(rows, f"{folder}/{name}", partition)
        held = read_path(spark, f"{folder}/{name}", name).groupBy("user_id_hash").agg(F.count("*").alias("n"))
        counts.append(held.withColumn("table_name", F.lit(name)))
    spark.createDataFrame([(salt_version,)], "salt_version long").write.parquet(f"{folder}/salt_version")
    by_table = [F.coalesce(F.sum(F.when(F.col("table_name") == name, F.col("n"))), F.lit(0)).alias(f"{name}_rows") for name in TABLES]
    found = reduce(DataFrame.unionByName, counts).groupBy("user_id_hash").agg(*by_table)
    return found.select("user_id_hash", F.lit(salt_version).cast("long").alias("salt_version"), *(f"{name}_rows" for name in TABLES))


def rotate_salt(spark: SparkSession, root: str) -> DataFrame:
    """Replace every stored learner id after a change of salt; the new salt comes from the session or the environment."""
    salt = spark.conf.get(NEW_SALT_CONF, None) or os.environ.get(NEW_SALT_VARIABLE)
    if not salt:
        raise ValueError(f"set {NEW_SALT_CONF} in the session or {NEW_SALT_VARIABLE} in the environment")
    t = Tables(spark, root)
    return rotate_tables(spark, {name: getattr(t, name) for name in TABLES}, run_dir(spark, "rotate_salt"), salt, salt_version=2)
