"""Declared-schema table readers.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of files). Every
read passes the declared schema from :mod:`mastery.schemas`, so nothing is inferred and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mastery import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schemas.nullable_copy(schema)).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a known table from an explicit path (for tables this package wrote)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schemas.nullable_copy(schema)).parquet(path)


def stream_path(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a known table as a stream of Parquet files, with its declared schema.

    ``path`` is normally a folder that new files land in. A single file is also accepted: its
    folder is watched with a filter on the file name.
    """
    reader = spark.readStream.schema(schemas.nullable_copy(schemas.TABLES[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, file_name = os.path.split(local)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_path(spark, table_path(root, name), name, max_files_per_trigger)
