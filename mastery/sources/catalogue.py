"""Topic catalogue source: the YAML file in which the catalogue is maintained."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mastery.operators.dims import load_topics

try:
    import yaml
except ImportError:  # only this source needs it
    yaml = None

FIELDS = {"topic_id": "id", "major_category": "major", "minor_category": "minor", "weight": "weight", "target_pass_rate": "target_pass_rate"}


def read_topic_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Typed topic rows from the entries under ``topics`` in a UTF-8 YAML file; other keys are ignored.

    Scalars are taken as they are written, so a category named ``No`` or ``2024`` stays text. A file without topics
    raises EmptyCatalogueError before anything is written.
    """
    if yaml is None:
        raise ModuleNotFoundError("reading a topic catalogue needs PyYAML")

    def entries(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in files:
            for text in file["value"]:
                catalogue = yaml.load(text, yaml.BaseLoader)
                topics = catalogue.get("topics") if isinstance(catalogue, dict) else None
                yield pd.DataFrame([{name: topic[key] for name, key in FIELDS.items()} for topic in topics or []], columns=list(FIELDS))

    text = spark.read.text(path, wholetext=True)
    return load_topics(text.mapInPandas(entries, ", ".join(f"{name} string" for name in FIELDS)))
