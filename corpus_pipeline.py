"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and the folder of the tables. Between
stages the documents are written as Parquet and read again, so a lost executor or a failed run
never costs more than one stage; what a stage stored on its way is then removed. All but the last return the columns of ``documents``; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.llm import queries
from mastery.llm.jaccard_join import link_near_duplicates
from mastery.llm.language import language_labeller
from mastery.llm.mixing import mixed_documents
from mastery.llm.packing import pack_documents
from mastery.llm.personal_data import redact_personal_data
from mastery.llm.tables import intermediates_removed, joined_in_place, kept, read_table, with_row_keys

# Below this mean probability of its best language a text counts as none of those known.
LEAST_CERTAIN = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no known language fits."""
    label = F.pandas_udf(language_labeller(docs, F.lit(False)), "lang_pred string, score double")
    return docs.where(label("text")["score"] >= LEAST_CERTAIN)  # texts of no known language score 0


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-equal shingle sets the one with the smallest id stays."""
    rows = with_row_keys(docs, "__row", "numbered-documents")
    with intermediates_removed(spark):
        groups = link_near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=5, similarity=80)
        placed = groups.join(rows.select(F.col("__row").alias("row"), F.col("doc_id").alias("id")), F.col("doc_id") == F.col("row"))
        # A row without an id stays only where none of its group has one.
        first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
        stays = kept(placed.groupBy("component_id").agg(first).select(F.col("first.row").alias("__row")), "rows-that-stay")
    return joined_in_place(rows, stays, "__row").drop("__row")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources have their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the mix and packs it into sequences of 2048 tokens."""
    return pack_documents(docs, queries.word_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediates_removed(spark):
            docs = kept(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
