"""The corpus operators applied to the tables in a folder.

Each function takes a Spark session and the folder, applies one operator to the whole table it is
meant for, and returns one row per document (or piece, query hit or repeated passage).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastery.llm.alignment import align_tokens
from mastery.llm.jaccard_join import link_near_duplicates
from mastery.llm.language import identify_languages
from mastery.llm.mixing import mix_sources
from mastery.llm.nearest import nearest_vectors
from mastery.llm.packing import pack_documents
from mastery.llm.passages import find_repeated_passages
from mastery.llm.personal_data import find_personal_data
from mastery.llm.phrases import find_phrases
from mastery.llm.quality import judge_quality
from mastery.llm.sharding import assign_shards
from mastery.llm.tables import read_table
from mastery.llm.token_files import read_token_files, write_token_files
from mastery.llm.toxicity import score_toxicity
from mastery.session import new_run_dir


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    return mix_sources(read_table(spark, root, "documents"))


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts along a curve over its metadata."""
    placed = assign_shards(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index"
    )


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learnt from."""
    return identify_languages(read_table(spark, root, "documents"), held_out_fold(4, 2))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them is never learnt from."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), held_out_fold(3, 1))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, by kind."""
    return find_personal_data(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; ``tokenizer`` defaults to word_bpe_49k.json in $TOKENIZER_DIR."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer or word_tokenizer())


def word_tokenizer() -> str:
    """Path of the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, among all, of each whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sets of four-word shingles that are 85 % equal."""
    return link_near_duplicates(read_table(spark, root, "documents"), shingle_words=4, similarity=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that repeats one of another document, and which document keeps it."""
    return find_repeated_passages(read_table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents' token ids to files and lists from them where each document lies.

    ``tokenizer`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    documents = read_table(spark, root, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(documents, path, new_run_dir(spark, "token-ids")))


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual their pairs of tokens are.

    ``folder`` holds byte_bpe_50k.json and piece_bpe_32k.model and defaults to $TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return find_phrases(read_table(spark, root, "documents"))
