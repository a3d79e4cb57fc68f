"""From raw documents to model-ready pieces, in five stages.

Each stage takes what the one before it kept, reads the further tables that it
needs from the data folder, and returns documents with all their columns; the
last one returns their pieces.  ``run`` writes every stage's result to the
shared output folder and reads it back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm import decontamination, near_duplicates, personal_data, quality_ranking, sentence_pieces
from tracksmith.llm.key_filter import without_keys
from tracksmith.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return quality_ranking.good_documents(docs, read_table(spark, data_dir, "labels"))


def without_found(docs: DataFrame, name: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` ``find`` returns.

    ``find`` gets a number of each row as its ``doc_id``, stored with the table,
    so rows with null or repeated ids are told apart.
    """
    # Hashed, since the filter of keys needs them spread; different numbers have different hashes.
    rows = stored(docs.withColumn("_row", F.xxhash64(F.monotonically_increasing_id())), f"{name}_rows")
    found = find(rows.withColumn("doc_id", F.col("_row")).drop("_row"))
    return without_keys(rows, stored(found.select(F.col("doc_id").alias("_row")), name), "_row").drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Copies count as such whatever their ids; documents without words stay.
    """
    return without_found(docs, "dropped_copies", lambda rows: near_duplicates.near_duplicates(rows).where("not kept"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with other figures or names, whatever their ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return without_found(docs, "contaminated_documents", lambda rows: decontamination.contaminated_documents(rows, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kinds."""
    return personal_data.mask_personal_data(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentence_pieces.encode_and_check(docs, sentence_pieces.default_model())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", mask_personal_data),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
