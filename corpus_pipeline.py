"""Turn a folder of crawled documents into packed training sequences.

Each stage takes (session, documents, tables folder).  Its result is written as
Parquet in the session's shared folder and read again as the next stage's
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetflow.llm.near_duplicates import group_near_duplicates
from fleetflow.llm.packing import document_pieces, pack_pieces
from fleetflow.llm.quality import rate_documents
from fleetflow.llm.shared_folder import write_and_read
from fleetflow.llm.surrogates import replace_personal_data


def _without(documents: DataFrame, rated: DataFrame) -> DataFrame:
    """Documents but those that ``rated`` does not keep; a document without an id stays."""
    return documents.join(rated.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(documents, rate_documents(documents, spark.read.parquet(f"{tables}/labels.parquet")))


def keep_one_copy(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(documents, group_near_duplicates(documents))


def hide_people(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by surrogates."""
    replaced = replace_personal_data(documents, "corpus").select(documents.columns)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else replaced


def pack(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Tokenise and place every document in sequences of 2048 tokens."""
    return pack_pieces(document_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), ["doc_id", "piece"])


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_copy), ("personal data", hide_people), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = write_and_read(stage(spark, documents, tables))
    return STAGES[-1][1](spark, documents, tables)
