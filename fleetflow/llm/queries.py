"""The operators applied to whole tables in a folder, one function of (spark, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetflow.llm import byte_bpe, fingerprints, packing, quality
from fleetflow.llm.likelihood import score_documents
from fleetflow.llm.main_text import extract_main_text
from fleetflow.llm.near_duplicates import group_near_duplicates
from fleetflow.llm.sharding import assign_shards
from fleetflow.llm.surrogates import replace_personal_data
from fleetflow.llm.token_counts import count_tokens
from fleetflow.llm.url_filter import judge_urls
from fleetflow.llm.vector_codes import codebooks_digest, compress_vectors


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of every document and what they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), ranks).drop("offsets")
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    pieces = packing.document_pieces(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("word_bpe_49k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, ["doc_id", "piece"])


def quality_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures and the keep-or-drop verdict for every document."""
    return quality.rate_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))


def order_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited version of it."""
    return fingerprints.compare_edited(spark.read.parquet(f"{tables}/documents.parquet"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)


def surrogate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return replace_personal_data(documents, "corpus").select("doc_id", "text", "n_replaced")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model and word-count scores of every document."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and tokens in every document."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one of 64 shards that it belongs to."""
    return assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), [f"shard-{i:02}" for i in range(64)], ["doc_id"])


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path and whether to keep it, by rules or by its path template."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all vectors, their errors, and the digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
