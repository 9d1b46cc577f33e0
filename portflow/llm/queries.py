"""Every corpus operator applied to the whole tables of one folder.

Each function takes the session and a folder of ``<table>.parquet`` datasets:
documents (doc_id, text, lang, source), pages (page_id, url, html), benchmark
(item_id, text), labels (doc_id, quality, toxic) and embeddings (vec_id, embedding).
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm import exact_dedup, language_id, line_dedup, packing, quality, simhash, token_counts, toxicity, warc
from portflow.llm.centroids import cluster_vectors
from portflow.llm.decontamination import benchmark_hits
from portflow.llm.lexical_search import index_documents, ranked_documents
from portflow.llm.nearest_vectors import most_similar

#: Near-duplicates: words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Packing: the id that ends a document, and tokens in a sequence.
END_ID, WINDOW = 1, 2048


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with equal texts; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are close."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def severity_model(spark: SparkSession, sf_dir: str) -> toxicity.SeverityModel:
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train_severity(_table(spark, sf_dir, "documents"), labels)


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.score_severity(docs, severity_model(spark, sf_dir)).drop("text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as web archives and read back."""
    records = warc.archive_round_trip(_table(spark, sf_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return token_counts.token_counts(_table(spark, sf_dir, "documents"), byte_tokenizer())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.train_languages(docs.select("doc_id", "text", "lang").filter(~_held_out(4, 2)))
    return language_id.identify_languages(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of those with a label."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(docs, labels.filter(~_held_out(3, 1)))
    return quality.score_quality(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted", "bad_lines")


def shared_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.drop_shared_lines(_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), byte_tokenizer(), END_ID, WINDOW)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that say most of what a benchmark item says, for every item."""
    return ranked_documents(index_documents(_table(spark, sf_dir, "documents")), _table(spark, sf_dir, "benchmark"), 10)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(_table(spark, sf_dir, "embeddings"), clusters=8, rounds=10, components=64, scale=1024, seed=3)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar embeddings for every fiftieth one."""
    return most_similar(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5, 256)
