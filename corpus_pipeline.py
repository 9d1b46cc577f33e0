"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables; its result is written and read again as the next input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm import line_dedup, packing, queries, simhash, toxicity
from portflow.llm.common import staged
from portflow.llm.decontamination import benchmark_hits


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are more likely clean than toxic."""
    scored = toxicity.score_severity(docs, queries.severity_model(spark, sf_dir))
    return scored.filter(~F.col("toxic")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many sites share; every document stays."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by a number of their own.  A row with a null id stays if
    no row with an id is in its group; of repeated rows one stays; rows that share
    an id but not their text are different documents.
    """
    rows = staged(docs.select("*", F.monotonically_increasing_id().alias("row_number")), "numbered-documents")
    groups = simhash.near_duplicates(rows, queries.SHINGLE_WORDS, queries.MAX_BITS, id_column="row_number")
    members = rows.select("doc_id", "row_number").join(groups.withColumnRenamed("doc_id", "row_number"), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_number"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_number")
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, found again by their text as ids may be null or repeated."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    found = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="text_key")
    hits = staged(found.select(F.col("doc_id").alias("text_key")).distinct(), "leaks")
    return keyed.join(hits, "text_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences; returns their pieces with token ids."""
    return packing.pack_documents(docs, queries.byte_tokenizer(), queries.END_ID, queries.WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
