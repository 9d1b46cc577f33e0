"""What the corpus operators share: staged tables, samples of labelled texts, slices of batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.session import work_folder


def staged(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later joins plan from the table's real size.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` documents, taken in the order of a hash of their id.

    ``labels`` has columns doc_id and label; rows without a label are ignored.
    Only ids are sorted, and as there are at most ``rows`` of them they are sent
    to where the texts are, instead of moving texts.
    """
    chosen = (
        labels.filter("label is not null")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return staged(sample.select("text", "label"), "training-sample")


def runs(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive (from, to) ranges whose sizes add up to about ``limit``.

    Bounds what a task holds at once; one value above the limit is a run of its own.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as U+0100 onwards."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
