"""Keeping a current-state table up to date by merging deliveries by key.

The table is cut into parts by ranges of its key.  A merge reads and writes only
the parts that hold a key of the delivery, so a small delivery costs little
however large the table is; keys are given out in order, so new rows and late
corrections fall into few parts.

Parts are stored under numbered, immutable versions
(``<table>/version=<n>/part=<p>``); a version is complete once Spark's
``_SUCCESS`` marker is written, and the newest complete version that has a part
holds its current rows.  Because "latest" is a total order on rows (see
``operators.versions``), merging is associative and idempotent: any batching of
the same deliveries, a repeated batch, or a restart after a stop in the middle of
a write (the incomplete version is ignored and rewritten) all give the same
table.  Versions are never removed, so readers are never disturbed; those that
hold no current part can be deleted whenever no reader uses them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portflow.operators.versions import latest_versions

#: Keys in a part, and so the most rows that it can hold.
PART_KEYS = 1_000_000

_VERSION = re.compile(r"^version=(\d+)$")
_PART = re.compile(r"^part=(-?\d+)$")


def _files(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbered(spark: SparkSession, folder: str, name: re.Pattern) -> list[int]:
    """The numbers of the folders below ``folder`` whose names match ``name``."""
    path, fs = _files(spark, folder)
    found = [name.match(status.getPath().getName()) for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(m[1]) for m in found if m)


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    def complete(version: int) -> bool:
        path, fs = _files(spark, f"{table_dir}/version={version}/_SUCCESS")
        return fs.exists(path)

    return [v for v in _numbered(spark, table_dir, _VERSION) if complete(v)]


def current_parts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder that holds the current rows of each part."""
    return {
        part: f"{table_dir}/version={version}/part={part}"
        for version in complete_versions(spark, table_dir)
        for part in _numbered(spark, f"{table_dir}/version={version}", _PART)
    }


def _schema(spark: SparkSession, table_dir: str) -> StructType:
    return spark.read.parquet(f"{table_dir}/schema").schema


def _read(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All current rows; None if nothing was ever merged."""
    if not complete_versions(spark, table_dir):
        return None
    return _read(spark, _schema(spark, table_dir), list(current_parts(spark, table_dir).values()))


def part_of(key: str, part_keys: int) -> Column:
    """The part that a key belongs to; rows without a key share part 0 with the first keys."""
    return F.coalesce(F.floor(F.col(key) / part_keys), F.lit(0)).cast("bigint")


def merge_batch(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    key: str = "id_atracacao",
    time_col: str = "loaded_at",
    year_col: str = "file_year",
    part_keys: int = PART_KEYS,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Merge ``batch`` into the table; returns the new version number.

    ``combine`` makes the new rows of a part from its old rows and those of the
    batch; by default the latest version of each key stays.  It must give the
    same rows however deliveries are split, as ``DataFrame.distinct`` does, and
    keep the column ``part`` that rows have besides their own.

    ``key`` is an integer column.  ``part_keys`` must stay the same for the life
    of a table.
    """
    versions = complete_versions(spark, table_dir)
    if not versions:
        batch.limit(0).write.mode("overwrite").parquet(f"{table_dir}/schema")
    schema, parts = _schema(spark, table_dir), current_parts(spark, table_dir)
    touched = [row[0] for row in batch.select(part_of(key, part_keys)).distinct().collect()]
    current = _read(spark, schema, [parts[p] for p in touched if p in parts])
    # Dealt by part once, rows need no other shuffle to be combined and written.
    rows = current.unionByName(batch.select(*schema.names)).withColumn("part", part_of(key, part_keys)).repartition("part")
    merged = combine(rows) if combine else latest_versions(rows, key, time_col, year_col, within=("part",))
    new = versions[-1] + 1 if versions else 0
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{table_dir}/version={new}")
    return new
