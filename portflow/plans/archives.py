"""Jobs over landed archives: unpacking, rejects, inventories and landing by year."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.session import arrow_batch_rows, work_folder
from portflow.sinks import landing
from portflow.sources import archives as ar
from portflow.sources import members as mb
from portflow.sources.tables import landing_archives

# Rows (whole archives or member files) per Arrow batch sent to a Python worker.
FILE_ROWS_PER_BATCH = 4


def expanded_archives(spark: SparkSession, tables_dir: str, with_members: bool = True) -> DataFrame:
    """Every landed archive unpacked: one status row per archive and one row per file member."""
    return ar.expand_archives(landing_archives(spark, tables_dir), with_members)


def stage(df: DataFrame, path: str, arrow_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to a durable folder and read it back (cuts lineage).

    Unpacking is the expensive step; staging it means later steps, retries and
    lost executors re-read the unpacked members instead of re-running it.
    ``arrow_rows`` caps the rows per Arrow batch sent to Python while writing
    (whole files per row make the default batch too large).
    """
    if arrow_rows is None:
        df.write.mode("overwrite").parquet(path)
    else:
        with arrow_batch_rows(df.sparkSession, arrow_rows):
            df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def expand_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file member of every readable ZIP archive."""
    return ar.members_of_format(expanded_archives(spark, tables_dir), "zip")


def expand_tar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per regular file member of every readable TAR / TAR.GZ archive."""
    return ar.members_of_format(expanded_archives(spark, tables_dir), "tar", "tar.gz")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be unpacked: 'unsupported' suffix or 'corrupt' content."""
    return ar.archive_rejects(expanded_archives(spark, tables_dir, with_members=False)).select("archive_path", "reason")


def discover_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years (digit-only archive names) with at least one readable archive holding files."""
    st = ar.archive_status(expanded_archives(spark, tables_dir, with_members=False))
    return (
        st.where((F.col("status") == ar.STATUS_OK) & (F.col("file_members") > 0))
        .select(ar.archive_year_col("archive_path").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, subject, size, record count and header check of every file in readable archives."""
    return mb.file_inventory(ar.archive_members(expanded_archives(spark, tables_dir)))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct header of each subject with the years and number of files using it."""
    return mb.schema_drift_report(ar.archive_members(expanded_archives(spark, tables_dir)))


def scan_skip_bad_files(
    spark: SparkSession, tables_dir: str, subject: str = "Carga_Conteinerizada"
) -> DataFrame:
    """Rejected files of one subject: (archive_path, member, reason)."""
    m = ar.archive_members(expanded_archives(spark, tables_dir))
    m = m.where(F.col("member").rlike(rf"^\d+{subject}\.txt$")).withColumn("year", mb.member_year("member"))
    v = mb.file_verdicts(mb.split_records(m, with_records=False))
    return v.where(F.col("status") == "rejected").select("archive_path", "member", "reason")


def accepted_subject_rows(
    spark: SparkSession, tables_dir: str, subject: str = "Carga_Conteinerizada"
) -> DataFrame:
    """Rows of the accepted files of one subject, aligned by header name."""
    m = ar.archive_members(expanded_archives(spark, tables_dir))
    m = m.where(F.col("member").rlike(rf"^\d+{subject}\.txt$")).withColumn("year", mb.member_year("member"))
    return mb.subject_rows(mb.split_records(m), subject)


def land_archives(archives: DataFrame, landing_dir: str, rejects_dir: str, stage_dir: str) -> None:
    """Unpack ``archives`` once, record rejects and land each year's newest readable archive."""
    expanded = stage(ar.expand_archives(archives), stage_dir, arrow_rows=FILE_ROWS_PER_BATCH)
    landing.write_rejects(expanded, rejects_dir)
    landing.land(landing.landed_members(expanded, archives), landing_dir)


def land_yearly_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole archive table and return the landed files."""
    root = work_folder(spark, "landing")
    land_archives(
        landing_archives(spark, tables_dir),
        os.path.join(root, "landed"),
        os.path.join(root, "rejects"),
        os.path.join(root, "expanded"),
    )
    return landing.read_landed(spark, os.path.join(root, "landed"))


def reland_year_partition(
    spark: SparkSession, tables_dir: str, cutoff: str = "2021-01-31"
) -> DataFrame:
    """Land archives modified before ``cutoff``, then re-land the rest on top."""
    root = work_folder(spark, "reland")
    archives = landing_archives(spark, tables_dir)
    before = F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz")
    landed = os.path.join(root, "landed")
    for i, part in enumerate([archives.where(before), archives.where(~before)]):
        land_archives(
            part, landed, os.path.join(root, f"rejects-{i}"), os.path.join(root, f"expanded-{i}")
        )
    return landing.read_landed(spark, landed).select(
        "year", "member", "archive_path", "length", "content"
    )


def empty_input_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a load may proceed: files accepted and rejected among readable archives' members.

    One row: ``accepted_files``, ``rejected_files`` and ``proceed`` (true when at
    least one file of calls is accepted; a header-only file counts as accepted).
    """
    m = ar.archive_members(expanded_archives(spark, tables_dir)).withColumn("year", mb.member_year("member"))
    v = mb.file_verdicts(mb.split_records(m, with_records=False))
    return v.agg(
        F.count_if(F.col("status") == "accepted").alias("accepted_files"),
        F.count_if(F.col("status") == "rejected").alias("rejected_files"),
        (F.count_if(mb.accepted_berthing_file()) > 0).alias("proceed"),
    )
