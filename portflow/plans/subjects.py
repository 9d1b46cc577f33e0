"""Every subject of the yearly archives as a table across years, with a profile of its columns.

The columns of a subject are whatever its files name, so a new subject or column
needs no code.  The folder written holds

* ``records``: all files split into rows, by status and subject;
* ``tables/<n>``: one table per subject, listed with its folder in ``table_list``;
* ``rejects``: each archive and file left out, with the reason.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.operators import subject_reports as reports
from portflow.plans.archives import FILE_ROWS_PER_BATCH
from portflow.session import arrow_batch_rows, session_setting, work_folder
from portflow.sources.subjects import SUBJECT_ROWS, subject_rows_of_archives
from portflow.sources.tables import subject_archives

#: Longer values are told apart by their length and digest instead of being sent around.
LONG_VALUE = 64


def _write_tables(rows: DataFrame, accepted: DataFrame, root: str) -> None:
    """One table per subject: its files stacked by column name, absent columns NULL."""
    spark = rows.sparkSession
    headers: dict[str, dict[str, list[str]]] = {}
    for row in accepted.select("subject", "layout", "header").distinct().orderBy("subject", "layout").collect():
        headers.setdefault(row.subject, {})[row.layout] = row.header
    listed = []
    for number, (subject, layouts) in enumerate(headers.items()):
        columns = list(dict.fromkeys(name for header in layouts.values() for name in header))
        listed.append((subject, os.path.join(root, "tables", str(number)), columns))
        if not columns:
            continue  # only empty files
        places = spark.createDataFrame(
            [(layout, [header.index(c) if c in header else None for c in columns]) for layout, header in layouts.items()],
            "layout string, place array<int>",
        )
        records = rows.filter((F.col("status") == "record") & (F.col("subject") == subject)).join(F.broadcast(places), "layout")
        # Names that differ only in case are different columns.
        with session_setting(spark, "spark.sql.caseSensitive", "true"):
            records.select(*[F.get("fields", F.get("place", F.lit(i))).alias(c) for i, c in enumerate(columns)]).write.parquet(listed[-1][1])
    spark.createDataFrame(listed, "subject string, path string, columns array<string>").write.parquet(os.path.join(root, "table_list"))


def profile_columns(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per subject and column: files, rows, filled cells, distinct values and the longest value.

    Distinct values are exact: cells are counted per value first, within tasks
    and then across them, so a value that fills most cells costs no more than another.
    """
    totals = accepted.groupBy("subject").agg(F.sum("records").alias("records"))
    columns = accepted.select("subject", F.explode("header").alias("column_name")).groupBy("subject", "column_name").agg(F.count("*").alias("files"))
    headers = accepted.select("subject", "layout", "header").distinct()
    cells = (
        rows.filter("status = 'record'").select("subject", "layout", "fields")
        .join(F.broadcast(headers), ["subject", "layout"])
        .select("subject", F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))).alias("cell"))
        .select("subject", F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"), F.char_length("cell.value").alias("length"))
        .filter("value is not null")
    )
    value = F.when(F.col("length") > LONG_VALUE, F.sha2("value", 256)).otherwise(F.col("value"))
    counted = cells.groupBy("subject", "column_name", "length", value.alias("value")).agg(F.count("*").alias("cells"))
    found = counted.groupBy("subject", "column_name").agg(
        F.sum("cells").alias("filled"), F.count("*").alias("distinct_values"), F.max("length").alias("max_length")
    )
    return columns.join(totals, "subject").join(found, ["subject", "column_name"], "left").select(
        "subject", "column_name", "files", "records", F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "max_length",
    )


def split_archives(archives: DataFrame, root: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Splits the subject files of ``archives`` into rows and writes them, and what was left out, under ``root``.

    Returns SUBJECT_ROWS; with ``wanted``, records of other subjects are not kept.
    """
    spark = archives.sparkSession
    path = os.path.join(root, "records")
    with arrow_batch_rows(spark, FILE_ROWS_PER_BATCH):
        subject_rows_of_archives(archives, wanted).write.partitionBy("status", "subject").parquet(path)
    rows = spark.read.schema(SUBJECT_ROWS).parquet(path)
    rows.filter("status in ('unreadable', 'rejected')").select("archive_path", "member", "reason").write.parquet(os.path.join(root, "rejects"))
    return rows


def archives_to_tables(archives: DataFrame, root: str) -> DataFrame:
    """Writes the tables of all subjects in ``archives`` under ``root`` and returns the profile of their columns."""
    rows = split_archives(archives, root)
    accepted = rows.filter("status = 'accepted'")
    _write_tables(rows, accepted, root)
    return profile_columns(rows, accepted)


def subject_columns(rows: DataFrame, subject: str, columns: dict[str, str]) -> DataFrame:
    """The records of one subject in SUBJECT_ROWS: ``year`` of the file and ``columns`` (new name: name in the files).

    A column that a file lacks is NULL.
    """
    of_subject = rows.filter(F.col("subject") == subject)
    headers = of_subject.filter("status = 'accepted'").select("layout", "header").distinct()
    fields = [F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1).alias(new) for new, name in columns.items()]
    records = of_subject.filter("status = 'record'").select("member", "layout", "fields")
    return records.join(F.broadcast(headers), "layout").select(file_year(), *fields)


def file_year() -> Column:
    """The digits that start a file's name."""
    return F.regexp_extract("member", "^[0-9]+", 0).try_cast("int").alias("year")


def read_subject(spark: SparkSession, root: str, subject: str) -> DataFrame:
    """The table of one subject that ``archives_to_tables`` wrote under ``root``."""
    row = spark.read.parquet(os.path.join(root, "table_list")).filter(F.col("subject") == subject).first()
    if row is None:
        raise ValueError(f"no accepted file of subject {subject} under {root}")
    return spark.read.schema(", ".join(f"`{c.replace('`', '``')}` string" for c in row.columns)).parquet(row.path)


def subjects_to_tables(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Turns every subject in the yearly archives into one table and profiles its columns."""
    return archives_to_tables(subject_archives(spark, tables_dir), target or work_folder(spark, "subjects"))


# -- reports on subjects that no fact uses ------------------------------------

def _wanted_rows(spark: SparkSession, tables_dir: str, target: str | None, name: str, *wanted: str) -> DataFrame:
    return split_archives(subject_archives(spark, tables_dir), target or work_folder(spark, name), wanted)


def ship_time_breakdown(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hours that ships wait, operate and stand still per installation and year, with the main reason for stoppages."""
    rows = _wanted_rows(spark, tables_dir, target, "ship-time", "Atracacao", "TemposAtracacaoParalisacao")
    calls = subject_columns(rows, "Atracacao", {
        "call_id": "IDAtracacao", "cdtup": "CDTUP", "arrival": "Data Chegada", "berthing": "Data Atracação",
        "operation_start": "Data Início Operação", "operation_end": "Data Término Operação", "unberthing": "Data Desatracação",
    })
    stoppages = subject_columns(rows, "TemposAtracacaoParalisacao", {
        "call_id": "IDAtracacao", "reason": "Motivo", "start": "Data Início", "end": "Data Término",
    })
    covered = rows.filter("status = 'accepted' and subject = 'TemposAtracacaoParalisacao'").select(file_year()).distinct()
    return reports.ship_time_breakdown(calls, stoppages, covered)


def inland_cargo_by_place(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Weight carried inland per waterway, river and region, by year and commodity, with its share of the place."""
    kinds = {"waterway": ("Carga_Hidrovia", "Hidrovia"), "river": ("Carga_Rio", "Rio"), "region": ("Carga_Regiao", "Região")}
    rows = _wanted_rows(spark, tables_dir, target, "inland-cargo", "Carga", *(subject for subject, _ in kinds.values()))
    lines = {
        kind: subject_columns(rows, subject, {"cargo_id": "IDCarga", "place": place, "moved": "Valor Movimentado"})
        for kind, (subject, place) in kinds.items()
    }
    return reports.inland_cargo_by_place(lines, subject_columns(rows, "Carga", {"cargo_id": "IDCarga", "cd_mercadoria": "CDMercadoria"}))


def published_occupancy_check(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Published minutes of berth occupancy per berth and day beside the time that calls imply."""
    figures = {
        "published": "TaxaOcupacao", "published_with_cargo": "TaxaOcupacaoComCarga", "published_by_operation": "TaxaOcupacaoTOAtracacao",
    }
    rows = _wanted_rows(spark, tables_dir, target, "published-occupancy", "Atracacao", *figures.values())
    published = {
        figure: subject_columns(rows, subject, {"id_berco": "IDBerco", "day": "Dia", "minutes": "Minutos Ocupados"})
        for figure, subject in figures.items()
    }
    calls = subject_columns(rows, "Atracacao", {
        "id_berco": "IDBerco", "data_atracacao": "Data Atracação", "data_desatracacao": "Data Desatracação",
    })
    return reports.published_occupancy_check(published, calls)
