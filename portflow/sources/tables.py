"""The subject tables as delivered, one Parquet dataset per table in a folder.

Column names follow the delivered tables (snake case); every text value stays
exactly as delivered.  Readers only declare the dataset: Catalyst prunes the
columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of each subject table, in table order.
PORT_CALL_COLUMNS = [
    "id_atracacao", "cdtup", "id_berco", "berco", "porto_atracacao", "apelido_instalacao",
    "complexo_portuario", "tipo_autoridade", "data_atracacao", "data_chegada",
    "data_desatracacao", "data_inicio_operacao", "data_termino_operacao", "tipo_operacao",
    "tipo_navegacao", "nacionalidade_armador", "flag_mc_operacao", "terminal", "municipio",
    "uf", "sguf", "regiao_geografica", "file_year", "loaded_at",
]
CALL_TIME_COLUMNS = [
    "id_atracacao", "t_espera_atracacao", "t_espera_inicio_op", "t_operacao",
    "t_espera_desatracacao", "t_atracado", "t_estadia", "file_year",
]
DURATION_COLUMNS = CALL_TIME_COLUMNS[1:7]
CARGO_MOVE_COLUMNS = [
    "id_carga", "id_atracacao", "origem", "destino", "cd_mercadoria", "tipo_operacao_carga",
    "carga_geral_acondicionamento", "conteiner_estado", "tipo_navegacao", "flag_autorizacao",
    "flag_cabotagem", "flag_longo_curso", "flag_offshore", "natureza_carga", "sentido", "teu",
    "qt_carga", "vl_peso_carga_bruta", "file_year", "loaded_at",
]
CONTAINER_LINE_COLUMNS = [
    "id_carga", "cd_mercadoria_conteinerizada", "vl_peso_carga_conteinerizada", "file_year",
]
CALL_DATE_COLUMNS = [
    "data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao",
    "data_termino_operacao",
]

SUBJECT_TABLES = ("port_calls", "call_times", "cargo_moves", "container_lines")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def port_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "port_calls")


def call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_times")


def cargo_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cargo_moves")


def container_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "container_lines")


def catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def landing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_archives")


def subject_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subject_archives")
