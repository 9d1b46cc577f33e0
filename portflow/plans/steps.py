"""The individual steps of the fact and loading jobs, each runnable over the tables.

These expose the building blocks of ``berthing_fact``, ``cargo_fact`` and the
warehouse load on their own, so each step can be inspected or reused: date
parsing, period columns, the container flag and the rules it drives, the two
joins, token splitting and link matching on catalog pages, the year choice,
table creation and appends, and the guard that stops a load without input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions import html
from portflow.functions.dates import padded_month as padded
from portflow.functions.dates import parse_day_first as parse
from portflow.functions.text import split_tokens as split
from portflow.operators import facts
from portflow.sources import catalog as cat
from portflow.sources.tables import CALL_DATE_COLUMNS, CARGO_MOVE_COLUMNS, DURATION_COLUMNS
from portflow.sources import tables as t


def parse_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five call timestamps parsed as zone-less date-times (NULL when malformed)."""
    calls = t.port_calls(spark, tables_dir)
    return calls.select("id_atracacao", *[parse(c).alias(c) for c in CALL_DATE_COLUMNS])


def year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year and month (ints) of berthing and of operation start."""
    calls = t.port_calls(spark, tables_dir)
    b, s = parse("data_atracacao"), parse("data_inicio_operacao")
    return calls.select(
        "id_atracacao",
        F.year(b).alias("berth_year"), F.month(b).alias("berth_month"),
        F.year(s).alias("start_year"), F.month(s).alias("start_month"),
    )


def padded_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month of operation start as two-character text '01'..'12'."""
    calls = t.port_calls(spark, tables_dir)
    return calls.select("id_atracacao", padded(parse("data_inicio_operacao")).alias("mes_inicio_operacao"))


def join_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls left-joined to durations on id_atracacao; the key appears once, first."""
    calls = t.port_calls(spark, tables_dir)
    times = t.call_times(spark, tables_dir).select("id_atracacao", *DURATION_COLUMNS)
    return calls.join(times, on="id_atracacao", how="left")


def join_cargo_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All movement columns plus the container line's code and weight (left join)."""
    moves = t.cargo_moves(spark, tables_dir)
    lines = t.container_lines(spark, tables_dir)
    j = moves.join(lines, moves["id_carga"] == lines["id_carga"], "left")
    return j.select(moves["*"], lines["cd_mercadoria_conteinerizada"], lines["vl_peso_carga_conteinerizada"])


def container_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement with its container flag (exact 'Conteinerizada'; NULL is false)."""
    moves = t.cargo_moves(spark, tables_dir)
    return moves.select(
        "id_carga", "carga_geral_acondicionamento",
        facts.container_flag("carga_geral_acondicionamento").alias("carga_conteinerizada"),
    )


def _cargo_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.cargo_fact(t.cargo_moves(spark, tables_dir), t.container_lines(spark, tables_dir))


def net_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net weight per cargo-fact row: detail weight when flagged (even NULL), else gross."""
    return _cargo_rules(spark, tables_dir).select(
        "id_carga", "carga_conteinerizada", "vl_peso_carga_bruta", "vl_peso_carga_conteinerizada", "peso_liquido"
    )


def commodity_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity code per cargo-fact row next to the movement's own code."""
    moves = t.cargo_moves(spark, tables_dir).select(
        *CARGO_MOVE_COLUMNS
    ).withColumn("carga_conteinerizada", facts.container_flag("carga_geral_acondicionamento"))
    lines = t.container_lines(spark, tables_dir)
    j = moves.join(lines.select("id_carga", "cd_mercadoria_conteinerizada"), on="id_carga", how="left")
    return j.select(
        "id_carga", "carga_conteinerizada",
        F.col("cd_mercadoria").alias("cd_mercadoria_original"),
        F.when(F.col("carga_conteinerizada"), F.col("cd_mercadoria_conteinerizada"))
        .otherwise(F.col("cd_mercadoria")).alias("cd_mercadoria"),
    )


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The berthing fact's projection: 29 columns selected, ordered and aliased."""
    return facts.berthing_fact(t.port_calls(spark, tables_dir), t.call_times(spark, tables_dir))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the option texts of the last drop-down split into trimmed, non-empty tokens."""
    pages = t.catalog_pages(spark, tables_dir)
    options = html.last_select_options(html.strip_scripts_and_comments("html"))
    tokens = F.flatten(F.transform(options, lambda o: split(html.unescape(html.strip_tags(o)))))
    return pages.select("page_id", tokens.alias("tokens"))


def link_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor with the year whose text archive it links (NULL if none) and its file name."""
    links = cat.catalog_links(t.catalog_pages(spark, tables_dir))
    is_link = F.col("href").isNotNull() & (F.lower("text") == F.lit(cat.LINK_TEXT))
    return links.select(
        "page_id", "position", "text", "href",
        F.when(is_link, cat.link_year(F.col("href"))).alias("year"),
        F.regexp_extract("href", r"([^/?#]*)(?:[?#].*)?$", 1).alias("file_name"),
    )


def first_n_years(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` distinct offered years in catalog order (page, then position)."""
    years = cat.catalog_years(t.catalog_pages(spark, tables_dir))
    first = years.groupBy("year").agg(F.min(F.struct("page_id", "position")).alias("at"))
    return first.orderBy("at").limit(n).select("year", F.col("at.page_id").alias("page_id"),
                                                F.col("at.position").alias("position"))


def newest_file_years(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest file years delivered, newest first."""
    years = t.port_calls(spark, tables_dir).select("file_year").distinct()
    return years.orderBy(F.desc("file_year")).limit(n)
