"""Cargo analytics over distinct movement lines.

Exact repeats of a movement line are delivery noise, so every measure here
counts a distinct line once.  ``distinct()`` over the movement columns is a
hash aggregate with partial aggregation, so repeats are collapsed inside each
task before the shuffle.  Movements are tied to the latest version of their
call (see ``versions``); the call side is one row per id, so the join never
multiplies movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day_first
from portflow.functions.numbers import parse_decimal_comma, parse_digits
from portflow.operators.facts import container_flag
from portflow.sources.tables import CARGO_MOVE_COLUMNS

GROSS = "vl_peso_carga_bruta"


def row_fingerprint(columns: list[str]) -> list[F.Column]:
    """A 128-bit fingerprint of a row: two independent xxhash64 values.

    Each column enters as ``(is_null, value)``, so NULLs in different
    positions and values split differently across columns never collide by
    construction; the chance of an accidental collision among n rows is about
    n^2 / 2^129.
    """
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in columns]
    return [
        F.xxhash64(*parts).alias("_fp1"),
        F.xxhash64(F.lit("portflow-row"), *parts).alias("_fp2"),
    ]


def distinct_moves(moves: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct movement lines (exact repeats count once, NULL equal to NULL).

    With ``columns``, only those columns are kept: rows are deduplicated by a
    fingerprint of the whole line, so the shuffle carries the needed columns
    plus 16 bytes instead of every column of the line.
    """
    if columns is None:
        return moves.select(*CARGO_MOVE_COLUMNS).distinct()
    fp = row_fingerprint(CARGO_MOVE_COLUMNS)
    return moves.select(*columns, *fp).distinct().drop("_fp1", "_fp2")


def with_call(moves: DataFrame, calls_latest: DataFrame, *call_cols: str) -> DataFrame:
    """Attach columns of each movement's (latest) call; NULL for NULL or unknown calls.

    Movements without a call id can never match.  Rather than letting them all
    hash to one shuffle partition (a NULL id may be common in the source), the
    join key is ``(id is NULL, coalesce(id, salt))``: NULL-id rows get a
    spread-out salt that no call carries, so they are distributed evenly and
    still match nothing -- one scan, one shuffle.  Hot non-NULL ids are split
    by AQE's skew-join handling; the call side holds one row per id.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in moves.columns]), F.lit(4096))
    key = F.struct(
        F.col("id_atracacao").isNull().alias("n"), F.coalesce(F.col("id_atracacao"), salt).alias("v")
    )
    right = calls_latest.select(
        F.struct(F.lit(False).alias("n"), F.col("id_atracacao").alias("v")).alias("_call_key"), *call_cols
    )
    left = moves.withColumn("_call_key", key)
    return left.join(right, on="_call_key", how="left").drop("_call_key")


def _gross() -> F.Column:
    return parse_decimal_comma(GROSS)


def _sum_or_zero(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)"))


def monthly_port_throughput(moves: DataFrame, calls_latest: DataFrame) -> DataFrame:
    """Movements, gross weight and TEU per installation and berthing month."""
    m = with_call(
        distinct_moves(moves, ["id_atracacao", GROSS, "teu"]), calls_latest, "cdtup", "data_atracacao"
    )
    berthed = parse_day_first("data_atracacao")
    gross = _gross()
    return (
        m.select(
            "cdtup",
            F.year(berthed).alias("year"),
            F.month(berthed).alias("month"),
            gross.alias("g"),
            parse_digits("teu").alias("t"),
        )
        .groupBy("cdtup", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("g").alias("gross_weight"),
            F.count_if(F.col("g").isNull()).alias("unparsed_weights"),
            F.sum("t").alias("teu"),
        )
    )


def cargo_by_operation_month(moves: DataFrame, lines: DataFrame, calls_latest: DataFrame) -> DataFrame:
    """Net weight per installation, month of operation start, resolved commodity and direction.

    A containerised movement counts with the code and weight of each of its
    container lines (NULL without one), any other with its own code and gross
    weight.  Only containerised movements are joined to lines, so no gross
    weight is repeated.
    """
    kept = ["id_carga", "id_atracacao", "cd_mercadoria", "sentido", "carga_geral_acondicionamento", GROSS]
    m = with_call(distinct_moves(moves, kept), calls_latest, "cdtup", "data_inicio_operacao")
    boxed = container_flag("carga_geral_acondicionamento")
    detail = lines.distinct().select(
        "id_carga",
        F.col("cd_mercadoria_conteinerizada").alias("code"),
        F.col("vl_peso_carga_conteinerizada").alias("weight"),
    )
    period = ["id_carga", "cdtup", "data_inicio_operacao", "sentido"]
    entries = (
        m.where(boxed).select(*period).join(detail, "id_carga", "left")
        .union(m.where(~boxed).select(*period, "cd_mercadoria", GROSS))
    )
    start = parse_day_first("data_inicio_operacao")
    return (
        entries.select(
            "id_carga", "cdtup", F.year(start).alias("year"), F.month(start).alias("month"),
            F.col("code").alias("cd_mercadoria"), "sentido", parse_decimal_comma("weight").alias("w"),
        )
        .groupBy("cdtup", "year", "month", "cd_mercadoria", "sentido")
        .agg(
            F.count_distinct("id_carga").alias("movements"),
            F.sum("w").alias("net_weight"),
            F.count_if(F.col("w").isNull()).alias("unparsed_weights"),
        )
    )


def commodity_top_by_year(moves: DataFrame, k: int = 10) -> DataFrame:
    """The k commodities with the greatest gross weight per file year."""
    agg = (
        distinct_moves(moves, ["file_year", "cd_mercadoria", GROSS])
        .where(F.col("cd_mercadoria").isNotNull())
        .groupBy("file_year", "cd_mercadoria")
        .agg(_sum_or_zero(_gross()).alias("gross_weight"), F.count(F.lit(1)).alias("movements"))
    )
    # One row per (year, code): the window partitions hold at most the code
    # domain of one year, never raw movements.
    w = Window.partitionBy("file_year").orderBy(F.desc("gross_weight"), F.asc("cd_mercadoria"))
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("file_year", "rank", "cd_mercadoria", "gross_weight", "movements")
    )


def container_share_by_port(moves: DataFrame, calls_latest: DataFrame) -> DataFrame:
    cols = ["id_atracacao", "file_year", "carga_geral_acondicionamento"]
    m = with_call(distinct_moves(moves, cols), calls_latest, "cdtup")
    return (
        m.groupBy("cdtup", "file_year")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count_if(container_flag("carga_geral_acondicionamento")).alias("containerised"),
        )
        .withColumn("share", F.col("containerised") / F.col("movements"))
    )


def navigation_type_mix(moves: DataFrame) -> DataFrame:
    agg = (
        distinct_moves(moves, ["file_year", "tipo_navegacao", GROSS])
        .groupBy("file_year", "tipo_navegacao")
        .agg(F.count(F.lit(1)).alias("movements"), _sum_or_zero(_gross()).alias("gross_weight"))
    )
    year_total = F.sum("gross_weight").over(Window.partitionBy("file_year"))
    return agg.withColumn(
        "share",
        F.when(year_total != 0, F.col("gross_weight").cast("double") / year_total.cast("double")),
    )


def origin_destination_flows(moves: DataFrame) -> DataFrame:
    return (
        distinct_moves(moves, ["origem", "destino", "file_year", GROSS])
        .groupBy("origem", "destino", "file_year")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum(_gross()).alias("gross_weight"))
    )


def commodity_rank_per_port(moves: DataFrame, calls_latest: DataFrame) -> DataFrame:
    """Every commodity ranked within its installation by movements (no ties)."""
    m = distinct_moves(moves, ["id_atracacao", "cd_mercadoria"]).where(F.col("cd_mercadoria").isNotNull())
    m = m.join(calls_latest.select("id_atracacao", "cdtup"), on="id_atracacao", how="inner")
    agg = m.groupBy("cdtup", "cd_mercadoria").agg(F.count(F.lit(1)).alias("movements"))
    w = Window.partitionBy("cdtup").orderBy(F.desc("movements"), F.asc("cd_mercadoria"))
    return agg.withColumn("rank", F.row_number().over(w))


def port_trade_balance(moves: DataFrame, calls_latest: DataFrame) -> DataFrame:
    m = with_call(distinct_moves(moves, ["id_atracacao", "file_year", "sentido", GROSS]), calls_latest, "cdtup")
    g = _gross()
    emb = F.when(F.col("sentido") == "Embarcados", g)
    dis = F.when(F.col("sentido") == "Desembarcados", g)
    return (
        m.groupBy("cdtup", "file_year")
        .agg(_sum_or_zero(emb).alias("embarked"), _sum_or_zero(dis).alias("disembarked"))
        .withColumn("balance", F.col("embarked") - F.col("disembarked"))
    )


def moves_per_call(moves: DataFrame) -> DataFrame:
    """Per call id: movements, containerised, gross weight and distinct commodities."""
    return (
        distinct_moves(moves, ["id_atracacao", "carga_geral_acondicionamento", GROSS, "cd_mercadoria"])
        .where(F.col("id_atracacao").isNotNull())
        .groupBy("id_atracacao")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.count_if(container_flag("carga_geral_acondicionamento")).alias("containerised"),
            F.sum(_gross()).alias("gross_weight"),
            F.count_distinct("cd_mercadoria").alias("commodities"),
        )
    )


def call_cargo_summary(moves: DataFrame, calls_latest: DataFrame) -> DataFrame:
    """One row per call with its cargo; movements are aggregated before the join."""
    per_call = moves_per_call(moves)
    j = calls_latest.select("id_atracacao", "cdtup").join(per_call, on="id_atracacao", how="left")
    return j.select(
        "id_atracacao",
        "cdtup",
        F.coalesce("movements", F.lit(0)).alias("movements"),
        F.coalesce("containerised", F.lit(0)).alias("containerised"),
        F.coalesce("gross_weight", F.lit(0).cast("decimal(28,2)")).alias("gross_weight"),
        F.coalesce("commodities", F.lit(0)).alias("commodities"),
    )


def repeated_cargo_lines(moves: DataFrame) -> DataFrame:
    """Exact repeats and ids carrying conflicting lines, per file year."""
    per_line = moves.groupBy(*moves.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_line.groupBy("file_year", "id_carga").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.groupBy("file_year").agg(
        F.sum("rows").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        (F.sum("rows") - F.sum("versions")).alias("extra_copies"),
        F.count_if(F.col("versions") > 1).alias("conflicting_ids"),
    )


def cargo_weight_reconciliation(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross weight of containerised movements against their detail weights.

    Detail lines are aggregated per movement id first, so the join sees one
    row per id on that side however many lines a movement carries.
    """
    flagged = (
        moves.where(container_flag("carga_geral_acondicionamento"))
        .select("id_carga", GROSS)
        .distinct()
    )
    w = parse_decimal_comma("vl_peso_carga_conteinerizada")
    detail = lines.groupBy("id_carga").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(w).alias("detail_sum"),
        F.count_if(w.isNull()).alias("unparsed_lines"),
    )
    j = flagged.join(detail, on="id_carga", how="inner")
    gross = parse_decimal_comma(GROSS)
    return j.select(
        "id_carga",
        GROSS,
        gross.alias("gross"),
        "lines",
        "detail_sum",
        "unparsed_lines",
        (F.col("detail_sum") - gross).alias("difference"),
    )


def flagged_cargo_without_detail(moves: DataFrame, lines: DataFrame) -> DataFrame:
    flagged = moves.where(container_flag("carga_geral_acondicionamento"))
    return flagged.join(lines.select("id_carga"), on="id_carga", how="left_anti").select(
        "id_carga", "cd_mercadoria", GROSS, "file_year"
    )


def typed_cargo_fact(fact: DataFrame) -> DataFrame:
    """Cargo fact with weights as decimal(18,2) and TEU / quantity as bigint."""
    cols = []
    for name in fact.columns:
        if name in ("vl_peso_carga_bruta", "vl_peso_carga_conteinerizada", "peso_liquido"):
            cols.append(parse_decimal_comma(name).alias(name))
        elif name in ("teu", "qt_carga"):
            cols.append(parse_digits(name).alias(name))
        else:
            cols.append(F.col(name))
    return fact.select(*cols)
