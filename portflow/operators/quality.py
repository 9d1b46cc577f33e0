"""Data-quality reports on the delivered subject tables.

Each report is an aggregate or anti-join declared on DataFrames: repeats are
counted by grouping on all columns (partial aggregation collapses copies
inside each task), orphans are ``left_anti`` joins against the distinct keys
of the parent table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portflow.functions.dates import hours_between, parse_day_first
from portflow.functions.numbers import parse_decimal_comma
from portflow.functions.text import is_marker, is_near_marker
from portflow.sources.tables import CALL_DATE_COLUMNS, CALL_TIME_COLUMNS, DURATION_COLUMNS

# Declared warehouse text lengths (characters) of the berthing fact columns.
DECLARED_TEXT_LENGTHS = {
    "cdtup": 50, "id_berco": 50, "uf": 50,
    "t_espera_atracacao": 50, "t_espera_inicio_op": 50, "t_operacao": 50,
    "t_espera_desatracacao": 50, "t_atracado": 50,
    "berco": 100, "porto_atracacao": 100, "tipo_operacao": 100, "municipio": 100,
}


def version_report(df: DataFrame, key: str, compare: list[str], time_col: str | None = None) -> DataFrame:
    """Per ``key`` occurring in more than one row: rows and distinct versions.

    Two rows are the same version when all ``compare`` columns are equal
    (NULL equal to NULL).  With ``time_col``, also the first and last value.
    """
    extra = [F.min(time_col).alias("_min_t"), F.max(time_col).alias("_max_t")] if time_col else []
    per_version = df.groupBy(key, *[c for c in compare if c != key]).agg(
        F.count(F.lit(1)).alias("_n"), *extra
    )
    extra2 = [F.min("_min_t").alias("first_t"), F.max("_max_t").alias("last_t")] if time_col else []
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"), *extra2)
    )


def duplicate_call_report(calls: DataFrame) -> DataFrame:
    r = version_report(calls, "id_atracacao", calls.columns, "loaded_at")
    return r.where(F.col("rows") > 1).select(
        "id_atracacao", "rows", "versions",
        F.col("first_t").alias("first_loaded_at"), F.col("last_t").alias("last_loaded_at"),
    )


def times_key_conflicts(times: DataFrame) -> DataFrame:
    r = version_report(times, "id_atracacao", CALL_TIME_COLUMNS)
    return r.where(F.col("versions") > 1).select("id_atracacao", "rows", "versions")


def late_row_report(calls: DataFrame) -> DataFrame:
    c = calls.select("file_year", F.year(parse_day_first("data_atracacao")).alias("berth_year"))
    return (
        c.where(F.col("berth_year") < F.col("file_year"))
        .groupBy("file_year", "berth_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def date_parse_report(calls: DataFrame) -> DataFrame:
    """Per call timestamp column: NULL, parsed and unparsed counts in one scan."""
    aggs = []
    for c in CALL_DATE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(parse_day_first(c).isNotNull()).alias(f"{c}__parsed"),
        ]
    wide = calls.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("total").alias("total"),
            F.col(f"{c}__null").alias("null_input"),
            F.col(f"{c}__parsed").alias("parsed"),
            (F.col("total") - F.col(f"{c}__null") - F.col(f"{c}__parsed")).alias("unparsed"),
        )
        for c in CALL_DATE_COLUMNS
    ])
    return wide.select(F.inline(rows))


def orphan_call_times(times: DataFrame, calls: DataFrame) -> DataFrame:
    ids = calls.select("id_atracacao").where(F.col("id_atracacao").isNotNull()).distinct()
    return times.join(ids, on="id_atracacao", how="left_anti").select(*times.columns)


def orphan_cargo_moves(moves: DataFrame, calls: DataFrame) -> DataFrame:
    ids = calls.select("id_atracacao").where(F.col("id_atracacao").isNotNull()).distinct()
    base = moves.select("id_carga", "id_atracacao", "file_year")
    null_call = base.where(F.col("id_atracacao").isNull()).withColumn("reason", F.lit("null_call"))
    unknown = (
        base.where(F.col("id_atracacao").isNotNull())
        .join(ids, on="id_atracacao", how="left_anti")
        .select("id_carga", "id_atracacao", "file_year")
        .withColumn("reason", F.lit("unknown_call"))
    )
    return null_call.unionByName(unknown)


def orphan_container_lines(lines: DataFrame, moves: DataFrame) -> DataFrame:
    ids = moves.select("id_carga").where(F.col("id_carga").isNotNull()).distinct()
    return lines.join(ids, on="id_carga", how="left_anti").select(*lines.columns)


# Implied duration of each reported column: (from timestamp, to timestamp).
IMPLIED_DURATIONS = {
    "t_espera_atracacao": ("arrived", "berthed"),
    "t_espera_inicio_op": ("berthed", "started"),
    "t_operacao": ("started", "ended"),
    "t_espera_desatracacao": ("ended", "unberthed"),
    "t_atracado": ("berthed", "unberthed"),
    "t_estadia": ("arrived", "unberthed"),
}


def duration_consistency_check(calls: DataFrame, times: DataFrame, tolerance_h: float = 0.01) -> DataFrame:
    c = calls.select(
        "id_atracacao",
        parse_day_first("data_chegada").alias("arrived"),
        parse_day_first("data_atracacao").alias("berthed"),
        parse_day_first("data_inicio_operacao").alias("started"),
        parse_day_first("data_termino_operacao").alias("ended"),
        parse_day_first("data_desatracacao").alias("unberthed"),
    )
    j = c.join(times.select("id_atracacao", *DURATION_COLUMNS), on="id_atracacao", how="inner")
    pairs = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            parse_decimal_comma(name).alias("reported"),
            hours_between(a, b).alias("implied"),
        )
        for name, (a, b) in IMPLIED_DURATIONS.items()
    ])
    out = j.select("id_atracacao", F.inline(pairs))
    return out.where(
        F.col("reported").isNotNull()
        & F.col("implied").isNotNull()
        & (F.abs(F.col("reported").cast("double") - F.col("implied")) > tolerance_h)
    )


def sentinel_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact and near outlier markers per string column, one scan per table."""
    parts = []
    for table_name, df in tables.items():
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not names:
            continue
        aggs = []
        for n in names:
            aggs += [
                F.count_if(is_marker(n)).alias(f"{n}__exact"),
                F.count_if(is_near_marker(n)).alias(f"{n}__near"),
            ]
        rows = F.array(*[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(n).alias("column_name"),
                F.col(f"{n}__exact").alias("exact"),
                F.col(f"{n}__near").alias("near"),
            )
            for n in names
        ])
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def conform_types(fact: DataFrame, lengths: dict[str, int] = DECLARED_TEXT_LENGTHS) -> DataFrame:
    """Every fact value longer than its declared text length (code points)."""
    unknown = sorted(set(lengths) - set(fact.columns))
    if unknown:
        raise ValueError(f"declared lengths name unknown columns: {unknown}")
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
        for c, n in lengths.items()
    ])
    out = fact.select("id_atracacao", F.inline(checks))
    return out.where(F.col("length") > F.col("limit")).select(
        "id_atracacao", "column_name", F.col("length").cast("int").alias("length")
    )
