"""The two fact tables: berthing (one row per call and duration row) and cargo.

Both are one left equi-join plus column expressions, declared so Catalyst plans a
single shuffle per side (or a broadcast when AQE measures a side as small) and
keeps every expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.functions.dates import padded_month, parse_day_first
from portflow.sources.tables import CALL_DATE_COLUMNS, CARGO_MOVE_COLUMNS, DURATION_COLUMNS

# Berthing fact: the call's descriptive columns before and after the derived period.
BERTHING_LEAD_COLUMNS = [
    "id_atracacao", "cdtup", "id_berco", "berco", "porto_atracacao", "apelido_instalacao",
    "complexo_portuario", "tipo_autoridade",
]
BERTHING_TAIL_COLUMNS = [
    "tipo_operacao", "nacionalidade_armador", "flag_mc_operacao", "terminal", "municipio",
    "uf", "sguf", "regiao_geografica",
]
BERTHING_FACT_COLUMNS = (
    BERTHING_LEAD_COLUMNS
    + CALL_DATE_COLUMNS
    + ["ano_inicio_operacao", "mes_inicio_operacao"]
    + BERTHING_TAIL_COLUMNS
    + DURATION_COLUMNS
)

CONTAINER_FLAG_VALUE = "Conteinerizada"
CARGO_FACT_COLUMNS = CARGO_MOVE_COLUMNS + [
    "carga_conteinerizada", "vl_peso_carga_conteinerizada", "peso_liquido",
]


def berthing_projection(joined: DataFrame) -> DataFrame:
    """The 29 berthing-fact columns from a frame holding call and duration columns.

    Dates are parsed in one projection and the period is derived from the
    parsed start in the next; Catalyst keeps the parse computed once instead
    of inlining it three times.
    """
    parsed = joined.select(
        *BERTHING_LEAD_COLUMNS,
        *[parse_day_first(c).alias(c) for c in CALL_DATE_COLUMNS],
        *BERTHING_TAIL_COLUMNS,
        *DURATION_COLUMNS,
    )
    start = F.col("data_inicio_operacao")
    return parsed.select(
        *BERTHING_LEAD_COLUMNS,
        *CALL_DATE_COLUMNS,
        F.year(start).alias("ano_inicio_operacao"),
        padded_month(start).alias("mes_inicio_operacao"),
        *BERTHING_TAIL_COLUMNS,
        *DURATION_COLUMNS,
    )


def berthing_fact(calls: DataFrame, times: DataFrame) -> DataFrame:
    """Calls left-joined to their durations, dates parsed, period of operation start.

    Every call row is kept (repeats and re-issued versions included); a call
    with k duration rows appears k times, one with none once with NULL
    durations.  NULL ids never match.  Durations stay text, markers included.
    """
    left = calls.select(*BERTHING_LEAD_COLUMNS, *CALL_DATE_COLUMNS, *BERTHING_TAIL_COLUMNS)
    right = times.select("id_atracacao", *DURATION_COLUMNS)
    joined = left.join(right, on="id_atracacao", how="left")
    return berthing_projection(joined)


def container_flag(packaging: Column | str) -> Column:
    """True exactly when packaging equals 'Conteinerizada'; NULL gives false."""
    c = F.col(packaging) if isinstance(packaging, str) else packaging
    return c.eqNullSafe(F.lit(CONTAINER_FLAG_VALUE))


def cargo_projection() -> list[Column]:
    """Cargo-fact columns from a frame of movement columns plus the detail line."""
    flag = F.col("carga_conteinerizada")
    cols = []
    for name in CARGO_MOVE_COLUMNS:
        if name == "cd_mercadoria":
            cols.append(
                F.when(flag, F.col("cd_mercadoria_conteinerizada"))
                .otherwise(F.col("cd_mercadoria"))
                .alias("cd_mercadoria")
            )
        else:
            cols.append(F.col(name))
    cols += [
        flag,
        F.col("vl_peso_carga_conteinerizada"),
        F.when(flag, F.col("vl_peso_carga_conteinerizada"))
        .otherwise(F.col("vl_peso_carga_bruta"))
        .alias("peso_liquido"),
    ]
    return cols


def cargo_fact(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Movements left-joined to container lines, with flag, net weight and commodity.

    One row per movement row and matching line whatever the flag; a movement
    with no line gives one row.  Flagged rows take the line's commodity code
    and weight (NULL without a line); others keep their own code and gross
    weight.  Nothing is deduplicated.
    """
    left = moves.select(*CARGO_MOVE_COLUMNS).withColumn(
        "carga_conteinerizada", container_flag("carga_geral_acondicionamento")
    )
    right = lines.select(
        "id_carga", "cd_mercadoria_conteinerizada", "vl_peso_carga_conteinerizada"
    )
    joined = left.join(right, on="id_carga", how="left")
    return joined.select(*cargo_projection())
