"""Berthing analytics over the current call table (latest version per call id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.functions.dates import hours_between, parse_day_first
from portflow.functions.numbers import parse_decimal_comma


def call_waits(calls_latest: DataFrame) -> DataFrame:
    """Calls whose arrival and berthing parse, with ``wait_h`` = berthed - arrived."""
    berthed = parse_day_first("data_atracacao")
    arrived = parse_day_first("data_chegada")
    return (
        calls_latest.select(
            "id_atracacao", "cdtup", berthed.alias("berthed"), arrived.alias("arrived")
        )
        .where(F.col("berthed").isNotNull() & F.col("arrived").isNotNull())
        .withColumn("wait_h", hours_between("arrived", "berthed"))
    )


def berth_wait_stats(calls_latest: DataFrame, threshold_h: float = 48.0) -> DataFrame:
    w = call_waits(calls_latest)
    return w.groupBy("cdtup", F.year("berthed").alias("year")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("wait_h").alias("mean_wait_h"),
        F.max("wait_h").alias("max_wait_h"),
        (F.count_if(F.col("wait_h") > threshold_h) / F.count(F.lit(1))).alias("share_over_48h"),
    )


def berth_wait_monthly_trend(calls_latest: DataFrame) -> DataFrame:
    """Monthly mean wait with its change against the same month one year earlier.

    The previous year is found by joining the (small) monthly aggregate to
    itself shifted by one year, so no window spans a whole installation.
    """
    w = call_waits(calls_latest)
    monthly = w.groupBy(
        "cdtup", F.year("berthed").alias("year"), F.month("berthed").alias("month")
    ).agg(F.count(F.lit(1)).alias("calls"), F.avg("wait_h").alias("mean_wait_h"))
    prev = monthly.select(
        F.col("cdtup").alias("p_cdtup"),
        (F.col("year") + 1).alias("p_year"),
        F.col("month").alias("p_month"),
        F.col("mean_wait_h").alias("p_mean"),
    )
    cond = (
        F.col("cdtup").eqNullSafe(F.col("p_cdtup"))
        & (F.col("year") == F.col("p_year"))
        & (F.col("month") == F.col("p_month"))
    )
    return monthly.join(prev, cond, "left").select(
        "cdtup", "year", "month", "calls", "mean_wait_h",
        (F.col("mean_wait_h") - F.col("p_mean")).alias("yoy_change_h"),
    )


def berth_wait_quantiles(calls_latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 wait per installation from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a hot installation costs no more memory than a
    small one.  Returned values are waits of real calls, with rank error at
    most n / accuracy.
    """
    w = call_waits(calls_latest)
    q = F.percentile_approx("wait_h", [0.5, 0.9], accuracy)
    return (
        w.groupBy("cdtup")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
        .select("cdtup", "calls", F.col("q")[0].alias("p50_wait_h"), F.col("q")[1].alias("p90_wait_h"))
    )


def call_counts_rollup(calls_latest: DataFrame) -> DataFrame:
    """Calls per berthing year at region / state / installation level with subtotals."""
    c = calls_latest.select(
        F.year(parse_day_first("data_atracacao")).alias("year"),
        "regiao_geografica", "uf", "cdtup",
    )
    sets = [
        ["year", "regiao_geografica", "uf", "cdtup"],
        ["year", "regiao_geografica", "uf"],
        ["year", "regiao_geografica"],
        ["year"],
    ]
    g = c.groupingSets(
        [[F.col(x) for x in s] for s in sets], "year", "regiao_geografica", "uf", "cdtup"
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        (F.grouping("regiao_geografica") + F.grouping("uf") + F.grouping("cdtup")).alias("level"),
    )
    return g.select(
        F.col("level").cast("int").alias("level"), "year", "regiao_geografica", "uf", "cdtup", "calls"
    )


def berth_productivity(calls_latest: DataFrame, moves: DataFrame) -> DataFrame:
    """Tonnes per operating hour per berth and berthing year.

    Movement weights are summed per call before the join, so the join sees one
    row per call on both sides.
    """
    from portflow.operators.cargo_analytics import distinct_moves

    berthed = parse_day_first("data_atracacao")
    start = parse_day_first("data_inicio_operacao")
    end = parse_day_first("data_termino_operacao")
    calls = (
        calls_latest.select(
            "id_atracacao", "cdtup", "id_berco",
            berthed.alias("b"), start.alias("s"), end.alias("e"),
        )
        .where(F.col("b").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    )
    kg = (
        distinct_moves(moves, ["id_atracacao", "vl_peso_carga_bruta"])
        .where(F.col("id_atracacao").isNotNull())
        .groupBy("id_atracacao")
        .agg(F.sum(parse_decimal_comma("vl_peso_carga_bruta")).alias("kg"))
    )
    j = calls.join(kg, on="id_atracacao", how="left")
    agg = j.groupBy("cdtup", "id_berco", F.year("b").alias("year")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(hours_between("s", "e")).alias("operating_hours"),
        F.coalesce(F.sum(F.col("kg").cast("double")), F.lit(0.0)).alias("kg"),
    )
    return agg.select(
        "cdtup", "id_berco", "year", "calls", "operating_hours",
        (F.col("kg") / 1000.0).alias("tonnes"),
        F.when(F.col("operating_hours") > 0, (F.col("kg") / 1000.0) / F.col("operating_hours")).alias(
            "tonnes_per_hour"
        ),
    )


def cargo_per_call_hour(calls_latest: DataFrame, moves: DataFrame) -> DataFrame:
    """Tonnes handled per hour at berth, per installation and berthing month.

    Calls count when berthing and unberthing parse and unberthing is later;
    their hours at berth are summed, and the parsed gross weights of their
    distinct movements (aggregated per call before the join) give the tonnes.
    """
    from portflow.operators.cargo_analytics import distinct_moves

    b = parse_day_first("data_atracacao")
    u = parse_day_first("data_desatracacao")
    calls = (
        calls_latest.select("id_atracacao", "cdtup", b.alias("b"), u.alias("u"))
        .where(F.col("b").isNotNull() & F.col("u").isNotNull() & (F.col("u") > F.col("b")))
    )
    kg = (
        distinct_moves(moves, ["id_atracacao", "vl_peso_carga_bruta"])
        .where(F.col("id_atracacao").isNotNull())
        .groupBy("id_atracacao")
        .agg(F.sum(parse_decimal_comma("vl_peso_carga_bruta")).alias("kg"))
    )
    j = calls.join(kg, on="id_atracacao", how="left")
    agg = j.groupBy("cdtup", F.year("b").alias("year"), F.month("b").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(hours_between("b", "u")).alias("hours_at_berth"),
        (F.coalesce(F.sum(F.col("kg").cast("double")), F.lit(0.0)) / 1000.0).alias("tonnes"),
    )
    return agg.withColumn(
        "tonnes_per_berth_hour",
        F.when(F.col("hours_at_berth") > 0, F.col("tonnes") / F.col("hours_at_berth")),
    )


def start_period_mismatch(calls_latest: DataFrame) -> DataFrame:
    b = parse_day_first("data_atracacao")
    s = parse_day_first("data_inicio_operacao")
    c = calls_latest.select(
        "id_atracacao",
        F.year(b).alias("berth_year"), F.month(b).alias("berth_month"),
        F.year(s).alias("start_year"), F.month(s).alias("start_month"),
    )
    return c.where(
        F.col("berth_year").isNotNull()
        & F.col("start_year").isNotNull()
        & ((F.col("berth_year") != F.col("start_year")) | (F.col("berth_month") != F.col("start_month")))
    )
