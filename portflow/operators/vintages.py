"""Published figures as they stood after each year's deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day_first
from portflow.functions.numbers import parse_decimal_comma
from portflow.operators.cargo_analytics import GROSS, distinct_moves
from portflow.operators.versions import latest_versions


def _within(vintages: list[int], first: Column, until: Column) -> Column:
    """One row for each vintage from ``first`` to before ``until`` (open end if NULL)."""
    every = F.array(*[F.lit(v) for v in vintages]).cast("array<int>")
    return F.explode(F.filter(every, lambda v: (v >= first) & (until.isNull() | (v < until))))


def figures_by_vintage(calls: DataFrame, moves: DataFrame) -> DataFrame:
    """Calls, seconds at berth and gross weight per vintage, installation and berthing month.

    A vintage is a calendar year in which rows were loaded, and sees what was
    loaded by its end.  Deliveries are read once: a call's latest version of one
    year holds until the year of the next, and movements are summed per call and
    year before they are carried on to later vintages.  ``revised`` says whether
    a figure differs from the vintage before; it is NULL for new groups.
    """
    loaded = F.year("loaded_at")
    vintages = sorted(row[0] for row in calls.select(loaded).union(moves.select(loaded)).distinct().collect() if row[0] is not None)
    if not vintages:
        vintages = [0]

    of_year = calls.withColumn("_version", F.struct("id_atracacao", loaded.alias("loaded")))
    versions = latest_versions(of_year, "_version").select(
        "id_atracacao", "cdtup", F.col("_version.loaded").alias("loaded"),
        parse_day_first("data_atracacao").alias("berthed"), parse_day_first("data_desatracacao").alias("left"),
    )
    replaced = F.lead("loaded").over(Window.partitionBy("id_atracacao").orderBy("loaded"))
    known = versions.withColumn("replaced", replaced).select(
        "id_atracacao", "cdtup", F.year("berthed").alias("year"), F.month("berthed").alias("month"),
        F.when(F.col("left") > F.col("berthed"), F.timestamp_diff("SECOND", "berthed", "left")).alias("seconds"),
        _within(vintages, F.col("loaded"), F.col("replaced")).alias("vintage"),
    )
    cargo = (
        distinct_moves(moves, ["id_atracacao", GROSS, "loaded_at"]).where("id_atracacao is not null")
        .groupBy("id_atracacao", loaded.alias("loaded")).agg(F.sum(parse_decimal_comma(GROSS)).alias("weight"))
        .select("id_atracacao", "weight", _within(vintages, F.col("loaded"), F.lit(None).cast("int")).alias("vintage"))
        .groupBy("id_atracacao", "vintage").agg(F.sum("weight").alias("weight"))
    )
    figures = (
        known.join(cargo, ["id_atracacao", "vintage"], "left")
        .groupBy("vintage", "cdtup", "year", "month")
        .agg(
            F.count("*").alias("calls"),
            F.coalesce(F.sum("seconds"), F.lit(0)).alias("berth_seconds"),
            F.sum("weight").cast("decimal(28,2)").alias("gross_weight"),
        )
    )
    group = Window.partitionBy("cdtup", "year", "month").orderBy("vintage")
    shown = F.struct("calls", "berth_seconds", "gross_weight")
    earlier = F.element_at(F.create_map(*[F.lit(v) for pair in zip(vintages[1:], vintages) for v in pair]), F.col("vintage")) if vintages[1:] else F.lit(None)
    return figures.withColumn(
        "revised", F.when(F.lag("vintage").over(group) == earlier, ~F.lag(shown).over(group).eqNullSafe(shown))
    )
