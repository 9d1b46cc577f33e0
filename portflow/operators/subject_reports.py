"""Reports on the text of yearly files: ships' time in port, cargo carried inland, published occupancy.

Inputs are records as the files give them (text, repeats included), each with the
``year`` of its file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day_first
from portflow.functions.numbers import parse_decimal_comma, parse_digits
from portflow.operators.intervals import merged_periods, occupied_by_day

#: The dates of a call in the order in which they happen.
CALL_STEPS = ["arrival", "berthing", "operation_start", "operation_end", "unberthing"]


def _seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def _stopped_periods(stoppages: DataFrame) -> DataFrame:
    """Separate periods (s, e) per call, once over all reasons (``overall``) and once for each reason.

    Periods are merged per day first, so a call with very many stoppages is
    spread over tasks and leaves few periods for the merge of the whole call.
    """
    read = stoppages.select("call_id", "reason", parse_day_first("start").alias("s"), parse_day_first("end").alias("e"))
    valid = read.where("call_id is not null and e > s")
    both = valid.select("call_id", F.lit(True).alias("overall"), F.lit(None).cast("string").alias("reason"), "s", "e").union(
        valid.where("reason is not null").select("call_id", F.lit(False), "reason", "s", "e")
    ).distinct()
    dated = both.withColumn("day", F.to_date("s")).withColumn("calls", F.lit(1))
    return merged_periods(merged_periods(dated, "call_id", "overall", "reason", "day"), "call_id", "overall", "reason")


def ship_time_breakdown(calls: DataFrame, stoppages: DataFrame, covered_years: DataFrame) -> DataFrame:
    """Hours per installation and year from arrival to unberthing, by what the ship did.

    ``calls`` (year, call_id, cdtup and CALL_STEPS) count once each if their
    dates are complete and in order.  ``stoppages`` (call_id, reason, start, end)
    are cut to the operation of their call.  Years outside ``covered_years`` have
    no stoppage files, so what happened during operation is unknown there.
    """
    in_order = reduce(Column.__and__, [F.col(a) <= F.col(b) for a, b in zip(CALL_STEPS, CALL_STEPS[1:])])
    valid = calls.select("year", "call_id", "cdtup", *[parse_day_first(c).alias(c) for c in CALL_STEPS]).where(in_order).distinct()
    totals = valid.groupBy("cdtup", "year").agg(
        F.count("*").alias("calls"),
        *[F.sum(_seconds(a, b)).alias(f"to_{b}") for a, b in zip(CALL_STEPS, CALL_STEPS[1:])],
    )
    cut = _seconds(F.greatest("s", "operation_start"), F.least("e", "operation_end"))
    stopped = (
        valid.select("year", "cdtup", "call_id", "operation_start", "operation_end")
        .join(_stopped_periods(stoppages), "call_id")
        .where("s < operation_end and e > operation_start")
        .groupBy("cdtup", "year", "overall", "reason").agg(F.sum(cut).alias("seconds"))
        .groupBy(F.col("cdtup").alias("_cdtup"), F.col("year").alias("_year"))
        .agg(
            F.sum(F.when(F.col("overall"), F.col("seconds"))).alias("stopped"),
            F.min(F.when(~F.col("overall"), F.struct(-F.col("seconds"), "reason"))).getField("reason").alias("main_reason"),
        )
    )
    known = F.col("covered").isNotNull()
    seconds = F.coalesce("stopped", F.lit(0))
    return (
        totals.join(stopped, F.col("cdtup").eqNullSafe(F.col("_cdtup")) & F.col("year").eqNullSafe(F.col("_year")), "left")
        .join(covered_years.withColumn("covered", F.lit(True)), "year", "left")
        .select(
            "cdtup", "year", "calls",
            (F.col("to_berthing") / 3600).alias("wait_berth"),
            (F.col("to_operation_start") / 3600).alias("wait_start"),
            F.when(known, (F.col("to_operation_end") - seconds) / 3600).alias("operating"),
            F.when(known, seconds / 3600).alias("stopped"),
            (F.col("to_unberthing") / 3600).alias("wait_leave"),
            F.when(known, F.col("main_reason")).alias("main_reason"),
        )
    )


def inland_cargo_by_place(lines: dict[str, DataFrame], cargo: DataFrame) -> DataFrame:
    """Movements and weight per year, kind of place, place and commodity.

    ``lines`` holds, for each kind, records (year, cargo_id, place, moved), of
    which repeats count once.  A movement has a commodity only if all its rows in
    ``cargo`` (cargo_id, cd_mercadoria) agree on it.
    """
    agree = (F.min("cd_mercadoria") == F.max("cd_mercadoria")) & (F.count("cd_mercadoria") == F.count("*"))
    codes = cargo.where("cargo_id is not null").groupBy("cargo_id").agg(F.when(agree, F.min("cd_mercadoria")).alias("cd_mercadoria"))
    every = reduce(DataFrame.union, [df.select("year", F.lit(kind).alias("kind"), "cargo_id", "place", "moved") for kind, df in lines.items()])
    found = (
        every.distinct().join(codes, "cargo_id", "left").withColumn("w", parse_decimal_comma("moved"))
        .groupBy("year", "kind", "place", "cd_mercadoria")
        .agg(F.count_distinct("cargo_id").alias("movements"), F.sum("w").alias("weight"))
    )
    whole = F.sum("weight").over(Window.partitionBy("year", "kind", "place"))
    return found.withColumn("share", F.when(whole != 0, F.col("weight").cast("double") / whole.cast("double")))


def published_occupancy_check(published: dict[str, DataFrame], calls: DataFrame) -> DataFrame:
    """Published minutes per berth and day beside the seconds that calls occupied the berth.

    ``published`` holds, for each figure, records (id_berco, day, minutes); those
    without a berth, a real day or whole minutes are left out.
    """
    day = parse_day_first(F.concat("day", F.lit(" 00:00:00"))).cast("date")
    figures = [
        df.select("id_berco", day.alias("day"), F.lit(name).alias("figure"), parse_digits("minutes").alias("amount"))
        for name, df in published.items()
    ]
    periods = calls.select("id_berco", parse_day_first("data_atracacao").alias("s"), parse_day_first("data_desatracacao").alias("e"))
    implied = occupied_by_day(periods.where("id_berco is not null and e > s").distinct()).select(
        "id_berco", "day", F.lit("implied"), (F.col("microseconds") / 1_000_000).cast("bigint")
    )
    every = reduce(DataFrame.union, [*figures, implied]).where("id_berco is not null and day is not null and amount is not null")
    total = lambda name: F.sum(F.when(F.col("figure") == name, F.col("amount")))
    return (
        every.groupBy("id_berco", "day")
        .agg(*[total(name).alias(name) for name in published], F.coalesce(total("implied"), F.lit(0)).alias("implied_seconds"))
        .withColumn("difference_seconds", F.col("published") * 60 - F.col("implied_seconds"))
    )
