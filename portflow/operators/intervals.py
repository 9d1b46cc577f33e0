"""Berth occupancy as time intervals: daily occupancy, overlaps, gaps, busy periods.

A berth can hold a large share of all calls, so no operator here puts a whole
berth's timeline into one window partition.  Every sweep runs per
``(berth, day)`` bucket, where the work is bounded by how many calls one berth
can physically take in a day, and the only per-berth windows run over one
summary row per non-empty day.  Carry-over between days (the latest end seen
so far, island numbering, the previous call) is computed on those summaries
and joined back by ``(berth, day)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import hours_between, parse_day_first

_BEFORE = (Window.unboundedPreceding, -1)


def berth_intervals(calls_latest: DataFrame) -> DataFrame:
    """Calls with parseable berthing < unberthing and a berth: (id_berco, id, s, e)."""
    return (
        calls_latest.select(
            "id_berco",
            "id_atracacao",
            parse_day_first("data_atracacao").alias("s"),
            parse_day_first("data_desatracacao").alias("e"),
        )
        .where(
            F.col("id_berco").isNotNull()
            & F.col("s").isNotNull()
            & F.col("e").isNotNull()
            & (F.col("e") > F.col("s"))
        )
    )


def _day_start(day_col: str) -> F.Column:
    return F.col(day_col).cast("timestamp_ntz")


def occupied_by_day(periods: DataFrame) -> DataFrame:
    """Calls and microseconds in which periods (id_berco, s, e) occupy each berth per calendar day, overlaps counted once."""
    per_day = periods.select(
        "id_berco", "s", "e",
        F.explode(F.sequence(F.to_date("s"), F.to_date("e"))).alias("day"),
    )
    one_day = F.expr("INTERVAL 1 DAY")
    clipped = per_day.select(
        "id_berco", "day",
        F.greatest(F.col("s"), _day_start("day")).alias("cs"),
        F.least(F.col("e"), _day_start("day") + one_day).alias("ce"),
    ).where(F.col("cs") < F.col("ce"))
    w = Window.partitionBy("id_berco", "day").orderBy("cs", "ce")
    prev_end = F.max("ce").over(w.rowsBetween(*_BEFORE))
    covered_from = F.greatest(F.col("cs"), F.coalesce(prev_end, F.col("cs")))
    # Whole microseconds, divided once, so that a full day is exactly 24 hours.
    contrib = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", covered_from, F.col("ce")))
    return (
        clipped.withColumn("h", contrib)
        .groupBy("id_berco", "day")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("h").alias("microseconds"))
        .where(F.col("microseconds") > 0)
    )


def berth_occupancy_daily(calls_latest: DataFrame) -> DataFrame:
    """Hours each berth is occupied per calendar day, overlaps counted once."""
    return occupied_by_day(berth_intervals(calls_latest)).select(
        "id_berco", "day", "calls", (F.col("microseconds") / 3_600_000_000).alias("occupied_hours")
    )


def berth_occupancy_monthly(calls_latest: DataFrame) -> DataFrame:
    """Occupied hours and occupancy share of each berth per calendar month.

    Built on the daily union of call intervals, so overlapping calls count
    once; ``calls`` is the number of distinct calls occupying the berth that
    month, ``share`` the occupied hours over the month's hours.
    """
    daily = berth_occupancy_daily(calls_latest).withColumn("month_start", F.trunc("day", "month"))
    hours = daily.groupBy("id_berco", "month_start").agg(F.sum("occupied_hours").alias("occupied_hours"))
    iv = berth_intervals(calls_latest)
    months = iv.select(
        "id_berco", "id_atracacao",
        F.explode(F.sequence(F.trunc(F.to_date("s"), "month"), F.trunc(F.to_date("e"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    one_month = F.expr("INTERVAL 1 MONTH")
    overlapping = months.where(
        (F.col("month_start").cast("timestamp_ntz") < F.col("e"))
        & ((F.col("month_start").cast("timestamp_ntz") + one_month) > F.col("s"))
    )
    calls = overlapping.groupBy("id_berco", "month_start").agg(F.count(F.lit(1)).alias("calls"))
    month_hours = F.day(F.last_day("month_start")) * F.lit(24.0)
    return hours.join(calls, on=["id_berco", "month_start"], how="inner").select(
        "id_berco", "month_start", "calls", "occupied_hours",
        (F.col("occupied_hours") / month_hours).alias("share"),
    )


def berth_idle_share(calls_latest: DataFrame) -> DataFrame:
    """Occupied and idle hours of each berth and month between its first and last call.

    A berth is idle while no call occupies it but one did before and one will
    later; ``idle_share`` is the idle time over all hours of the month.  Months
    without a call are included.
    """
    spans = berth_intervals(calls_latest).groupBy("id_berco").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    month = F.explode(F.sequence(F.trunc(F.to_date("s"), "month"), F.trunc(F.to_date("e"), "month"), F.expr("INTERVAL 1 MONTH")))
    start = F.col("month_start").cast("timestamp_ntz")
    within = hours_between(F.greatest("s", start), F.least("e", start + F.expr("INTERVAL 1 MONTH")))
    months = spans.select("id_berco", "s", "e", month.alias("month_start")).withColumn("span_hours", within).where("span_hours > 0")
    daily = berth_occupancy_daily(calls_latest).withColumn("month_start", F.trunc("day", "month"))
    occupied = daily.groupBy("id_berco", "month_start").agg(F.sum("occupied_hours").alias("hours"))
    idle = F.greatest(F.col("span_hours") - F.col("occupied_hours"), F.lit(0.0))
    return (
        months.join(occupied, ["id_berco", "month_start"], "left")
        .withColumn("occupied_hours", F.coalesce("hours", F.lit(0.0)))
        .select(
            "id_berco", "month_start", "occupied_hours", idle.alias("idle_hours"),
            (idle / (F.day(F.last_day("month_start")) * F.lit(24.0))).alias("idle_share"),
        )
    )


def berth_overlap_conflicts(calls_latest: DataFrame) -> DataFrame:
    """Pairs of calls at one berth whose [s, e) intervals overlap for a positive time.

    An overlap begins when the later call berths, so each call is looked up on
    its first day only, among the calls that cover that day.  Every pair meets
    once, however many days it shares.
    """
    iv = berth_intervals(calls_latest).where(F.col("id_atracacao").isNotNull())
    later = iv.select(
        "id_berco", F.to_date("s").alias("day"),
        F.col("id_atracacao").alias("later_id"), F.col("s").alias("later_s"), F.col("e").alias("later_e"),
    )
    earlier = iv.select("id_berco", "id_atracacao", "s", "e", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))).alias("day"))
    berthed_before = (F.col("s") < F.col("later_s")) | (
        (F.col("s") == F.col("later_s")) & (F.col("id_atracacao") < F.col("later_id"))
    )
    return (
        earlier.join(later, ["id_berco", "day"])
        .where(berthed_before & (F.col("e") > F.col("later_s")))
        .select(
            "id_berco",
            F.least("id_atracacao", "later_id").alias("id_a"),
            F.greatest("id_atracacao", "later_id").alias("id_b"),
            hours_between(F.col("later_s"), F.least("e", "later_e")).alias("overlap_hours"),
        )
    )


def berth_turnaround_gaps(calls_latest: DataFrame) -> DataFrame:
    """Idle hours at the berth since the previous call (by berthing time, then id) left."""
    iv = berth_intervals(calls_latest).withColumn("bucket", F.to_date("s"))
    last_in_bucket = iv.groupBy("id_berco", "bucket").agg(
        F.max(F.struct("s", "id_atracacao", "e")).alias("last")
    )
    wb = Window.partitionBy("id_berco").orderBy("bucket")
    carry = last_in_bucket.select(
        "id_berco", "bucket", F.lag("last").over(wb).alias("carry")
    )
    w = Window.partitionBy("id_berco", "bucket").orderBy("s", "id_atracacao")
    local_prev = F.lag(F.struct("s", "id_atracacao", "e")).over(w)
    j = iv.withColumn("lp", local_prev).join(carry, on=["id_berco", "bucket"], how="inner")
    prev = F.coalesce(F.col("lp"), F.col("carry"))
    return j.select(
        "id_berco",
        "id_atracacao",
        prev["id_atracacao"].alias("prev_id_atracacao"),
        hours_between(prev["e"], F.col("s")).alias("gap_hours"),
    )


def merged_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods (s, e, calls) of equal ``keys`` merged where they overlap or touch."""
    timeline = Window.partitionBy(*keys).orderBy("s", "e")
    opens = F.col("s") > F.max("e").over(timeline.rowsBetween(*_BEFORE))
    return (
        periods.withColumn("opens", F.coalesce(opens.cast("int"), F.lit(1)))
        .withColumn("period", F.sum("opens").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "period")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("calls").alias("calls"))
    )


def berth_busy_periods(calls_latest: DataFrame) -> DataFrame:
    """Merge overlapping or touching [s, e] calls of a berth into busy periods.

    Calls are merged per berthing day first.  What is left of a day are periods
    apart from each other, so the timeline of a berth that is merged next grows
    with the time covered, not with the number of calls.
    """
    calls = berth_intervals(calls_latest).select("id_berco", F.to_date("s").alias("day"), "s", "e", F.lit(1).alias("calls"))
    return merged_periods(merged_periods(calls, "id_berco", "day"), "id_berco").select(
        "id_berco", F.col("s").alias("period_start"), F.col("e").alias("period_end"), "calls"
    )
