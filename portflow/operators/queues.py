"""Ships waiting for a berth: how many, for how long, and the longest queue of each day.

A queue is followed through its changes, not ship by ship: arrivals make it
longer, berthings shorter.  Changes are first summed per moment, then run through
within a day, and what a day leaves over is carried to the next.  A window holds
one day of an installation, or one row for each of its days, but never all its
ships; a ship that waits for months costs two changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day_first

DAY = 86_400_000_000  # microseconds


def _changes(calls_latest: DataFrame) -> DataFrame:
    """(cdtup, day, at, arrived, berthed): changes of the queue ``at`` microseconds into a day.

    A ship that berths at midnight leaves at the end of the day before, on which
    it still waited.
    """
    waits = calls_latest.select(
        "cdtup", parse_day_first("data_chegada").alias("arrival"), parse_day_first("data_atracacao").alias("berthing")
    ).where("berthing > arrival")
    last_moment = F.col("berthing") - F.expr("INTERVAL 0.000001 SECOND")
    change = F.explode(F.array(
        F.struct(F.to_date("arrival").alias("day"), F.col("arrival").alias("moment"), F.lit(1).alias("arrived"), F.lit(0).alias("berthed")),
        F.struct(F.to_date(last_moment).alias("day"), F.col("berthing").alias("moment"), F.lit(0).alias("arrived"), F.lit(1).alias("berthed")),
    ))
    into_day = F.timestamp_diff("MICROSECOND", F.col("change.day").cast("timestamp_ntz"), F.col("change.moment"))
    return (
        waits.select("cdtup", change.alias("change"))
        .groupBy("cdtup", F.col("change.day").alias("day"), into_day.alias("at"))
        .agg(F.sum("change.arrived").alias("arrived"), F.sum("change.berthed").alias("berthed"))
    )


def anchorage_queue_daily(calls_latest: DataFrame) -> DataFrame:
    """Per installation and day: ships waiting, the hours they waited and the longest queue.

    A ship waits from its arrival until just before it berths, so one that berths
    as another arrives does not wait together with it.
    """
    within = Window.partitionBy("cdtup", "day").orderBy("at")
    queue = F.sum(F.col("arrived") - F.col("berthed")).over(within)
    days = _changes(calls_latest).withColumn("queue", queue).groupBy("cdtup", "day").agg(
        F.sum("arrived").alias("arrived"),
        F.sum(F.col("arrived") - F.col("berthed")).alias("left_over"),
        F.greatest(F.max("queue"), F.lit(0)).alias("rise"),
        F.sum((F.col("arrived") - F.col("berthed")) * (F.lit(DAY) - F.col("at"))).alias("waited"),
    )
    timeline = Window.partitionBy("cdtup").orderBy("day")
    carried = F.coalesce(F.sum("left_over").over(timeline.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = days.withColumn("carried", carried).withColumn("next_day", F.lead("day").over(timeline))
    busy = known.select(
        "cdtup", "day",
        (F.col("carried") + F.col("arrived")).alias("ships"),
        (F.col("carried") * DAY + F.col("waited")).alias("waited"),
        (F.col("carried") + F.col("rise")).alias("peak_queue"),
    )
    # Days without a change on which ships that came earlier still wait.
    still = F.col("carried") + F.col("left_over")
    quiet = known.where((still > 0) & (F.datediff("next_day", "day") > 1)).select(
        "cdtup", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
        still.alias("ships"), (still * DAY).alias("waited"), still.alias("peak_queue"),
    )
    return busy.union(quiet).select("cdtup", "day", "ships", (F.col("waited") / 3_600_000_000).alias("waiting_hours"), "peak_queue")
