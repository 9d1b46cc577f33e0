"""Running monthly cargo totals per commodity from a stream of movement rows.

Rows arrive in ``loaded_at`` order.  Exact repeats are dropped with
``dropDuplicates`` over all columns under a watermark on ``loaded_at``, so the
deduplication state only holds rows inside the lateness limit.  Each
micro-batch's new distinct rows are aggregated per (month, commodity) and the
partial totals are written keyed by batch id (dynamic partition overwrite), so
a replayed batch replaces its own partial totals instead of adding them
twice.  The current totals are the sum of the partials -- a small aggregate
over at most months x commodities x batches rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portflow.functions.numbers import parse_decimal_comma
from portflow.sources.tables import CARGO_MOVE_COLUMNS


def monthly_partials(moves: DataFrame) -> DataFrame:
    """Per (month_start, cd_mercadoria): movements and parsed gross weight of ``moves``."""
    return moves.groupBy(
        F.trunc(F.to_date("loaded_at"), "month").alias("month_start"), "cd_mercadoria"
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(parse_decimal_comma("vl_peso_carga_bruta")).alias("gross_weight"),
    )


def start_monthly_cargo_totals(
    spark: SparkSession,
    moves_dir: str,
    root: str,
    lateness: str = "7 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running-totals stream over a Parquet folder receiving movement files."""
    schema = spark.read.parquet(moves_dir).select(*CARGO_MOVE_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Watermarks need a zoned timestamp; the derived column is a function of
    # loaded_at, so deduplicating on it as well changes nothing.
    stream = (
        reader.parquet(moves_dir)
        .withColumn("_event_time", F.col("loaded_at").cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .dropDuplicates([*CARGO_MOVE_COLUMNS, "_event_time"])
        .drop("_event_time")
    )
    partials_dir = os.path.join(root, "partials")

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        (
            monthly_partials(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_dir)
        )

    writer = stream.writeStream.foreachBatch(write_partials).option(
        "checkpointLocation", os.path.join(root, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: partial totals of all processed batches summed per group."""
    partials = spark.read.parquet(os.path.join(root, "partials"))
    return partials.groupBy("month_start", "cd_mercadoria").agg(
        F.sum("movements").alias("movements"),
        F.coalesce(F.sum("gross_weight"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("gross_weight"),
    )
