"""Re-issued deliveries: pick the latest version of each call.

A call id can be delivered several times (exact repeats, or later re-issues
with a later ``loaded_at``).  The latest version is the greatest row in the
order ``loaded_at``, then ``file_year``, then the remaining columns in table
order compared as text, NULL lowest.  Because this is a total order on rows,
the result does not depend on how deliveries were batched, and exact repeats
collapse.

The choice is a ``max`` over a struct key, i.e. a hash aggregate with
map-side partial aggregation: a call id delivered thousands of times is
reduced inside each task before anything is shuffled, so hot ids do not skew
the exchange the way a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Types whose values can be had back from their text.
_EXACT_AS_TEXT = (BooleanType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType)


def latest_versions(
    df: DataFrame,
    key: str = "id_atracacao",
    time_col: str = "loaded_at",
    year_col: str = "file_year",
    within: tuple[str, ...] = (),
) -> DataFrame:
    """One row per non-NULL-or-NULL ``key``: the greatest version, all columns kept.

    The row is rebuilt from the struct that is compared, so each column is
    aggregated and shuffled once.  ``within`` names columns that follow from the
    key; rows already dealt by them are not shuffled at all.
    """
    keys = (key, *within)
    ordered = [time_col, year_col, *(c for c in df.columns if c not in (*keys, time_col, year_col))]
    as_text = {c for c in ordered[2:] if isinstance(df.schema[c].dataType, _EXACT_AS_TEXT)}
    compared = [F.col(c) if c in (time_col, year_col) else F.col(c).cast("string") for c in ordered]
    carried = [c for c in ordered[2:] if c not in as_text]
    place = {c: f"_k{i}" for i, c in enumerate(ordered)} | {c: f"_v{i}" for i, c in enumerate(carried)}
    best = F.max(
        F.struct(
            *[c.alias(f"_k{i}") for i, c in enumerate(compared)],
            *[F.col(c).alias(f"_v{i}") for i, c in enumerate(carried)],
        )
    )
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(
        *[
            F.col(c) if c in keys else F.col(f"_best.{place[c]}").cast(df.schema[c].dataType).alias(c)
            for c in df.columns
        ]
    )


def latest_calls(calls: DataFrame) -> DataFrame:
    """Latest version of every call id (the current call table)."""
    return latest_versions(calls, "id_atracacao", "loaded_at", "file_year")


def revision_history(
    df: DataFrame, key: str = "id_atracacao", time_col: str = "loaded_at", year_col: str = "file_year"
) -> DataFrame:
    """Every version of every ``key``: what it said, from when to when it held, and what changed.

    Rows are compared with the one before them in the order of
    ``latest_versions``; a row that differs from it in any column except its time
    and year opens a version.  ``changed`` names the columns that differ from the
    version before (none for the first).  Repeated rows collapse within tasks
    before anything is sorted, so a key delivered very often costs one row per
    different delivery.
    """
    compared = [c for c in df.columns if c not in (key, time_col, year_col)]
    # Text needs no cast; every computed sort key makes the plan slower to optimise.
    as_text = [F.col(c) if isinstance(df.schema[c].dataType, StringType) else F.col(c).cast("string") for c in compared]
    order = Window.partitionBy(key).orderBy(time_col, year_col, *as_text)
    before = F.lag(F.struct(*compared)).over(order)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = (
        df.distinct().withColumn("_before", before).withColumn("changed", changed)
        .filter(F.col("_before").isNull() | (F.size("changed") > 0))
    )
    return versions.select(
        key,
        F.row_number().over(order).alias("version"),
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(order).alias("valid_to"),
        "changed",
        *compared,
    )
