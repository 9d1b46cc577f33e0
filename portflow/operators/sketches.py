"""Approximate aggregates in bounded memory (mergeable sketches, JVM side).

* Heavy hitters: a frequent-items sketch (``approx_top_k``) per file year.
  Its count error is at most n / max_items_tracked, so with a 0.5% error bound
  every code at >= 2% of a year is found and none under 1% passes the 1.5% cut.
* Distinct counts: an HLL sketch (``hll_sketch_agg``) whose small-cardinality
  mode stores exact hash coupons, so small groups come back exact.

Both sketches are combined across tasks by partial aggregation; a hot year or
installation costs the same fixed sketch memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.operators.cargo_analytics import distinct_moves, with_call


def approx_heavy_commodities(
    moves: DataFrame, share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Codes holding at least ``share`` of a year's movement rows (repeats count)."""
    tracked = int(round(1.0 / max_error)) * 4
    k = int(1.0 / (share - max_error)) + 1
    m = moves.where(F.col("cd_mercadoria").isNotNull()).select("file_year", "cd_mercadoria")
    agg = m.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(cd_mercadoria, {k}, {tracked})").alias("top"),
    )
    cut = share - max_error
    return (
        agg.select("file_year", "n", F.explode("top").alias("t"))
        .select(
            "file_year",
            F.col("t.item").alias("cd_mercadoria"),
            F.col("t.count").cast("bigint").alias("movements_est"),
            "n",
        )
        .where(F.col("movements_est") >= F.col("n") * F.lit(cut))
        .drop("n")
    )


def distinct_commodities_per_port(
    moves: DataFrame, calls_latest: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    m = with_call(distinct_moves(moves, ["id_atracacao", "file_year", "cd_mercadoria"]), calls_latest, "cdtup")
    return m.groupBy("cdtup", "file_year").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("cd_mercadoria", lg_config_k)), F.lit(0)
        ).alias("commodities_est"),
    )
