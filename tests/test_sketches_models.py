"""Approximate aggregates against exact answers; the outlier model's quality bar."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from portflow.operators import call_analytics as ca
from portflow.operators import sketches
from portflow.operators.cargo_analytics import distinct_moves, with_call
from portflow.operators.outliers import stay_outlier_scores
from portflow.operators.versions import latest_calls
from portflow.sources import tables as t


def test_heavy_commodities_guarantees(spark, sf001):
    moves = t.cargo_moves(spark, sf001)
    exact = {
        (r.file_year, r.cd_mercadoria): (r.f, r.n)
        for r in moves.where(F.col("cd_mercadoria").isNotNull())
        .groupBy("file_year", "cd_mercadoria").count().withColumnRenamed("count", "f")
        .join(moves.where(F.col("cd_mercadoria").isNotNull()).groupBy("file_year").count().withColumnRenamed("count", "n"), "file_year")
        .collect()
    }
    got = {(r.file_year, r.cd_mercadoria): r.movements_est for r in sketches.approx_heavy_commodities(moves).collect()}
    for key, (f, n) in exact.items():
        if f >= 0.02 * n:
            assert key in got
        if f < 0.01 * n:
            assert key not in got
        if key in got:
            assert f - 0.01 * n <= got[key] <= f + 0.01 * n


def test_distinct_commodities_within_tolerance(spark, sf001):
    moves, calls = t.cargo_moves(spark, sf001), latest_calls(t.port_calls(spark, sf001))
    exact = {
        (r.cdtup, r.file_year): r.n
        for r in with_call(distinct_moves(moves), calls, "cdtup")
        .groupBy("cdtup", "file_year").agg(F.count_distinct("cd_mercadoria").alias("n")).collect()
    }
    got = {(r.cdtup, r.file_year): r.commodities_est for r in sketches.distinct_commodities_per_port(moves, calls).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for k, n in exact.items():
        if n < 50:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.15 * n
        within5 += abs(got[k] - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_wait_quantiles_rank_bounds(spark, sf001):
    calls = latest_calls(t.port_calls(spark, sf001))
    waits = ca.call_waits(calls).toPandas()
    for r in ca.berth_wait_quantiles(calls).collect():
        g = waits[waits.cdtup.isna()] if r.cdtup is None else waits[waits.cdtup == r.cdtup]
        vals = sorted(g.wait_h)
        n = len(vals)
        assert r.calls == n
        for q, v in ((0.5, r.p50_wait_h), (0.9, r.p90_wait_h)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_outlier_model_auc(spark, data_root):
    for folder in ("sf0.01", "odd"):
        scored = stay_outlier_scores(t.call_times(spark, os.path.join(data_root, folder)))
        assert scored.where("file_year < 2023").count() == 0
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y")
        auc = ev.evaluate(scored.withColumn("y", F.col("label").cast("double")))
        assert auc >= 0.80
        assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
