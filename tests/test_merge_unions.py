"""Current-state merge laws and the two union flavours."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portflow.operators.unions import union_by_name, union_by_position
from portflow.operators.versions import latest_calls
from portflow.plans.pipeline import deliveries
from portflow.sinks.merge import current_parts, merge_batch, read_current
from portflow.sources.tables import port_calls


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_is_independent_of_batching_and_idempotent(spark, data_root, scratch, folder):
    calls = port_calls(spark, os.path.join(data_root, folder))
    expected = _rows(latest_calls(calls))
    one = os.path.join(scratch, "one")
    merge_batch(spark, one, calls)
    assert _rows(read_current(spark, one)) == expected
    many = os.path.join(scratch, "many")
    parts = deliveries(calls, ["2020-01-01", "2022-01-01", "2024-01-01"])
    for p in parts:
        merge_batch(spark, many, p)
    merge_batch(spark, many, parts[1])
    assert _rows(read_current(spark, many)) == expected
    assert read_current(spark, many).groupBy("id_atracacao").count().where("count > 1").count() == 0


def test_a_delivery_rewrites_only_the_parts_it_touches(spark, scratch):
    rows = lambda ids, time: spark.createDataFrame([(i, time, 2024, f"at {time}") for i in ids], "id_atracacao long, loaded_at int, file_year int, berco string")
    table = os.path.join(scratch, "parts")
    assert read_current(spark, table) is None
    merge_batch(spark, table, rows([], 0), part_keys=100)
    assert read_current(spark, table).count() == 0
    merge_batch(spark, table, rows([None, *range(-5, 1000)], 1), part_keys=100)
    before = current_parts(spark, table)
    assert len(before) == 11
    merge_batch(spark, table, rows([7, 950, 1001], 2), part_keys=100)
    after = current_parts(spark, table)
    assert {p for p in after if after[p] != before.get(p)} == {0, 9, 10}
    # A stop in the middle of a write leaves a version without its marker.
    rows([8], 3).write.parquet(f"{table}/version=3/part=0")
    os.remove(f"{table}/version=3/part=0/_SUCCESS")
    got = {r.id_atracacao: r.loaded_at for r in read_current(spark, table).collect()}
    assert got == {i: 1 for i in [None, *range(-5, 1000)]} | {7: 2, 950: 2, 1001: 2}
    assert merge_batch(spark, table, rows([8], 3), part_keys=100) == 3
    assert read_current(spark, table).where("loaded_at = 3").count() == 1 and read_current(spark, table).count() == len(got)


def test_rows_are_shuffled_once_to_be_combined_and_written(spark, scratch):
    rows = spark.createDataFrame([(1, 1, 2024, "a"), (1, 1, 2024, "a"), (250, 1, 2024, "b")], "id_atracacao long, loaded_at int, file_year int, berco string")
    shuffles = []

    def combine(found):
        merged = found.distinct()
        shuffles.extend(re.findall(r"Exchange hashpartitioning\((\w+)#", merged._jdf.queryExecution().executedPlan().toString()))
        return merged

    merge_batch(spark, os.path.join(scratch, "t"), rows, part_keys=100, combine=combine)
    assert shuffles == ["part"]
    assert _rows(read_current(spark, os.path.join(scratch, "t"))) == _rows(rows.distinct())


def test_union_by_position_swaps_reordered_columns(spark):
    a = spark.createDataFrame([(1, "berth", "port")], "id int, berco string, porto string")
    b = spark.createDataFrame([(2, "port2", "berth2")], "id int, porto string, berco string")
    by_pos = _rows(union_by_position([a, b]))
    assert by_pos == Counter([(1, "berth", "port"), (2, "port2", "berth2")])
    by_name = _rows(union_by_name([a, b]).select("id", "berco", "porto"))
    assert by_name == Counter([(1, "berth", "port"), (2, "berth2", "port2")])
    c = spark.createDataFrame([(3,)], "id int")
    assert _rows(union_by_name([a, c]).where(F.col("id") == 3)) == Counter([(3, None, None)])
