"""End-to-end jobs: archives to warehouse, warehouse steps, the strict replace."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portflow.functions.text import sentinel_to_null
from portflow.plans import pipeline


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _warehouse(name):
    return pipeline.Warehouse(
        f"jdbc:derby:memory:{name};create=true", name, {"driver": pipeline.LOCAL_WAREHOUSE_DRIVER}
    )


def test_replace_publishes_longer_values_whole(spark, data_root):
    out = pipeline.jdbc_replace_atomic(spark, os.path.join(data_root, "sf0.001"))
    fact = sentinel_to_null(pipeline_fact(spark, data_root))
    assert fact.where(F.char_length("porto_atracacao") > 100).count() > 0
    assert _bag(out) == _bag(fact)


def pipeline_fact(spark, data_root):
    from portflow.plans.analytics import berthing_fact

    return berthing_fact(spark, os.path.join(data_root, "sf0.001"))


def test_create_and_append(spark, data_root):
    created = pipeline.jdbc_create_table(spark, os.path.join(data_root, "sf0.001"))
    assert created.count() == 0 and len(created.columns) == 29
    appended = pipeline.jdbc_append(spark, os.path.join(data_root, "sf0.001"))
    fact = sentinel_to_null(pipeline_fact(spark, data_root))
    assert _bag(appended) == _bag(fact)
