"""Delimited text: exact round trips, overwrite, and yearly files aligned by name."""

import os

from pyspark.sql import functions as F


def test_cargo_fact_round_trip(spark, sf0001):
    from portflow.plans.analytics import cargo_fact
    from portflow.plans.pipeline import write_cargo_fact_text

    back = write_cargo_fact_text(spark, sf0001)
    fact = cargo_fact(spark, sf0001)
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in fact.dtypes]
    assert back.dtypes == fact.dtypes
    assert back.select(*norm).exceptAll(fact.select(*norm)).count() == 0
    assert fact.select(*norm).exceptAll(back.select(*norm)).count() == 0


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
