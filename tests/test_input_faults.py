"""Unusual but possible inputs: long fields, open quotes, markup in attributes, other databases."""

import io
import zipfile

import pytest
from pyspark.sql import types as T
from portflow.functions.numbers import parse_decimal_comma, parse_digits
from portflow.operators.intervals import berth_idle_share, berth_occupancy_daily


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("12,50\n",), ("12\n",), ("12",)], "v string")
    assert [tuple(map(str, r)) for r in df.select(parse_decimal_comma("v"), parse_digits("v")).collect()] == [
        ("None", "None"), ("None", "None"), ("12.00", "12"),
    ]


def _zip(files):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name in files:
            archive.writestr(name, "" if name.endswith("/") else "a;b\n")
    return out.getvalue()


def test_full_days_and_idle_months(spark):
    calls = [(1, "b", "30/01/2020 00:00:00", "30/01/2020 08:20:00"), (2, "b", "30/01/2020 08:20:00", "30/01/2020 17:10:00"),
             (3, "b", "30/01/2020 17:10:00", "31/01/2020 00:00:00"), (4, "b", "02/03/2020 00:00:00", "02/03/2020 12:00:00")]
    df = spark.createDataFrame(calls, "id_atracacao long, id_berco string, data_atracacao string, data_desatracacao string")
    assert {r.occupied_hours for r in berth_occupancy_daily(df).collect()} == {24.0, 12.0}
    got = {str(r.month_start): (r.occupied_hours, r.idle_hours, r.idle_share) for r in berth_idle_share(df).collect()}
    assert got == {"2020-01-01": (24.0, 24.0, 24 / 744), "2020-02-01": (0.0, 696.0, 1.0), "2020-03-01": (12.0, 24.0, 24 / 744)}
