"""Column functions: day-first dates, decimal commas, the outlier marker, tokens."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from portflow.functions.dates import hours_between, padded_month, parse_day_first
from portflow.functions.numbers import parse_decimal_comma, parse_digits
from portflow.functions.text import is_near_marker, sentinel_to_null, split_tokens


def test_day_first_parsing_is_strict_and_zone_less(spark):
    values = [
        "29/02/2024 23:59:59", "04/11/2018 00:30:00", "31/02/2023 10:00:00", "01/02/2023",
        "1/2/2023 10:00:00", "2023-02-01 10:00:00", "", "24/01/2023 24:00:00", None,
        " 01/02/2023 10:00:00",
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2018, 11, 4, 0, 30), None, None,
        None, None, None, None, None, None,
    ]


def test_hours_and_month(spark):
    df = spark.createDataFrame([("31/12/2023 22:00:00", "01/01/2024 01:30:00")], "a string, b string")
    r = df.select(
        hours_between(parse_day_first("a"), parse_day_first("b")).alias("h"),
        padded_month(parse_day_first("b")).alias("m"),
    ).first()
    assert r.h == 3.5 and r.m == "01"


def test_decimal_comma_never_reads_thousands(spark):
    values = ["1,5", "1234,56", "-3", "1.5", "1,234", "Valor Discrepante", "", " 1,5", None, "12,"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [Decimal("1.50"), Decimal("1234.56"), Decimal("-3.00"), None, None, None, None, None, None, None]
    d = spark.createDataFrame([("12",), ("1,0",), ("99999999999999999999999",)], "s string")
    assert [r[0] for r in d.select(parse_digits("s")).collect()] == [12, None, None]


def test_sentinel_to_null_exact_and_idempotent(spark):
    rows = [(1, "Valor Discrepante"), (2, "valor discrepante"), (3, " Valor Discrepante"), (4, None), (5, "7,5")]
    df = spark.createDataFrame(rows, "id int, v string")
    once = sentinel_to_null(df)
    assert [r.v for r in once.orderBy("id").collect()] == [None, "valor discrepante", " Valor Discrepante", None, "7,5"]
    assert sorted(once.collect()) == sorted(sentinel_to_null(once).collect())
    assert once.columns == df.columns and once.count() == df.count()
    near = [r[0] for r in df.orderBy("id").select(is_near_marker("v")).collect()]
    assert near == [False, True, True, None, False]


def test_split_tokens_keeps_order_and_duplicates(spark):
    df = spark.createDataFrame([("2024\n 2023,\t2023 ,,\n",)], "s string")
    assert df.select(split_tokens("s")).first()[0] == ["2024", "2023", "2023"]
