"""Reports on subjects of the yearly archives against plain Python over the same files."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from portflow.operators import subject_reports
from portflow.plans import subjects


def _files(spark, tables):
    """{subject: [(year, record as a dict)]} of the accepted files, and the years of each subject."""
    records, years = defaultdict(list), defaultdict(set)
    csv.field_size_limit(2**31 - 1)
    for row in spark.read.parquet(f"{tables}/subject_archives.parquet").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            year, subject = re.fullmatch(r"([0-9]+)(.*)\.txt", name).groups()
            try:
                text = archive.read(name).decode("utf-8-sig")
            except UnicodeDecodeError:
                continue
            header, *rows = csv.reader(io.StringIO(text, newline=""), delimiter=";")
            if text.count('"') % 2 or any(len(r) != len(header) for r in rows):
                continue
            years[subject].add(int(year))
            records[subject] += [(int(year), defaultdict(lambda: None, {c: v or None for c, v in zip(header, r)})) for r in rows]
    return records, years


def _moment(text, form="%d/%m/%Y %H:%M:%S", length=19):
    try:
        return datetime.strptime(text, form) if text and len(text) == length else None
    except ValueError:
        return None


def _covered(periods):
    """Seconds in the union of periods."""
    total, until = 0, datetime.min
    for start, end in sorted(periods):
        total += max((end - max(start, until)).total_seconds(), 0)
        until = max(until, end)
    return total


def _rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_ship_time(spark, tables):
    records, years = _files(spark, tables)
    stoppages = defaultdict(set)
    for _, r in records["TemposAtracacaoParalisacao"]:
        start, end = _moment(r["Data Início"]), _moment(r["Data Término"])
        if r["IDAtracacao"] and start and end and start < end:
            stoppages[r["IDAtracacao"]].add((start, end, r["Motivo"]))
    steps = ["Data Chegada", "Data Atracação", "Data Início Operação", "Data Término Operação", "Data Desatracação"]
    calls = {(year, r["IDAtracacao"], r["CDTUP"], *[_moment(r[s]) for s in steps]) for year, r in records["Atracacao"]}
    sums, reasons = defaultdict(lambda: [0] * 6), defaultdict(Counter)
    for year, call, port, *dates in calls:
        if None in dates or dates != sorted(dates):
            continue
        cut = [(max(s, dates[2]), min(e, dates[3]), why) for s, e, why in stoppages[call] if s < dates[3] and e > dates[2]]
        spent = [(b - a).total_seconds() for a, b in zip(dates, dates[1:])]
        stopped = _covered([c[:2] for c in cut])
        for i, value in enumerate([1, spent[0], spent[1], spent[2] - stopped, stopped, spent[3]]):
            sums[port, year][i] += value
        for why in {c[2] for c in cut} - {None}:
            reasons[port, year][why] += _covered([c[:2] for c in cut if c[2] == why])
    want = []
    for (port, year), (count, *seconds) in sums.items():
        hours = [s / 3600 for s in seconds]
        main = min(((-s, why) for why, s in reasons[port, year].items()), default=(0, None))[1]
        if year not in years["TemposAtracacaoParalisacao"]:
            hours[2] = hours[3] = main = None
        want.append((port, year, count, *hours, main))
    assert any(r[-1] for r in want)
    assert _rounded(subjects.ship_time_breakdown(spark, tables).collect()) == _rounded(want)


def test_inland_cargo(spark, tables):
    records, _ = _files(spark, tables)
    codes = defaultdict(set)
    for _, r in records["Carga"]:
        codes[r["IDCarga"]].add(r["CDMercadoria"])
    ids, weights, whole = defaultdict(set), defaultdict(list), defaultdict(Decimal)
    for kind, subject, column in (("waterway", "Carga_Hidrovia", "Hidrovia"), ("river", "Carga_Rio", "Rio"), ("region", "Carga_Regiao", "Região")):
        for year, cargo, place, moved in {(y, r["IDCarga"], r[column], r["Valor Movimentado"]) for y, r in records[subject]}:
            code = next(iter(codes[cargo])) if cargo and len(codes[cargo]) == 1 else None
            key = (year, kind, place, code)
            ids[key] |= {cargo} - {None}
            if re.fullmatch(r"-?[0-9]+(,[0-9]{1,2})?", moved or ""):
                weights[key].append(Decimal(moved.replace(",", ".")))
                whole[key[:3]] += weights[key][-1]
    want = [
        (*key, len(cargo), sum(weights[key]) if weights[key] else None, float(sum(weights[key]) / whole[key[:3]]) if weights[key] and whole[key[:3]] else None)
        for key, cargo in ids.items()
    ]
    got = subjects.inland_cargo_by_place(spark, tables).select("year", "kind", "place", "cd_mercadoria", "movements", "weight", "share")
    assert want and _rounded(got.collect()) == _rounded(want)


def test_published_occupancy(spark, tables):
    records, _ = _files(spark, tables)
    figures, periods = defaultdict(lambda: [None] * 3), defaultdict(list)
    for i, subject in enumerate(("TaxaOcupacao", "TaxaOcupacaoComCarga", "TaxaOcupacaoTOAtracacao")):
        for _, r in records[subject]:
            day = _moment(r["Dia"], "%d/%m/%Y", 10)
            if r["IDBerco"] and day and re.fullmatch("[0-9]+", r["Minutos Ocupados"] or ""):
                row = figures[r["IDBerco"], day.date()]
                row[i] = (row[i] or 0) + int(r["Minutos Ocupados"])
    for _, r in records["Atracacao"]:
        start, end = _moment(r["Data Atracação"]), _moment(r["Data Desatracação"])
        while r["IDBerco"] and start and end and start < end:
            midnight = datetime(start.year, start.month, start.day) + timedelta(1)
            periods[r["IDBerco"], start.date()].append((start, min(end, midnight)))
            start = midnight
    want = []
    for key in figures.keys() | periods.keys():
        implied = int(_covered(periods[key]))
        published = figures[key][0]
        want.append((*key, *figures[key], implied, None if published is None else published * 60 - implied))
    assert len(want) > 100 and Counter(map(tuple, subjects.published_occupancy_check(spark, tables).collect())) == Counter(want)


# The stoppages below are made up for the test.
def test_stoppages_overlap_and_reach_beyond_the_operation(spark):
    day = "01/02/2020 {:02d}:00:00".format
    calls = spark.createDataFrame(
        [(2020, "1", None, *map(day, (1, 2, 4, 14, 15)))] * 2 + [(2021, "1", "B", *map(day, (1, 2, 4, 6, 7))), (2020, "2", "C", *map(day, (3, 2, 4, 6, 7)))],
        ["year", "call_id", "cdtup", *subject_reports.CALL_STEPS],
    )
    stoppages = spark.createDataFrame(
        [("1", "wind", day(1), day(6)), ("1", "wind", day(5), day(7)), ("1", "shift", day(6), day(9)), ("1", None, day(12), day(20)), ("1", "rain", day(9), day(9))],
        "call_id string, reason string, start string, end string",
    )
    years = spark.createDataFrame([(2020,)], "year int")
    got = {tuple(r) for r in subject_reports.ship_time_breakdown(calls, stoppages, years).collect()}
    assert got == {(None, 2020, 1, 1.0, 2.0, 3.0, 7.0, 1.0, "shift"), ("B", 2021, 1, 1.0, 2.0, None, None, 1.0, None)}
