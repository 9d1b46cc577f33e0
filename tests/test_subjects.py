"""Every subject of the archives as a table with a profile of its columns."""

import csv
import io
import os
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from portflow.plans.subjects import archives_to_tables, read_subject, subjects_to_tables
from portflow.sources import subjects

PROFILE = ["subject", "column_name", "files", "records", "filled", "distinct_values", "max_length"]


def _zip(files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files:
            archive.writestr(name, text if isinstance(text, bytes) else text.encode())
    return buffer.getvalue()


def _run(spark, scratch, archives):
    frame = spark.createDataFrame([(f"a/{i}.zip", content) for i, content in enumerate(archives)], "archive_path string, content binary")
    root = os.path.join(scratch, "subjects")
    profile = {tuple(row)[:2]: tuple(row)[2:] for row in archives_to_tables(frame, root).select(PROFILE).collect()}
    rejects = {(row.archive_path, row.member): row.reason for row in spark.read.parquet(os.path.join(root, "rejects")).collect()}
    return root, profile, rejects


# The files below are made up for the tests, faults included.
def test_files_are_stacked_by_column_name(spark, scratch):
    long = "x;\n" * 100_000
    first = _zip([
        ("2020Rio.txt", '﻿"ID";"Nome ""do"" rio"\r\n1;Amazonas\r\n2;""\r\n'),
        ("2020Área.txt", f'ID;id\n7;"{long}"\n8;"{long[:-1]}"\n'),
        ("notes.txt", "not;a\nsubject"),
        ("2020/2020Rio.txt", "ID\n9"),
    ])
    second = _zip([("2021Rio.txt", 'Porto;Nome "do" rio;ID\nSantos;Tietê;1\nSantos;;3'), ("2021Taxa.txt", "Dia;Hora\n"), ("2021Vazio.txt", "")])
    root, profile, rejects = _run(spark, scratch, [first, second, first])
    assert rejects == {}
    assert profile == {
        ("Rio", "ID"): (3, 6, 6, 3, 1), ("Rio", 'Nome "do" rio'): (3, 6, 3, 2, 8), ("Rio", "Porto"): (1, 6, 2, 1, 6),
        ("Área", "ID"): (2, 4, 4, 2, 1), ("Área", "id"): (2, 4, 4, 2, 300_000),
        ("Taxa", "Dia"): (1, 0, 0, 0, None), ("Taxa", "Hora"): (1, 0, 0, 0, None),
    }
    rio = read_subject(spark, root, "Rio").select("ID", 'Nome "do" rio', "Porto")
    own = [("1", "Amazonas", None), ("2", None, None)]
    assert sorted(map(tuple, rio.collect()), key=str) == sorted(own + own + [("1", "Tietê", "Santos"), ("3", None, "Santos")], key=str)
    assert read_subject(spark, root, "Taxa").count() == 0
    with pytest.raises(ValueError, match="no accepted file"):
        read_subject(spark, root, "Mar")


def test_faulty_files_are_left_out_whole(spark, scratch):
    good = ("2020A.txt", "x;y\n1;2\n")
    faulty = {
        "2021A.txt": ("x;y\n1;2\n3\n", subjects.FIELD_COUNT),
        "2022A.txt": ('x;y\n1;"2\n3;4\n', subjects.OPEN_QUOTE),
        "2023A.txt": ("x;y\n1;é\n".encode("latin-1"), subjects.ENCODING),
        "2024A.txt": ("x;x\n1;2\n", subjects.REPEATED_COLUMN),
        "2025A.txt": ('"x;y\n1;2\n', subjects.OPEN_QUOTE),
        "2026A.txt": ("x;y\n1;2\n\n", subjects.FIELD_COUNT),
    }
    whole = _zip([good, *((name, text) for name, (text, _) in faulty.items())])
    damaged = bytearray(_zip([good, ("2020B.txt", "x\n" + "12345\n" * 1000)]))
    damaged[120] ^= 255
    _, profile, rejects = _run(spark, scratch, [whole, whole[:-30], bytes(damaged), b""])
    assert profile == {("A", "x"): (1, 1, 1, 1, 1), ("A", "y"): (1, 1, 1, 1, 1)}
    assert {k: v for k, v in rejects.items() if k[1]} == {("a/0.zip", name): reason for name, (_, reason) in faulty.items()}
    assert {k[0] for k, v in rejects.items() if v.startswith(subjects.UNREADABLE)} == {"a/1.zip", "a/2.zip", "a/3.zip"}


def test_rows_leave_in_bounded_batches():
    rows = [["a" * (1 << 20)]] * 20 + [["b"]] * 10_000 + [["c" * (10 << 20)]] + [[subjects.END]]
    batches = list(subjects._batches(iter(rows)))
    assert sum(map(len, batches)) == 10_021 and max(map(len, batches)) <= subjects.BATCH_ROWS
    assert all(len(b) == 1 or sum(len(r[0]) for r in b) <= subjects.BATCH_CHARACTERS for b in batches)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profile_equals_plain_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    cells, files, records = defaultdict(list), defaultdict(int), defaultdict(int)
    csv.field_size_limit(2**31 - 1)
    for row in spark.read.parquet(f"{tables}/subject_archives.parquet").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            subject = name.lstrip("0123456789").removesuffix(".txt")
            try:
                text = archive.read(name).decode("utf-8-sig")
            except UnicodeDecodeError:
                continue
            header, *rows = csv.reader(io.StringIO(text, newline=""), delimiter=";")
            if text.count('"') % 2 or any(len(r) != len(header) for r in rows):
                continue
            records[subject] += len(rows)
            for i, column in enumerate(header):
                files[subject, column] += 1
                cells[subject, column] += [r[i] for r in rows if r[i]]
    want = {(s, c): (n, records[s], len(cells[s, c]), len(set(cells[s, c])), max(map(len, cells[s, c]), default=None)) for (s, c), n in files.items()}
    got = subjects_to_tables(spark, tables).select(PROFILE).collect()
    assert len({s for s, _ in want}) == 12 and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
