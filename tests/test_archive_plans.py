"""Archive jobs on the given tables against a brute-force reading with zipfile / tarfile."""

import csv
import io
import os
import re
import tarfile
import zipfile

import pytest

from portflow.plans import archives as plans


def _open(path: str, data: bytes):
    """Members (name, bytes) of a readable archive, or None if unsupported / unreadable."""
    try:
        if path.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(data)) as z:
                return [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        if path.endswith(".tar.gz") or path.endswith(".tar"):
            mode = "r:gz" if path.endswith(".tar.gz") else "r:"
            with tarfile.open(fileobj=io.BytesIO(data), mode=mode) as t:
                return [(m.name, t.extractfile(m).read()) for m in t.getmembers() if m.isfile()]
    except Exception:
        return None
    return None


def _verdict(data: bytes):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"
    text = text.lstrip("\ufeff")
    rows = [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""), delimiter=";")]
    if rows and any(len(r) != len(rows[0]) for r in rows[1:]):
        return "field_count"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_jobs_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    table = spark.read.parquet(os.path.join(d, "landing_archives.parquet")).toPandas()
    opened = {p: _open(p, bytes(c)) for p, c in zip(table.archive_path, table.content)}

    years = set()
    for p, members in opened.items():
        stem = re.sub(r"\.(zip|tar\.gz|tar)$", "", p.rsplit("/", 1)[-1])
        if members and stem.isdigit() and (p.endswith(".zip") or p.endswith(".tar") or p.endswith(".tar.gz")):
            years.add(int(stem))
    assert {r.year for r in plans.discover_years(spark, d).collect()} == years

    zips = {(p, n): len(b) for p, ms in opened.items() if ms and p.endswith(".zip") for n, b in ms}
    assert {(r.archive_path, r.member): r.length for r in plans.expand_zip(spark, d).collect()} == zips
    tars = {(p, n): len(b) for p, ms in opened.items() if ms and not p.endswith(".zip") for n, b in ms}
    assert {(r.archive_path, r.member): r.length for r in plans.expand_tar(spark, d).collect()} == tars

    drift = {}
    for p, ms in opened.items():
        for n, b in ms or []:
            m = re.match(r"^(\d+)(.+)\.txt$", n)
            if not m:
                continue
            first = b.decode("utf-8", "replace").lstrip("\ufeff").split("\n", 1)[0].rstrip("\r")
            key = (m.group(2), tuple(first.split(";")))
            ys, files = drift.get(key, (set(), 0))
            drift[key] = (ys | {int(m.group(1))}, files + 1)
    got = {(r.subject, tuple(r.header)): (set(r.years), r.files) for r in plans.schema_drift_report(spark, d).collect()}
    assert got == drift

    bad = {}
    accepted = rejected = 0
    for p, ms in opened.items():
        for n, b in ms or []:
            v = _verdict(b)
            accepted += v is None
            rejected += v is not None
            if v and re.match(r"^\d+Carga_Conteinerizada\.txt$", n):
                bad[(p, n)] = v
    assert {(r.archive_path, r.member): r.reason for r in plans.scan_skip_bad_files(spark, d).collect()} == bad
    guard = plans.empty_input_guard(spark, d).first()
    assert (guard.accepted_files, guard.rejected_files, guard.proceed) == (accepted, rejected, accepted > 0)
