"""Archive unpacking, rejects, landing by year and whole-file rejection."""

import datetime as dt
import io
import os
import tarfile
import zipfile

from pyspark.sql import functions as F
from portflow.sources import archives as ar

# Made-up subject files for the tests.
CALLS = "\ufeffIDAtracacao;CDTUP;Berço\r\n1;\"A;B\";\"say \"\"hi\"\"\"\r\n2;C;\"two\nlines\"\r\n".encode()
TIMES = b"IDAtracacao;TEstadia\n1;Valor Discrepante\n"
RAGGED = b"IDCarga;CDMercadoriaConteinerizada;VLPesoCargaConteinerizada\n1;0201;1,0\n2;x\n"
LATIN = "IDCarga;CDMercadoriaConteinerizada;VLPesoCargaConteinerizada\n1;Área;1,0\n".encode("latin-1")


def _zip(files: dict[str, bytes], dirs=("tmp/",)) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d in dirs:
            z.writestr(d, b"")
        for name, data in files.items():
            z.writestr(name, data)
    return buf.getvalue()


def _tar(files: dict[str, bytes], gz: bool) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as t:
        d = tarfile.TarInfo("folder")
        d.type = tarfile.DIRTYPE
        t.addfile(d)
        for name, data in files.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _archives(spark, rows):
    return spark.createDataFrame(
        [(p, m, len(c), c) for p, m, c in rows],
        "archive_path string, modified_at timestamp_ntz, length bigint, content binary",
    )


def _sample(spark):
    t0 = dt.datetime(2024, 1, 1)
    good = _zip({"2018Atracacao.txt": CALLS, "2018TemposAtracacao.txt": TIMES})
    return _archives(spark, [
        ("landing/a/2018.zip", t0, good),
        ("landing/b/2019.tar", t0, _tar({"2019Carga_Conteinerizada.txt": RAGGED}, gz=False)),
        ("landing/c/2020.tar.gz", t0, _tar({"2020Carga_Conteinerizada.txt": LATIN}, gz=True)),
        ("landing/d/2021.zip", t0, good[: len(good) // 2]),
        ("landing/e/2022.rar", t0, b"Rar!\x1a\x07\x00"),
        ("landing/f/2023.ZIP", t0, good),
        ("landing/g/tmp.zip", t0, _zip({"x.txt": b"a\n"})),
    ])


def test_expand_and_rejects(spark):
    exp = ar.expand_archives(_sample(spark))
    rejects = {r.archive_path: r.reason for r in ar.archive_rejects(exp).collect()}
    assert rejects == {
        "landing/d/2021.zip": "corrupt",
        "landing/e/2022.rar": "unsupported",
        "landing/f/2023.ZIP": "unsupported",
    }
    zips = {(r.archive_path, r.member): r for r in ar.members_of_format(exp, "zip").collect()}
    assert set(zips) == {
        ("landing/a/2018.zip", "2018Atracacao.txt"), ("landing/a/2018.zip", "2018TemposAtracacao.txt"),
        ("landing/g/tmp.zip", "x.txt"),
    }
    assert zips[("landing/a/2018.zip", "2018Atracacao.txt")].content == CALLS
    tars = {r.member for r in ar.members_of_format(exp, "tar", "tar.gz").collect()}
    assert tars == {"2019Carga_Conteinerizada.txt", "2020Carga_Conteinerizada.txt"}


def test_landing_picks_newest_readable_per_year(spark, data_root, scratch):
    from portflow.plans import archives as plans

    landed = plans.land_yearly_archives(spark, os.path.join(data_root, "sf0.01"))
    per_year = {r.year: r.archive_path for r in landed.select("year", "archive_path").distinct().collect()}
    assert per_year == {
        2018: "landing/lote000000/2018.zip", 2019: "landing/lote000001/2019.tar",
        2020: "landing/lote000002/2020.tar.gz", 2023: "landing/lote000005/2023.zip",
    }
    relanded = plans.reland_year_partition(spark, os.path.join(data_root, "sf0.01"))
    key = ["year", "member", "archive_path", "length", "content"]
    assert sorted(map(tuple, relanded.select(*key).collect())) == sorted(map(tuple, landed.select(*key).collect()))
    assert landed.where(F.col("length") != F.length("content")).count() == 0
