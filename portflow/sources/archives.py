"""Landed archives (ZIP, TAR, TAR.GZ) unpacked on executors.

``expand_archives`` turns a table of ``(archive_path, content)`` rows into one
status row per archive plus one row per file member.  The work runs in
``mapInArrow`` tasks, so archives are unpacked in parallel where their rows
already are, with nothing shipped to the driver.  Each archive is verified in
full before any member is emitted (an archive that cannot be read completely
yields only a reject row), and members are emitted one Arrow batch at a time,
so a task holds at most one archive and one member in memory.

Member names are data only: nothing is ever written to a path derived from a
member name.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_UNSUPPORTED = "unsupported"
STATUS_CORRUPT = "corrupt"

EXPANDED_SCHEMA = (
    "archive_path string, status string, member string, content binary, "
    "length bigint, detail string"
)
_ARROW_SCHEMA = pa.schema([
    ("archive_path", pa.string()),
    ("status", pa.string()),
    ("member", pa.string()),
    ("content", pa.binary()),
    ("length", pa.int64()),
    ("detail", pa.string()),
])


def archive_format(path: str) -> str | None:
    """'zip', 'tar' or 'tar.gz' by suffix (case counts), else None."""
    if path.endswith(".zip"):
        return "zip"
    if path.endswith(".tar.gz"):
        return "tar.gz"
    if path.endswith(".tar"):
        return "tar"
    return None


def archive_format_col(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return (
        F.when(p.endswith(".zip"), "zip")
        .when(p.endswith(".tar.gz"), "tar.gz")
        .when(p.endswith(".tar"), "tar")
    )


def archive_year_col(path: Column | str) -> Column:
    """Year of an archive: its file name before the suffix, digits only, as int."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    stem = F.regexp_extract(name, r"^(.*?)(\.zip|\.tar\.gz|\.tar)$", 1)
    return F.when(stem.rlike(r"^\d+$"), stem.try_cast("int"))


def _row(path, status, member=None, content=None, length=None, detail=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(archive_path=path, status=status, member=member, content=content,
              length=length, detail=detail)],
        schema=_ARROW_SCHEMA,
    )


def _zip_members(data: bytes) -> Iterator[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            yield info.filename, zf.read(info)


def _tar_members(data: bytes, fmt: str) -> Iterator[tuple[str, bytes]]:
    mode = "r:gz" if fmt == "tar.gz" else "r:"
    with tarfile.open(fileobj=io.BytesIO(data), mode=mode) as tf:
        for m in tf:
            if not m.isfile():
                continue
            f = tf.extractfile(m)
            body = f.read() if f is not None else b""
            if len(body) != m.size:
                raise tarfile.ReadError(f"member {m.name!r} is truncated")
            yield m.name, body


def _members(data: bytes, fmt: str) -> Iterator[tuple[str, bytes]]:
    return _zip_members(data) if fmt == "zip" else _tar_members(data, fmt)


def _expand_one(path: str, data: bytes | None, with_members: bool) -> Iterator[pa.RecordBatch]:
    fmt = archive_format(path)
    if fmt is None:
        yield _row(path, STATUS_UNSUPPORTED, detail="unsupported archive suffix")
        return
    try:
        # First pass: read every member completely (CRC checked) and discard it.
        count = 0
        for _name, _body in _members(data or b"", fmt):
            count += 1
    except Exception as exc:
        yield _row(path, STATUS_CORRUPT, detail=f"{type(exc).__name__}: {exc}")
        return
    yield _row(path, STATUS_OK, length=count)
    if not with_members:
        return
    for name, body in _members(data, fmt):
        yield _row(path, STATUS_OK, member=name, content=body, length=len(body))


def expand_archives(archives: DataFrame, with_members: bool = True) -> DataFrame:
    """One status row per archive (member NULL) and, if asked for, one row per file member.

    ``status`` is 'ok', 'unsupported' (suffix not .zip/.tar/.tar.gz) or
    'corrupt' (cannot be opened or read completely); ``detail`` explains a
    rejection.  For the status row of a readable archive ``length`` is its
    number of file members; for a member row it is the member's byte length.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("archive_path"), batch.column("content")):
                yield from _expand_one(path.as_py(), content.as_py(), with_members)

    # No repartition: shuffling would move every archive's bytes once more.
    # Tasks follow the scan's splits (Parquet row groups, sized by
    # spark.sql.files.maxPartitionBytes), so parallelism grows with the data.
    return archives.select("archive_path", "content").mapInArrow(expand, EXPANDED_SCHEMA)


def archive_status(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("member").isNull()).select(
        "archive_path", "status", F.col("length").alias("file_members"), "detail"
    )


def archive_members(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("member").isNotNull()).select(
        "archive_path", "member", "content", "length"
    )


def archive_rejects(expanded: DataFrame) -> DataFrame:
    """Archives that yield no members, with reason 'unsupported' or 'corrupt'."""
    return archive_status(expanded).where(F.col("status") != STATUS_OK).select(
        "archive_path", F.col("status").alias("reason"), "detail"
    )


def members_of_format(expanded: DataFrame, *formats: str) -> DataFrame:
    return archive_members(expanded).where(archive_format_col("archive_path").isin(*formats))
