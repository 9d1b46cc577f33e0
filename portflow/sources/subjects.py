"""Every subject file inside ZIP archives, read as a stream.

A subject file is named ``<digits><Subject>.txt``.  Archives and files are read
piece by piece and rows leave in batches of bounded size, so a worker's memory
does not grow with a file, and files may be larger than one table cell can hold.
An archive or file is read to its end once before any of it is used, because it
is accepted or rejected as a whole.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import zipfile
from collections.abc import Collection, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SUBJECT_FILE = re.compile(r"[0-9]+([^0-9/][^/]*)\.txt")

#: Why an archive or file is left out.
UNREADABLE, ENCODING, OPEN_QUOTE = "unreadable archive", "not UTF-8", "ends inside quotes"
REPEATED_COLUMN, FIELD_COUNT, MALFORMED = "column named twice", "record with another number of fields", "malformed record"

#: Most rows and characters in a batch (a longer row is a batch of its own).
BATCH_ROWS, BATCH_CHARACTERS = 4096, 8 << 20

#: Follows the last line of a file.  Inside open quotes it becomes part of a field.
END = "\0end of file"

#: ``status`` is 'unreadable' for an archive, 'rejected' or 'accepted' for a file, 'record' for a row of one.
#: ``layout`` names a header; files with equal headers share it.
SUBJECT_ROWS = (
    "archive_path string, member string, reason string, records bigint, header array<string>, "
    "layout string, fields array<string>, status string, subject string"
)
_ARROW_ROWS = pa.schema([
    ("archive_path", pa.string()), ("member", pa.string()), ("reason", pa.string()), ("records", pa.int64()),
    ("header", pa.list_(pa.string())), ("layout", pa.string()), ("fields", pa.list_(pa.string())),
    ("status", pa.string()), ("subject", pa.string()),
])


def _rows(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[list[str]]:
    """The header, the records and a last row that holds only ``END``."""
    csv.field_size_limit(2**31 - 1)
    with archive.open(member) as data:
        lines = io.TextIOWrapper(data, "utf-8-sig", newline="\n")
        for row in csv.reader(chain(lines, [END]), delimiter=";"):
            yield row or [""]


def _check(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> tuple[str | None, list[str], int]:
    """(why the file is rejected, its header, its number of records)."""
    header, records = [], 0
    try:
        rows = _rows(archive, member)
        header = next(rows)
        if header == [END]:
            return None, [], 0
        if header[-1].endswith(END):
            return OPEN_QUOTE, [], 0
        if len(set(header)) < len(header):
            return REPEATED_COLUMN, header, 0
        for row in rows:
            if row == [END]:
                return None, header, records
            if row[-1].endswith(END):
                return OPEN_QUOTE, header, 0
            if len(row) != len(header):
                return FIELD_COUNT, header, 0
            records += 1
    except UnicodeDecodeError:
        return ENCODING, header, 0
    except csv.Error:
        return MALFORMED, header, 0
    return OPEN_QUOTE, header, 0


def _batches(rows: Iterator[list[str]]) -> Iterator[list[list[str]]]:
    batch, size = [], 0
    for row in rows:
        if row == [END]:
            break
        length = sum(map(len, row))
        if batch and (len(batch) == BATCH_ROWS or size + length > BATCH_CHARACTERS):
            yield batch
            batch, size = [], 0
        batch.append(row)
        size += length
    if batch:
        yield batch


def _table(rows: int, **columns) -> pa.RecordBatch:
    """``rows`` rows; a column is one value for all of them or an array."""
    return pa.RecordBatch.from_arrays(
        [
            columns[f.name] if isinstance(columns.get(f.name), pa.Array) else pa.repeat(pa.scalar(columns.get(f.name), f.type), rows)
            for f in _ARROW_ROWS
        ],
        schema=_ARROW_ROWS,
    )


def _read_archive(path: str, content: bytes, wanted: Collection[str] | None) -> Iterator[pa.RecordBatch]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if broken := archive.testzip():
            raise zipfile.BadZipFile(f"{broken} is damaged")
    except Exception as error:  # damaged archives raise errors of many kinds
        yield _table(1, archive_path=path, status="unreadable", reason=f"{UNREADABLE}: {error}")
        return
    for member in archive.infolist():
        named = SUBJECT_FILE.fullmatch(member.filename)
        if not named:
            continue
        about = dict(archive_path=path, member=member.filename, subject=named[1])
        reason, header, records = _check(archive, member)
        if reason:
            yield _table(1, **about, status="rejected", reason=reason)
            continue
        layout = hashlib.md5("\0".join(header).encode()).hexdigest()
        yield _table(1, **about, status="accepted", records=records, header=header, layout=layout)
        if wanted is not None and named[1] not in wanted:
            continue
        rows = _rows(archive, member)
        next(rows)
        for batch in _batches(rows) if records else []:
            values = pa.array(chain.from_iterable(batch), pa.string())
            values = pc.if_else(pc.equal(values, ""), None, values)
            ends = pa.array(range(0, len(values) + 1, len(header)), pa.int32())
            yield _table(len(batch), **about, status="record", layout=layout, fields=pa.ListArray.from_arrays(ends, values))


def subject_rows_of_archives(archives: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """SUBJECT_ROWS of a table of archives (archive_path, content); empty fields are NULL.

    Every file is checked and reported; with ``wanted``, records leave only for those subjects.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield from _read_archive(path.as_py(), content.as_py() or b"", wanted)

    return archives.select("archive_path", "content").mapInArrow(read, SUBJECT_ROWS)
