"""Web archives: one WARC record per page and gzip member, written and read in sequence.

Files go to a folder that all executors reach, by any address that Arrow's
file systems know (a path, file:, hdfs:, s3:, gs:).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import staged
from portflow.session import work_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes read and inflated at a time.
BLOCK = 1 << 18
RECORDS = "page_id long, uri string, payload_bytes long, payload_digest string, record_type string, refers_to long, digest_ok boolean"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if re.match(r"\w+:", address) else (fs.LocalFileSystem(), address)


def _fields(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode()


def record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: the page, or a reference to a page with the same payload."""
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http + payload if refers_to is None else http
    head = _fields(
        [
            ("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
            ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
            ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
            ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)),
        ]
    )
    squeeze = zlib.compressobj(5, zlib.DEFLATED, 31)
    return squeeze.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    inflate, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(BLOCK)):
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _split_fields(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, rest


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn and urn.startswith("<urn:page:") else None


def read_record(member: bytes) -> tuple[tuple, bytes | None] | None:
    """A record's columns (see RECORDS) and its payload, which is None for a revisit.

    None for records that hold no page, such as ``warcinfo`` and ``request``.  A
    record without a digest gets that of its payload.
    """
    head, rest = _split_fields(member)
    length = int(head.get("content-length", -1))
    if not member.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {head.get('warc-record-id')}: its length is not {length}")
    kind = head.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, payload = _split_fields(rest[:length])
    first = kind == "response"
    own = payload_digest(payload) if first else None
    digest = head.get("warc-payload-digest", own or "").removeprefix("sha1:")
    size = int(http.get("content-length", len(payload)))
    whole = not first or (own == digest and len(payload) == size)
    columns = (_page(head.get("warc-record-id")), head.get("warc-target-uri"), size, digest, kind, _page(head.get("warc-refers-to")), whole)
    return columns, payload if first else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as WARC files into ``folder``; returns (path, records).

    Of pages with equal payloads the one with the largest page_id is stored, the
    others refer to it.  Every row becomes one record: repeated rows are written
    each, and a page with a null page_id is stored whole unless a page with an id
    has its payload.  Null html is an empty payload; a null url is written as
    about:blank.  A retried task writes a new file, and only files of tasks that
    ended count, so the returned list, not the folder, says what belongs to the
    archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, written = None, 0
        system, root = _open(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                digest = base64.b32encode(row["digest"]).decode()
                out.write(record(row["page_id"], row["url"], row["html"], digest, row["refers_to"], date))
                written += 1
        if out is not None:
            out.close()
            address = folder.rstrip("/") + path.removeprefix(root)
            yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([written], pa.int64())], ["path", "records"])

    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    own = staged(pages.select("page_id", digest, F.octet_length(payload).alias("bytes")).distinct(), "payload-digests")
    first = own.groupBy("digest", "bytes").agg(F.max("page_id").alias("first_id"))
    place = F.xxhash64("digest").alias("place")
    kinds = own.select("*", place).join(first.select("*", place), ["place", "digest", "bytes"])
    # Only pages that refer to another one; the hash stands for null ids, too.
    kinds = kinds.filter(~F.col("page_id").eqNullSafe(F.col("first_id"))).select(
        F.xxhash64("page_id", "digest").alias("place"), F.col("page_id").alias("own_id"), F.col("digest").alias("own_digest"), "first_id"
    )
    keyed = pages.select("page_id", "url", "html", digest).withColumn("place", F.xxhash64("page_id", "digest"))
    same = (keyed["place"] == kinds["place"]) & (F.col("digest") == F.col("own_digest")) & F.col("page_id").eqNullSafe(F.col("own_id"))
    rows = keyed.join(kinds, same, "left").select("page_id", "url", "html", "digest", F.col("first_id").alias("refers_to"))
    return staged(rows.mapInArrow(write, "path string, records long"), "archive-files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the WARC files in column ``path``, each file read once from start to end.

    Returns the columns of RECORDS and, if asked for, payload (null for
    revisits).  ``digest_ok`` is false if a payload does not match its digest or
    length.  Records that hold no page are passed over.  A record whose framing is
    wrong and a file that ends inside a record raise an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*(r for r, _ in rows)), types)]
            more = [pa.array([p for _, p in rows], pa.binary())] if with_payload else []
            return pa.RecordBatch.from_arrays(columns + more, names + ["payload"] * with_payload)

        for batch in batches:
            for address in batch.column(0).to_pylist():
                system, path = _open(address)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for member in members(stream):
                        if (found := read_record(member)) is None:
                            continue
                        rows.append(found if with_payload else (found[0], None))
                        held += len(member) if with_payload else 200
                        if held > 16 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    paths = files.select("path").repartition(max(files.count(), 1))  # a task for each file
    return paths.mapInArrow(read, RECORDS + ", payload binary" * with_payload)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in a new folder of the work folder and returns what reading them back gives."""
    folder = work_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), with_payload=False)
