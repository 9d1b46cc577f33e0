"""Packing, token counts and web archives: exact round trips and greedy matching by hand."""

import gzip
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portflow.llm import warc
from portflow.llm.packing import _merge, pack_documents, text_encoder
from portflow.llm.token_counts import LongestMatch, byte_vocabulary, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "a", " a", "a ", "a  b", "a \n b", "don't 'tis  x's", "tab\tnew\n\nline", "é ü ß  ñ", "12 345,6!!", "a  b",
    "\x1c x", "<|endoftext|> z", "日本語 text", "a\r\nb c ", "x" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_ids_equal_the_tokenizer(tokenizer_json, tokenizer):
    encode = text_encoder(tokenizer_json)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab' \n\t.,1é", k=40)) for _ in range(500)]
    for text in texts:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("run", [" " * 1_500_000, "\n" * 1_500_000, " \n\u3000" * 50_000, "x" * 1_500_000])
def test_long_runs(tokenizer_json, tokenizer, run):
    text = f"a b{run}c <|endoftext|>{run}<|endoftext|>\x1c {run}\x1c d{run}"
    assert text_encoder(tokenizer_json)(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(spark, tokenizer_json, tokenizer):
    rng = random.Random(2)
    texts = [None, *ODD, *(" ".join(rng.choices(["the", "of", "tion", "x"], k=rng.randint(1, 400))) for _ in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("mine"))
    rows = pack_documents(docs.repartition(5), tokenizer_json, end_id=1, window=64, open_windows=4).collect()
    pieces = sorted((r["doc_id"], r["start"], r["length"], bytes(r["tokens"]), r["doc_tokens"]) for r in rows)
    for i, text in enumerate(texts):
        own = [p for p in pieces if p[0] == i]
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == want
        assert [p[1] for p in own] == np.cumsum([0, *(p[2] for p in own[:-1])]).tolist()
        assert all(p[4] == len(want) and 0 < p[2] == len(p[3]) // 4 for p in own)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and sum(n < 64 for n in filled.values()) <= 5
    assert pack_documents(docs.limit(0), tokenizer_json, 1).count() == 0


def _greedy(word, vocabulary):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 1)
        word, count = word[size:], count + 1
    return count


def test_merged_windows_go_where_they_fit_best():
    rng, size = random.Random(3), 64
    tokens = [rng.randint(1, size - 1) for _ in range(3000)]
    batches = [
        pa.RecordBatch.from_arrays([pa.array(range(i, i + 1000)), pa.array(tokens[i : i + 1000])], ["window_id", "window_tokens"])
        for i in range(0, 3000, 1000)
    ]
    filled = {}
    for row in pa.Table.from_batches(_merge(iter(batches), size)).to_pylist():
        need = tokens[row["window_id"]]
        fits = [t for t in filled.values() if t + need <= size]
        assert row["shift"] == filled.get(row["sequence_id"], 0) == max(fits, default=0)
        assert bool(fits) == (row["sequence_id"] != row["window_id"])
        filled[row["sequence_id"]] = row["shift"] + need
    assert sum(filled.values()) == sum(tokens)


def test_longest_match_counts():
    rng = random.Random(3)
    for _ in range(40):
        vocabulary = [bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 25))]
        matcher = LongestMatch(vocabulary)
        for _ in range(60):
            word = bytes(rng.choices(b"abcd", k=rng.randint(0, 14)))
            assert matcher.count(word) == _greedy(word, set(vocabulary))


def test_token_counts(spark, tokenizer_json):
    texts = [None, *ODD, "word word wordy unhappily"]
    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json)
    vocabulary = set(byte_vocabulary(tokenizer_json))
    want = [(i, len((t or "").split()), sum(_greedy(b" " + w.encode(), vocabulary) for w in (t or "").split())) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got.collect())) == want


PAGES = [
    (1, "http://a.example/ü?q=1 2", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (3, "http://b.example/\r\nX: y", None),
    (4, "http://c.example/", ""),
    (5, "http://d.example/", "line\r\n\r\nWARC/1.1\r\n" * 50_000),
    (9, "http://e.example/", "<p>é</p>"),
]


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    files = warc.write_archives(pages, scratch)
    got = {r["page_id"]: r for r in warc.read_archives(files).collect()}
    assert files.agg(F.sum("records")).first()[0] == len(PAGES) == len(got)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        first = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        assert (row["payload_bytes"], row["payload_digest"], row["digest_ok"]) == (len(payload), warc.payload_digest(payload), True)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))
        assert row["payload"] is None if first != page_id else bytes(row["payload"]) == payload
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_archive_of_null_and_repeated_ids(spark, scratch):
    rows = [(None, "u", "a"), (None, "u", "a"), (None, "u", "b"), (1, "u", "b"), (7, "u", "c"), (7, "u", "c"), (7, "u", "d"), (2, "u", "c")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = [(r["page_id"], r["payload_digest"], r["refers_to"], r["digest_ok"]) for r in warc.read_archives(files).collect()]
    refers = [None, None, 1, None, None, None, None, 7]
    want = [(i, warc.payload_digest(html.encode()), to, True) for (i, _, html), to in zip(rows, refers)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_damage_is_found():
    # Records damaged on purpose.
    good = warc.record(1, "u", "payload", warc.payload_digest(b"payload"), None, "2020-01-01T00:00:00Z")
    plain = zlib.decompress(good, 31)
    assert warc.read_record(plain)[0][-1] is True
    assert warc.read_record(plain.replace(b"payload\r\n", b"pAyload\r\n"))[0][-1] is False
    with pytest.raises(ValueError):
        warc.read_record(plain.replace(b"payload\r\n", b"payloa\r\n"))
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good + good[:-20])))
    for kept in (1, 10, 19):
        with pytest.raises(ValueError):
            list(warc.members(io.BytesIO(good + good[:kept])))
    assert len(list(warc.members(io.BytesIO(good * 3)))) == 3


def test_records_of_other_kinds_are_passed_over(spark, scratch):
    """An archive as crawlers write it: it begins with a warcinfo record and its fields are sparse."""
    def member(kind, block, *fields):
        head = "\r\n".join(["WARC/1.0", f"WARC-Type:{kind}", *fields, f"Content-Length: {len(block)}"])
        return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>page</p>"
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(member("warcinfo", b"software: x\r\n") + member("request", b"GET / HTTP/1.1\r\n\r\n") + member("response", page, "WARC-Target-URI: http://a.example/"))
    files = spark.createDataFrame([(f"{scratch}/a.warc.gz",)], "path string")
    [row] = warc.read_archives(files).collect()
    assert (row["page_id"], row["uri"], row["payload_bytes"], bytes(row["payload"]), row["digest_ok"]) == (None, "http://a.example/", 11, b"<p>page</p>", True)
