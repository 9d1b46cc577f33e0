"""Packing of documents into training sequences of a fixed number of tokens.

Each partition keeps a bounded number of open windows.  A piece goes where it
fits best; if it fits nowhere, the fullest window is topped up with the piece's
head and emitted.  What is left open at the end of a partition is poured
together, and the one part-filled window that each partition then still has is
merged with those of other partitions.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portflow.llm.common import byte_of_symbol, staged

#: How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken's pattern search fails on runs of about a million white-space characters.
LONG_RUN = 100_000
#: Unicode's White_Space, as the split pattern has it; Python's own class also holds U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A long run with the word after it.  No token reaches from a word into the white space behind it.
LONG_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_RUN},}}[^{SPACE}]*")
#: Part-filled windows of so many partitions are merged by one task.
MERGED_TOGETHER = 4096

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, window_id long, offset long, window_tokens long, tokens binary"
)


def text_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a byte-level BPE ``tokenizer.json``.

    The file's added tokens, such as an end-of-text mark, get their own ids where
    a text holds them.  Very long runs of white space go through the slower
    ``tokenizers``, everything else through tiktoken; the ids are the same.
    """
    file = json.loads(tokenizer_json)
    model, added = file["model"], file.get("added_tokens") or []
    byte = byte_of_symbol()
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = dict.fromkeys([*byte, *merges])
    ranks = {bytes(byte[c] for c in token): rank for rank, token in enumerate(order)}
    ids = np.array([*(model["vocab"][token] for token in order), *(token["id"] for token in added)], "<u4")
    marks = {token["content"]: len(order) + i for i, token in enumerate(added)}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks)
    whole = cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            parts.append(ids[encoding.encode_to_numpy(text[at : run.start()], allowed_special="all")])
            parts.append(np.array(whole().encode(run.group(), add_special_tokens=False).ids, "<u4"))
            at = run.end()
        parts.append(ids[encoding.encode_to_numpy(text[at:], allowed_special="all")])
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    return encode


class Windows:
    """The open windows of one partition.

    A piece is (doc_id, start, ids, doc_tokens); ids are numpy arrays.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, list]] = []  # free tokens and pieces

    def add(self, piece: tuple) -> Iterator[list]:
        """Places a piece; yields the windows that become full."""
        doc_id, start, ids, total = piece
        while len(ids):
            fits = [i for i, (free, _) in enumerate(self.open) if free >= len(ids)]
            if fits:
                at = min(fits, key=lambda i: self.open[i][0])
                take = len(ids)
            elif len(ids) >= self.size or len(self.open) < self.most:
                self.open.append((self.size, []))
                at, take = len(self.open) - 1, min(len(ids), self.size)
            else:
                at = min(range(len(self.open)), key=lambda i: self.open[i][0])
                take = self.open[at][0]
            free, held = self.open[at]
            held.append((doc_id, start, ids[:take], total))
            self.open[at] = (free - take, held)
            if free == take:
                yield self.open.pop(at)[1]
            start, ids = start + take, ids[take:]

    def close(self) -> Iterator[list]:
        """Pours the open windows together; yields full windows, then at most one that is not."""
        left, self.open, self.most = sorted(self.open, key=lambda w: w[0]), [], 1
        for _, held in left:
            for piece in held:
                yield from self.add(piece)
        yield from (held for _, held in self.open)


def _merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Best fit of part-filled windows, each as a whole: the window it joins and by how much it shifts.

    Open windows are kept by their free tokens, so a task's time grows with its
    windows however many stay open.
    """
    by_room: list[list[int]] = [[] for _ in range(size)]
    rooms: list[int] = []  # in order, those under which a window is open
    for batch in batches:
        joined, shifts = [], []
        for window, tokens in zip(*(c.to_pylist() for c in batch.columns)):
            at = bisect_left(rooms, tokens)
            if at < len(rooms):
                room = rooms[at]
                target = by_room[room].pop()
                if not by_room[room]:
                    del rooms[at]
            else:
                room, target = size, window
            joined.append(target)
            shifts.append(size - room)
            if left := room - tokens:
                if not by_room[left]:
                    insort(rooms, left)
                by_room[left].append(target)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(joined, pa.int64()), pa.array(shifts, pa.int64())], ["window_id", "sequence_id", "shift"]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    window: int = 2048,
    open_windows: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.  A
    document is its token ids followed by ``end_id``; null texts count as empty.
    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (with the end id), sequence_id, offset (in the sequence, without
    gaps) and tokens (the piece's ids as little-endian uint32).  All sequences
    are full but one for each group of input partitions that are merged together
    and those whose remainders do not add up.  Repeated rows are packed each;
    other columns are ignored; an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one file of a few MB

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(shipped.value), np.array([end_id], "<u4")
        windows, number = Windows(window, open_windows), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def emit(full: Iterator[list]) -> None:
            nonlocal number
            for held in full:
                offset, total = 0, sum(len(ids) for _, _, ids, _ in held)
                for doc_id, start, ids, doc_tokens in held:
                    rows.append((doc_id, start, len(ids), doc_tokens, number, offset, total, ids.tobytes()))
                    offset += len(ids)
                number += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.concatenate([encode(text or ""), end])
                emit(windows.add((doc_id, 0, ids, len(ids))))
                if len(rows) > 5000:
                    yield flush()
        emit(windows.close())
        if rows:
            yield flush()

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = staged(narrow.mapInArrow(pack, PIECES), "packed-pieces")
    partial = pieces.filter(F.col("window_tokens") < window).select("window_id", "window_tokens").distinct()
    group = F.shiftright("window_id", 40) / MERGED_TOGETHER
    merged = staged(
        partial.repartition(group.cast("long")).mapInArrow(
            lambda batches: _merge(batches, window), "window_id long, sequence_id long, shift long"
        ),
        "merged-windows",
    )
    return pieces.join(merged, "window_id", "left").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.coalesce("sequence_id", "window_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        "tokens",
    )
