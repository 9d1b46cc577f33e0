"""Ranked search for words in an index of shards, skipping what cannot reach the best.

A shard indexes some documents: a list for each term, cut into compressed blocks,
each with the term counts that can score highest in it.  A search first takes the
lists that no result can do without (the others together stay below the k-th best
score so far).  For documents found there, the blocks of the other lists are
unpacked only where their highest score could still lift a document among the
best.  The best of all shards are merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.session import work_folder

#: A shard is complete once its documents hold so many terms.
SHARD_TERMS = 2_000_000
#: Shards in a file, which bounds what a reader holds at once.
SHARDS_PER_FILE = 8
BLOCK = 128
#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20
#: Bytes of search texts that go to the executors at once.
SEARCH_BYTES = 8 << 20

#: Letters A-Z become small, other ASCII characters that are no letter or digit become spaces.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

INDEX_COLUMNS = (
    "ids array<long>, sizes array<long>, terms array<binary>, frequency array<long>, first_block array<long>, "
    "last_document array<long>, first_byte array<long>, first_peak array<long>, peak_count array<long>, "
    "peak_document array<long>, postings binary"
)
NAMES = [column.split()[0] for column in INDEX_COLUMNS.split(", ")]


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, in order, some at a time."""
    plain, start = text.translate(TERM_BYTES), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = end if end >= 0 else len(plain)
        yield plain[start:end].split()
        start = end


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as they need, and where each begins: seven bits a byte, 128 added if more follow."""
    size = np.ones(len(values), np.int64)
    while (longer := values >> (7 * size) > 0).any():
        size += longer
    start = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint8)
    for i in range(int(size.max(initial=0))):
        has = size > i
        data[start[has] + i] = (values[has] >> 7 * i) & 127 | np.where(size[has] > i + 1, 128, 0)
    return data, start


def unpacked(data: np.ndarray) -> np.ndarray:
    end = np.flatnonzero(data < 128)
    start = np.append(0, end[:-1] + 1)
    shift = 7 * (np.arange(len(data)) - np.repeat(start, end - start + 1))
    return np.add.reduceat((data & 127).astype(np.int64) << shift, start)


class ShardWriter:
    """Collects the terms of documents for one shard."""

    def __init__(self):
        self.ids, self.sizes, self.found = [], [], []
        self.numbers = defaultdict(count().__next__)
        self.terms = 0

    def add(self, doc_id: int, text: bytes) -> None:
        size = 0
        for terms in terms_of(text):
            if terms:
                number, times = np.unique(np.fromiter(map(self.numbers.__getitem__, terms), np.int64, len(terms)), return_counts=True)
                self.found.append((number, np.full(len(number), len(self.ids)), times))
                size += len(terms)
        if size:
            self.ids.append(doc_id)
            self.sizes.append(size)
            self.terms += size

    def row(self) -> pa.RecordBatch:
        term, document, times = (np.concatenate(part) for part in zip(*self.found))
        order = np.lexsort((document, term))
        term, document = term[order], document[order]
        new = np.append(True, (np.diff(term) != 0) | (np.diff(document) != 0))
        times = np.add.reduceat(times[order], np.flatnonzero(new))  # a long text comes in several pieces
        term, document = term[new], document[new]
        list_start = np.searchsorted(term, np.arange(len(self.numbers) + 1))
        starts_block = (np.arange(len(term)) - list_start[term]) % BLOCK == 0
        block_start = np.flatnonzero(starts_block)
        gap = np.where(starts_block, document, document - np.append(0, document[:-1]))
        postings, first = packed(np.column_stack([gap, times]).ravel())
        # For each count in a block the shortest document: one of these scores highest.
        block, sizes = np.cumsum(starts_block) - 1, np.array(self.sizes)
        by_count = np.lexsort((sizes[document], times, block))
        peak = by_count[np.append(True, (np.diff(block[by_count]) != 0) | (np.diff(times[by_count]) != 0))]
        columns = [
            self.ids, self.sizes, list(self.numbers), np.diff(list_start), np.searchsorted(block_start, list_start),
            document[np.append(block_start[1:], len(term)) - 1], np.append(first[2 * block_start], len(postings)),
            np.searchsorted(block[peak], np.arange(len(block_start) + 1)), times[peak], document[peak],
        ]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
        return pa.RecordBatch.from_arrays([*lists, pa.array([postings.tobytes()])], NAMES)


def index_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_terms: int = SHARD_TERMS
) -> DataFrame:
    """An index of all whole texts, written to the shared folder: one row for each shard.

    Texts without a term and rows with a null id are not in it; repeated rows are
    in it each.  Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ShardWriter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard.add(doc_id, text.as_py())
                if shard.terms >= shard_terms:
                    yield shard.row()
                    shard = ShardWriter()
        if shard.terms:
            yield shard.row()

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    path = work_folder(docs.sparkSession, "term-index")
    rows = texts.filter("doc_id is not null and text is not null").mapInArrow(index, INDEX_COLUMNS)
    rows.write.option("maxRecordsPerFile", SHARDS_PER_FILE).option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(INDEX_COLUMNS).parquet(path)


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences are worth in a document of relative ``length``, before the term's weight."""
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


class Shard:
    """One row of the index, ready to be searched for the terms in ``wanted``."""

    def __init__(self, row: dict[str, np.ndarray], terms: pa.Array, wanted: pa.Array, documents: int, total: int):
        self.__dict__.update(row)
        size, which = np.unique(self.sizes, return_inverse=True)
        self.length = np.array([25 + 75 * n * documents // total for n in size.tolist()], np.int64)[which]
        self.place = pc.fill_null(pc.index_in(wanted, value_set=terms), -1).to_numpy()
        self.peaks = {}

    def highest(self, term: int) -> np.ndarray:
        """The highest impact in each block of a term's list."""
        if term not in self.peaks:
            a, b = self.first_block[self.place[term]], self.first_block[self.place[term] + 1]
            start = self.first_peak[a : b + 1]
            part = slice(start[0], start[-1])
            self.peaks[term] = np.maximum.reduceat(impact(self.peak_count[part], self.length[self.peak_document[part]]), start[:-1] - start[0])
        return self.peaks[term]

    def read(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, impacts) in some blocks of a term's list, which are unpacked here."""
        block = self.first_block[self.place[term]] + blocks
        if len(block) == block[-1] - block[0] + 1:
            data = self.postings[self.first_byte[block[0]] : self.first_byte[block[-1] + 1]]
        else:
            data = np.concatenate([self.postings[self.first_byte[b] : self.first_byte[b + 1]] for b in block])
        gap, times = unpacked(data).reshape(-1, 2).T
        size = np.full(len(blocks), BLOCK)
        size[-1] = len(gap) - BLOCK * (len(blocks) - 1)  # only a list's last block can be shorter
        passed = np.cumsum(gap)
        start = BLOCK * np.arange(len(blocks))
        document = passed - np.repeat(passed[start] - gap[start], size)
        return document, impact(times, self.length[document])

    def best(self, terms: list[int], factors: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best documents with a score of ``least`` or more."""
        lists = sorted((f * int(self.highest(t).max()), f, t) for t, f in zip(terms, factors) if self.place[t] >= 0)
        reach = np.cumsum([0, *(bound for bound, _, _ in lists)])
        optional = int(np.searchsorted(reach, least)) - 1  # these lists alone do not make a result
        scores = np.zeros(len(self.ids), np.int64)
        for _, factor, term in lists[optional:]:
            document, value = self.read(term, np.arange(len(self.highest(term))))
            scores[document] += factor * value
        left = np.flatnonzero((scores > 0) & (scores + reach[optional] >= least))
        for i in reversed(range(optional)):
            _, factor, term = lists[i]
            highest = np.append(self.highest(term), 0)
            a = self.first_block[self.place[term]]
            block = np.searchsorted(self.last_document[a : a + len(highest) - 1], left)
            possible = scores[left] + factor * highest[block] + reach[i] >= least
            left, block = left[possible], block[possible]
            needed = np.unique(block[block < len(highest) - 1])
            if len(needed):
                document, value = self.read(term, needed)
                scores[document] += factor * value
        left = left[scores[left] >= least]
        top = left[np.lexsort((self.ids[left], -scores[left]))[:k]]
        return self.ids[top], scores[top]


def _flat(batch: pa.RecordBatch, i: int) -> dict[str, np.ndarray]:
    """The numbers in row ``i`` of the index."""
    row = {name: batch.column(name)[i] for name in NAMES if name != "terms" and name in batch.schema.names}
    return {name: np.frombuffer(v.as_buffer(), np.uint8) if name == "postings" else v.values.to_numpy() for name, v in row.items()}


def _frequencies(index: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of the terms occurs."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, frequency in zip(batch.column("terms"), batch.column("frequency")):
                place = pc.index_in(pa.array(terms, pa.binary()), value_set=known.values)
                found = place.is_valid().to_numpy(zero_copy_only=False)
                total[found] += frequency.values.to_numpy()[place.drop_null().to_numpy()]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(terms))), pa.array(total)], ["term", "n"])

    rows = index.select("terms", "frequency").mapInArrow(look_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {terms[row.term]: row.n for row in rows.collect() if row.n}


def _search(index: DataFrame, items: list, k: int, documents: int, total: int) -> DataFrame:
    """The k best documents for each of the ``items`` (id, text)."""
    counted = []
    for _, text in items:
        times = defaultdict(int)
        for terms in terms_of((text or "").encode()):
            for term in terms:
                times[term] += 1
        counted.append(times)
    frequency = _frequencies(index, sorted(set().union(*counted)))
    number = {term: i for i, term in enumerate(frequency)}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in frequency.items()}
    wanted = [[(number[t], weight[t] * n) for t, n in times.items() if weight.get(t)] for times in counted]
    shared = index.sparkSession.sparkContext.broadcast((list(frequency), wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = shared.value
        names = pa.array(names, pa.binary())
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(_flat(batch, i), batch.column("terms")[i].values, names, documents, total)
                for item, pairs in enumerate(wanted):
                    if not pairs:
                        continue
                    ids, scores = best[item]
                    found = shard.best(*zip(*pairs), k, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
                    top = np.lexsort((ids, -scores))[:k]
                    best[item] = ids[top], scores[top]
        item = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [item, np.concatenate([ids for ids, _ in best]), np.concatenate([scores for _, scores in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = index.drop("frequency").mapInArrow(search, "item long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    ids = index.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(index: DataFrame, items: DataFrame, k: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of an index for each search text.

    Scores weigh how often a document holds each term of the text, how long the
    document is and how rare the term; all are integers.  Only scores above 0
    count, and equal ones rank by id.  A text that is null or has no indexed term
    gives no rows.  Equal rows of ``items`` are searched once; rows that share an
    id but not their text each have ranks of their own.
    """
    rows = items.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).filter("text is not null").distinct()
    counts = index.agg(F.sum(F.size("ids")).alias("documents"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("total")).first()
    slices = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEARCH_BYTES)
    found = None
    for i in range(slices if counts.documents else 0):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()
        if part:
            ranked = _search(index, part, k, counts.documents, counts.total)
            found = ranked if found is None else found.union(ranked)
    if found is None:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
