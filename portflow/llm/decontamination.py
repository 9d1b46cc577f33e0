"""Finds benchmark items inside documents.

Each document is read through windows as long as the items; a document that is
shorter than an item is one window.  A window gets a
64-bit SimHash of its word shingles, and an index over blocks of the items'
fingerprints returns every item within a fixed number of bits.  Those candidates
are verified by the exact similarity of the two shingle multisets.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import runs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ.  At the least
#: similarity allowed about 10 differ, with a standard deviation of 3.
RADIUS = 20
BLOCKS = 8
#: Items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 50_000

PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
HITS = "doc_id long, item_id long, similarity double, start_word long, n_words long"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates words as white space does."""
    return (text or "").lower().encode().translate(PUNCTUATION).split()


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output's."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all shingles of a sequence of word numbers."""
    n = len(words) - width + 1
    found = np.zeros(max(n, 0), np.uint64)
    for k in range(width):
        found = _mix(found * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(found)].astype(np.uint64) + np.uint64(1))
    return found


def _votes(shingles: np.ndarray) -> np.ndarray:
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)


def _prints(sums: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    return np.packbits(2 * sums > n, axis=1, bitorder="little").view(np.uint64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sequences: repeats count."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / max((x | y).total(), 1)


class ItemIndex:
    """Items by their number of words, each length with its own Hamming index."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, words_of(text)) for item_id, text in items]
        self.numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, words in split for w in words))}
        self.by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        #: Items too short for a shingle: their ids by length and word numbers.
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for item_id, words in split:
            if 0 < len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(tuple(self.numbers[w] for w in words), []).append(item_id)
            if len(words) >= SHINGLE_WORDS:
                shingles = _shingles(np.array([self.numbers[w] for w in words]))
                self.by_length.setdefault(len(words), []).append((item_id, shingles))
        known = [shingles for items in self.by_length.values() for _, shingles in items]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.prints = {
            length: np.concatenate([_prints(_votes(s).sum(0)[None], len(s)) for _, s in items])
            for length, items in self.by_length.items()
        }
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS
        # tables[length][block][value]: which items are close to the value in that block.  Two prints within
        # RADIUS bits differ in at most RADIUS // BLOCKS bits in some block.
        self.tables = {
            length: [near[:, prints.view(np.uint8).reshape(-1, 8)[:, block]] for block in range(BLOCKS)]
            for length, prints in self.prints.items()
        }

    def within_radius(self, length: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) positions of all pairs within RADIUS bits."""
        values = prints.view(np.uint8).reshape(-1, 8)
        candidates = reduce(np.logical_or, (self.tables[length][b][values[:, b]] for b in range(BLOCKS)))
        window, item = np.nonzero(candidates)
        close = np.bitwise_count(prints[window] ^ self.prints[length][item]) <= RADIUS
        return window[close], item[close]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, similarity, first word, words) of the best window of each text and item."""
        split = [words_of(text) for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        ends = np.cumsum(sizes)
        get = self.numbers.get
        words = np.fromiter((get(w, 0) for own in split for w in own), np.int64, int(ends[-1]) if len(ends) else 0)
        shingles = _shingles(words)
        owner = np.repeat(np.arange(len(split)), sizes)
        known = np.zeros(len(shingles), bool)
        full = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(words, SHINGLE_WORDS).all(1)) if len(shingles) else []
        full = np.asarray(full, np.int64)
        full = full[owner[full] == owner[full + SHINGLE_WORDS - 1]] if len(full) else full
        known[full] = np.isin(shingles[full], self.known)
        before = np.concatenate([[0], np.cumsum(known)])
        # Texts with a shingle, each as one window: where it starts and its shingles.
        texts_at, texts_n = (ends - sizes)[sizes >= SHINGLE_WORDS], sizes[sizes >= SHINGLE_WORDS] - SHINGLE_WORDS + 1
        texts_known = before[texts_at + texts_n] - before[texts_at]
        share = SIMILARITY / (1 + SIMILARITY)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for length, items in self.by_length.items():
            n = length - SHINGLE_WORDS + 1
            # With s shingles in common of n and m, the similarity is s / (n + m - s).  Windows with too few
            # shingles of any item cannot reach the limit and need no fingerprint.
            at = np.flatnonzero(before[n:] - before[:-n] >= np.ceil(2 * n * share - 1e-9)) if len(shingles) >= n else texts_at[:0]
            at = at[owner[at] == owner[at + length - 1]]
            short = (texts_n < n) & (texts_known >= np.ceil((n + texts_n) * share - 1e-9))
            starts = np.concatenate([at, texts_at[short]])
            widths = np.concatenate([np.full(len(at), n), texts_n[short]])
            for a, b in runs(widths.tolist(), 1 << 17):
                part, wide = starts[a:b], widths[a:b]
                first = np.cumsum(wide) - wide
                votes = _votes(shingles[np.repeat(part - first, wide) + np.arange(wide.sum())])
                own = np.add.reduceat(votes, first, axis=0)
                for window, item in zip(*self.within_radius(length, _prints(own, wide[:, None]))):
                    start, m = int(part[window]), int(wide[window])
                    found = similarity(shingles[start : start + m], items[item][1])
                    key = (int(owner[start]), items[item][0])
                    if found >= SIMILARITY and (key not in best or found > best[key][0]):
                        best[key] = (found, start, m + SHINGLE_WORDS - 1)
        for length, short in self.short.items():
            grams = _shingles(words, length)
            at = np.flatnonzero(np.isin(grams, np.concatenate([_shingles(np.array(own), length) for own in short])))
            at = at[owner[at] == owner[at + length - 1]]
            first = np.unique(np.stack([owner[at], grams[at].view(np.int64)]), axis=1, return_index=True)[1]
            for start in at[first].tolist():
                for item_id in short.get(tuple(words[start : start + length].tolist()), []):
                    best[int(owner[start]), item_id] = (1.0, start, length)
        for (text, item_id), (found, start, length) in best.items():
            yield text, item_id, found, start - int(ends[text] - len(split[text])), length


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) for each document that holds an item.

    ``items`` has columns item_id and text.  Item and window have the same number
    of words, or the window is a whole document that is shorter; they match if
    their multisets of five-word shingles are similar to 0.8 or more.  The best
    window is returned, the first of equals.  Items of fewer than five words have
    no shingle and are found word for word; those without a word and nulls are
    never found.  Items are read in blocks of ITEMS_AT_ONCE, and all documents are
    searched for each block.  Repeated rows are searched each; no items or no
    documents give no rows.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = ((row["item_id"], row["text"]) for row in items.select("item_id", "text").toLocalIterator())
    found = spark.createDataFrame([], HITS)
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        shipped = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shipped.value)
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for a, b in runs([len(t or "") for t in texts], 4 << 20):
                    hits = [(ids[a + text], *rest) for text, *rest in index.search(texts[a:b])]
                    if hits:
                        types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                        columns = [pa.array(c, t) for c, t in zip(zip(*hits), types)]
                        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in HITS.split(", ")])

        found = found.union(narrow.mapInArrow(search, HITS))
    return found
