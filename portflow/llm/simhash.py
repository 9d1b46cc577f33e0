"""Near-duplicates by SimHash fingerprints and generalised pigeonhole search.

Every text gets a 64-bit fingerprint from its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form groups.

To find all pairs within ``radius`` bits without comparing all pairs, the 64
bits are dealt into partitions, bits that vary together into the same one.
Partition i gets a threshold t_i of its own with sum(t_i + 1) = radius + 1: a
pair within the radius must then agree up to t_i bits in some partition.  The
thresholds come from dynamic programming over the expected numbers of probes
and candidates, so the search adapts to how many fingerprints there are and how
evenly each partition spreads them.  A partition may get -1, which skips it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portflow.llm.common import runs, staged
from portflow.llm.components import connected_components

BITS = 64
#: Seed of XXH64, the hash of each shingle.
SEED = 42
#: Characters whose shingles are hashed at once.
PIECE = 2 << 20
WHITE_SPACE = re.compile(rb"[ \t-\r]")
#: What reading one candidate costs against writing and sorting one probe.
CANDIDATE_COST = 0.02
PARTITION_COUNTS = (2, 3, 4)


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text; see ``fingerprints``."""
    return int(_majorities([text], shingle_words)[0])


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all shingles; fewer words are one shingle, none hash to zero."""
    joined = b" ".join(words)
    if len(words) <= width:
        return np.array([xxh64_intdigest(joined, SEED)] if words else [0], np.uint64)
    space = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(space[: len(words) - width] + 1).tolist()]
    ends = [*space[width - 1 :].tolist(), len(joined)]
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _majorities(texts: list[str], width: int) -> np.ndarray:
    # Bytes: A-Z only become small, and only ASCII white space separates words.
    hashes = [_shingle_hashes(text.encode().lower().split(), width) for text in texts]
    n = np.array([len(h) for h in hashes])
    sums = np.add.reduceat(_bits(np.concatenate(hashes)), np.cumsum(n) - n, axis=0, dtype=np.int64)
    return np.packbits(2 * sums > n[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority_of_long(text: str, width: int) -> np.ndarray:
    """The same for one text, a piece at a time: memory grows with its bytes, not with its words."""
    data, start, words = text.encode().lower(), 0, []
    sums, n = np.zeros(BITS, np.int64), 0
    while start < len(data):
        space = WHITE_SPACE.search(data, start + PIECE)
        end = space.start() if space else len(data)
        words += data[start:end].split()
        start = end
        if len(words) >= width:
            hashes = _shingle_hashes(words, width)
            sums += _bits(hashes).sum(0, dtype=np.int64)
            n += len(hashes)
            words = words[len(words) - width + 1 :]  # the next shingles begin here
    if not n:
        return _majorities([text], width)
    return np.packbits(2 * sums > n, bitorder="little").view(np.uint64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) of every document, over its whole text.

    A-Z become lower case; words are split at ASCII white space, shingles joined
    by one space and counted as often as they occur.  A text with fewer words is
    one shingle; without words (null, too) the fingerprint is zero.  A bit is
    set if it is set in over half the shingles' hashes.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [
                _majority_of_long(texts[a], shingle_words) if len(texts[a]) > PIECE else _majorities(texts[a:b], shingle_words)
                for a, b in runs([len(t) for t in texts], PIECE)
            ]
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.mapInArrow(compute, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits in how many both are set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["cell", "both"])

    cells = prints.mapInArrow(count, "cell int, both double").groupBy("cell").agg(F.sum("both").alias("both"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():  # BITS x BITS sums
        both[row["cell"]] = row["both"]
    return prints.count(), both.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Deals the bits into equal groups; each takes the bits most correlated with those it has."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for g in range(groups, 0, -1):
        own = [left.pop(0)]
        while len(own) < -(-(len(left) + len(own)) // g) and left:
            own.append(left.pop(int(np.argmax(related[np.ix_(own, left)].sum(0)))))
        dealt.append(sorted(own))
    return dealt


def _close_shares(bits: list[int], p: np.ndarray, most: int) -> list[float]:
    """The share of random pairs that differ in at most 0, 1, ... ``most`` of the bits."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for bit in bits:
        differ = 2 * p[bit] * (1 - p[bit])
        exactly = exactly * (1 - differ) + np.concatenate([[0], exactly[:-1]]) * differ
    return list(np.cumsum(exactly))


def allocate_thresholds(groups: list[list[int]], p: np.ndarray, n: int, radius: int) -> tuple[float, list[int]]:
    """The cheapest thresholds (-1 and up) with sum(t + 1) = radius + 1, and their expected cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in groups:
        shares = _close_shares(bits, p, radius)
        costs = [0.0]
        for t in range(radius + 1):
            probes = n * sum(math.comb(len(bits), k) for k in range(t + 1))
            costs.append(probes + CANDIDATE_COST * n * n / 2 * shares[t])
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(costs):
                now = used + more
                if now <= radius + 1 and (now not in step or cost + extra < step[now][0]):
                    step[now] = (cost + extra, [*chosen, more - 1])
        best = step
    return best[radius + 1]


def plan_search(n: int, both: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The partitions to search, each with its threshold."""
    plans = []
    for count in PARTITION_COUNTS:
        groups = correlated_groups(both, n, count)
        cost, thresholds = allocate_thresholds(groups, np.diag(both) / n, n, radius)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _buckets(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for each fingerprint and key it is stored (home) or looked up under."""
    found = None
    for number, (bits, threshold) in enumerate(plan):
        flips = [_signed(c) for k in range(threshold + 1) for c in combinations(bits, k)]
        flipped = prints.select("fingerprint", F.explode(F.array(*[F.lit(x) for x in flips])).alias("flip"))
        part = flipped.select(
            F.lit(number).alias("part"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(bits))).bitwiseXOR(F.col("flip")).alias("key"),
            "fingerprint",
            (F.col("flip") == 0).alias("home"),
        )
        found = part if found is None else found.union(part)
    return found


def bucket_links(bucket: np.ndarray, prints: np.ndarray, home: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between rows (by position) that connect all that is close within each bucket.

    Rows are sorted by bucket.  Each is compared with the 1st, 2nd, ... after it
    in its bucket.  A link is kept only if it joins two sets not yet joined, so
    there are fewer links than rows however many pairs are close.
    """
    root = np.arange(len(bucket))
    links = []

    def top(x: int) -> int:
        while root[x] != x:
            x = int(root[x])
        return x

    at, step = np.flatnonzero(np.isin(bucket, bucket[home])), 0
    while len(at):
        step += 1
        at = at[at + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
        near = at[(home[at] | home[at + step]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= radius)]
        for i in near[root[near] != root[near + step]].tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while (root[root] != root).any():
            root = root[root]
    return links


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect whatever pairs within ``radius`` bits connect.

    ``prints`` has one column, ``fingerprint``, of distinct values.  A task holds
    the distinct fingerprints of a few buckets, 18 bytes each.
    """
    spark = prints.sparkSession
    n, both = bit_statistics(prints)
    if n < 2:
        return spark.createDataFrame([], "a long, b long")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows, enough = 0, 200_000
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows += batch.num_rows
                if rows < enough:
                    continue
            if not rows:
                return
            table = pa.Table.from_batches(held)
            part, key, values, home = (table.column(i).to_numpy() for i in range(4))
            bucket = np.concatenate([[0], np.cumsum((part[1:] != part[:-1]) | (key[1:] != key[:-1]))])
            whole = rows if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            links = bucket_links(bucket[:whole], values[:whole].view(np.uint64), home[:whole], radius)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])
            held, rows = table.slice(whole).to_batches(), rows - whole  # the last bucket may go on
            enough = max(200_000, 2 * rows)

    buckets = _buckets(prints, plan_search(n, both, radius))
    return buckets.repartition("part", "key").sortWithinPartitions("part", "key").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest id reachable over links, its own included.
    Texts without words (empty, null) all have fingerprint zero and are linked
    like any others.  Repeated rows are documents of their own.  Other columns
    are ignored; an empty table gives no rows.
    """
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = staged(fingerprints(narrow, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(close_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
