"""Word search, vector search and clustering against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portflow.llm import queries
from portflow.llm.centroids import Centroids, cluster_vectors, rotated
from portflow.llm.lexical_search import BLOCK, index_documents, packed, ranked_documents, unpacked
from portflow.llm.nearest_vectors import Best, Block, most_similar

VECTORS = "vec_id long, embedding array<float>, score string, lead int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NAN, INF = float("nan"), float("inf")


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 2**45, 5])
    data, start = packed(values)
    assert list(unpacked(data)) == list(values) and list(start[:4]) == [0, 1, 2, 3] and len(data) == start[-1] + 1


def _terms(text):
    return Counter(TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def _ranking(docs, text, k):
    """[(doc_id, score)] worked out from all documents."""
    held = [(i, _terms(t)) for i, t in docs if i is not None and _terms(t)]
    total, own = sum(c.total() for _, c in held), []
    for doc_id, terms in held:
        length = 25 + 75 * terms.total() * len(held) // total
        score = 0
        for term, times in _terms(text).items():
            if tf := terms[term]:
                df = sum(term in c for _, c in held)
                score += times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * length))
        if score:
            own.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(own)[:k]]


@pytest.mark.parametrize("shard_terms", [200, 1_000_000])
def test_ranked_documents(spark, shard_terms):
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(4 * BLOCK)]
    texts += ["W1, w1; Łódź", "łódź ŁÓDŹ w2", "", None, " .,-", "w1"] + ["the same words w3"] * 40
    texts += ["very long w4 " * 120_000]  # split into terms in several steps
    docs = [*enumerate(texts), (None, "w1 w2")]
    items = [(0, "w1 w2 w3 w5"), (1, "same SAME words"), (2, "Łódź"), (3, None), (4, ""), (5, "unheard"), (None, "w4"), (7, texts[3]), (7, texts[3])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit("mine")).repartition(3)
    index = index_documents(frame, shard_terms=shard_terms)
    got = {}
    for row in ranked_documents(index, spark.createDataFrame(items, "item_id long, text string"), 10).collect():
        got.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    want = {i: _ranking(docs, text, 10) for i, text in items}
    assert {i: [(d, s) for _, d, s in sorted(rows)] for i, rows in got.items()} == {i: rows for i, rows in want.items() if rows}
    assert all([r for r, _, _ in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in got.values())


def test_ranked_documents_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(index_documents(nothing), items, 10).count() == 0
    some = index_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert ranked_documents(some, items.limit(0), 10).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "mine", 1) for i, v in rows], VECTORS)


def _random_vectors(n, components, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, components))
    points = (centres[rng.integers(0, 5, n)] + 0.4 * rng.normal(size=(n, components))).astype(np.float32) / 8
    points[n // 2 :: 7] = points[n // 2]  # a large group of equal vectors
    return points


def _best(ids, points, query_id, query, k):
    scores = points @ query
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
    return [(int(ids[i]), int(scores[i])) for i in order[:k]]


def test_most_similar(spark):
    points = _random_vectors(700, 12, 1)
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(1000, None), (1050, [None] * 12), (1100, [NAN] * 12), (1150, [INF] * 12), (1200, []), (None, [9.0] * 12), (1250, [0.5, -2.0]), (1300, [0.0] * 12)]
    got = {}
    for row in most_similar(_vectors(spark, rows + odd).repartition(4), F.col("vec_id") % 50 == 0, 5, 256).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    # Vectors with fewer components count as filled up with zeros.
    usable = {i: np.floor(np.pad(np.array(v, float), (0, 12 - len(v))) * 256).astype(np.int64) for i, v in rows + odd if i is not None and i not in range(1000, 1200)}
    ids, whole = np.array(list(usable)), np.array(list(usable.values()))
    assert got == {q: [(r + 1, *x) for r, x in enumerate(_best(ids, whole, q, usable[q], 5))] for q in usable if q % 50 == 0}


def test_most_similar_of_few(spark):
    condition = F.col("vec_id") % 50 == 0
    assert most_similar(_vectors(spark, []), condition, 5, 256).count() == 0
    assert most_similar(_vectors(spark, [(0, [1.0])]), condition, 5, 256).count() == 0
    twice = most_similar(_vectors(spark, [(0, [1.0]), (0, [2.0]), (1, [1.0]), (1, [1.0])]), condition, 5, 1).collect()
    assert sorted(map(tuple, twice)) == [(0, 1, 1, 2), (0, 2, 1, 2)]


def test_reading_stops_early_without_loss():
    rng = np.random.default_rng(2)
    points = rng.integers(-100, 100, (3000, 8))
    ids, asked = np.arange(3000), np.arange(0, 3000, 150)
    block = Block(ids, points)
    want = [_best(ids, points, i, points[i], 5) for i in asked]
    for bar in (np.full(20, -np.inf), np.array([float(w[2][1]) for w in want])):
        query, found, scores = block.search(asked, points[asked], 5, bar)
        assert len(query) < 20 * 3000 / 5  # most scores were never worked out
        best = Best(20, 5)
        best.add(query, found, scores)
        for i, w in enumerate(want):
            own = best.query == i
            assert list(zip(best.ids[own].tolist(), best.scores[own].tolist()))[:3] == w[:3]


def _clusters(ids, points, k, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centroids = points[first]
    distances = lambda: np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(rounds):
        near = distances().argmin(1)
        centroids = np.array([points[near == c].sum(0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(len(centroids))])
    return distances().argmin(1), distances().min(1), centroids


@pytest.mark.parametrize("count, rounds", [(600, 10), (600, 1), (5, 3), (1, 2)])
def test_clusters(spark, count, rounds):
    points = _random_vectors(count, 20, 3)
    rows = [(i * 3, v.tolist()) for i, v in enumerate(points)]
    odd = [(1, None), (2, [None] * 20), (4, [NAN] * 20), (5, [1.0] * 19), (7, [INF] * 20), (8, []), (10, [1e30] * 20)]
    got = cluster_vectors(_vectors(spark, rows + odd).repartition(3), 8, rounds, 20, 1024, 3).orderBy("vec_id").collect()
    ids, whole = np.array([i for i, _ in rows]), np.floor(points.astype(float) * 1024).astype(np.int64)
    near, distance, centroids = _clusters(ids, whole, 8, rounds, 3)
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == list(zip(ids.tolist(), near.tolist(), distance.tolist()))
    assert {r.inertia for r in got} == {distance.sum()}
    for r in got:
        assert r.cluster_inertia == distance[near == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_nothing_and_of_equal_vectors(spark):
    assert cluster_vectors(_vectors(spark, []), 8, 10, 2, 1024, 3).count() == 0
    same = cluster_vectors(_vectors(spark, [(i, [1.0, 2.0]) for i in range(9)] + [(None, [1.0, 2.0])]), 3, 10, 2, 1024, 3).collect()
    assert len(same) == 10 and {(r.cluster, r.distance, r.inertia) for r in same} == {(0, 0, 0)}


def test_far_centroids_are_left_out_before_comparing():
    rng = np.random.default_rng(4)
    points = rng.integers(-1000, 1000, (500, 30))
    axes = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    near, distance = Centroids(points[:40], axes).nearest(points, *rotated(points, axes))
    whole = ((points[:, None] - points[None, :40]) ** 2).sum(2)
    assert (near == whole.argmin(1)).all() and (distance == whole.min(1)).all()


def test_queries_cover_whole_tables(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    usable = read("embeddings").filter("embedding is not null")
    assert queries.embedding_clusters(spark, odd).count() == usable.count()
    assert queries.similar_embeddings(spark, odd).count() == 5 * usable.filter("vec_id % 50 = 0").count()
    assert queries.benchmark_documents(spark, odd).select("item_id").distinct().count() == read("benchmark").count()
