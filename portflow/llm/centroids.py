"""Clustering of vectors around centroids, exact in integers, with a filter in rotated space.

Vectors are rotated to their principal axes once.  The leading coordinates and
the length of what they leave over are stored beside each vector.  Two vectors
are at least as far apart as their leading coordinates are, plus the difference
of the lengths left over; centroids beyond the distance of a near one are out
without being looked at in full.  The others are compared in integers, so
rounding never decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import staged
from portflow.llm.vectors import integer_vectors, matrix

#: Leading coordinates that are stored with each vector.
LEADING = 16
#: Rounding errors of the filter, relative to the squared lengths.
SLACK = 1e-9
#: Numbers that one step of a comparison holds.
STEP = 1 << 22


@dataclass
class Centroids:
    """Integer centroids (rows) and the axes to which vectors are rotated (columns)."""

    points: np.ndarray
    axes: np.ndarray

    def nearest(self, points: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
        own_lead, own_rest = rotated(self.points, self.axes)
        size = (own_lead**2).sum(1) + own_rest**2
        found = []
        step = max(1, STEP // self.points.size)
        for a in range(0, len(points), step):
            x, x_lead, x_rest = points[a : a + step].astype(np.int64), lead[a : a + step], rest[a : a + step]
            square = (x_lead**2).sum(1)
            bound = square[:, None] - 2 * x_lead @ own_lead.T + (own_lead**2).sum(1) + (x_rest[:, None] - own_rest) ** 2
            near = ((x - self.points[bound.argmin(1)]) ** 2).sum(1)
            slack = SLACK * ((square + x_rest**2)[:, None] + size)
            row, centroid = np.nonzero(bound <= near[:, None] + slack)
            distance = ((x[row] - self.points[centroid]) ** 2).sum(1)
            first = np.lexsort((centroid, distance, row))[np.searchsorted(row, np.arange(len(x)))]
            found.append((centroid[first], distance[first]))
        clusters, distances = zip(*found)
        return np.concatenate(clusters), np.concatenate(distances)


def rotated(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each vector and the length of the others."""
    turned = points.astype(float) @ axes
    return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(1))


def _principal_axes(vectors: DataFrame, components: int) -> np.ndarray:
    """Directions (columns) in the order of how widely all vectors spread along them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            points = matrix(batch.column(0))
            with_one = np.hstack([points, np.ones((len(points), 1))])
            total += with_one.T @ with_one
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = vectors.select("point").mapInArrow(moments, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros((components + 1) ** 2)
    found = cells.toPandas()  # a row for each pair of components
    total[found["cell"]] = found["total"]
    total = total.reshape(components + 1, -1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


def _with_rotation(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotated(matrix(batch.column(1)), axes)
            starts = np.arange(len(lead) + 1, dtype=np.int32) * lead.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(lead.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "point", "lead", "rest"])

    return vectors.mapInArrow(rotate, "vec_id long, point array<int>, lead array<double>, rest double")


def _moved(table: DataFrame, now: Centroids) -> np.ndarray:
    """Every centroid moved to the floor of the mean of its vectors; those without any stay."""
    k, components = now.points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, components + 1), np.int64)
        for batch in batches:
            points = matrix(batch.column(0)).astype(np.int64)
            cluster, _ = now.nearest(points, matrix(batch.column(1)), batch.column(2).to_numpy())
            order = np.argsort(cluster, kind="stable")
            present, start, count = np.unique(cluster[order], return_index=True, return_counts=True)
            sums[present, :-1] += np.add.reduceat(points[order], start)
            sums[present, -1] += count
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    cells = table.select("point", "lead", "rest").mapInArrow(add, "cell long, total long")
    totals = {row.cell: int(row.total) for row in cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    points = now.points.copy()
    for c in range(k):
        at = c * (components + 1)
        if count := totals.get(at + components):
            points[c] = [totals.get(at + i, 0) // count for i in range(components)]
    return points


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, components: int, scale: int, seed: int,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    Which vectors are usable says ``integer_vectors``.  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  In each round
    vectors join the nearest centroid (the smaller number if equally near), and
    centroids move to the floor of their vectors' mean.  Distances are squared.
    Repeated rows each count; a null id is hashed as empty text.  With fewer
    vectors than clusters each starts one; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    points = integer_vectors(vectors, scale, components, id_column, vector_column)
    axes = _principal_axes(points, components)
    table = staged(_with_rotation(points, axes), "rotated-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = table.select("point", drawn.alias("drawn")).orderBy("drawn", "point").limit(clusters).collect()
    now = Centroids(np.array([row.point for row in first], np.int64).reshape(-1, components), axes)
    for _ in range(rounds if first else 0):
        moved = _moved(table, now)
        if (moved == now.points).all():
            break  # further rounds would change nothing
        now = Centroids(moved, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = now.nearest(matrix(batch.column(1)), matrix(batch.column(2)), batch.column(3).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = staged(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in now.points.tolist()]
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
