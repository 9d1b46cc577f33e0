"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are counts of the few words and word beginnings that mark
toxic texts.  One weight vector serves all severity grades; ordered thresholds
separate them:  P(grade > k) = sigmoid(weights . features - threshold[k]).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import training_sample
from portflow.llm.decontamination import words_of

#: Labelled documents that a model is fitted on at most, taken in the order of a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Features that occur in fewer toxic training documents than this are not considered.
MIN_DOCUMENTS = 4
MAX_FEATURES = 20_000
#: A marker is this many times more frequent among toxic documents than among others, at least.
MIN_RATIO = 20
PREFIXES = (4, 5, 6)
#: Grades that toxic documents are dealt into if labels only say toxic or not.
GRADES = 3
REMEMBERED_WORDS = 400_000


def _features(word: bytes) -> list[bytes]:
    """The word itself (ending in a space) and its beginnings."""
    text = word.decode()
    return [word + b" ", *(text[:k].encode() for k in PREFIXES if len(text) > k)]


class _Markers(dict):
    """The marker numbers of each word; most words have none."""

    def __init__(self, number: dict[bytes, int]):
        super().__init__()
        self.number = number

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = tuple(self.number[f] for f in _features(word) if f in self.number)
        return found

    def counts(self, text: str | None) -> Counter:
        return Counter(i for own in filter(None, map(self.__getitem__, words_of(text))) for i in own)


@dataclass
class SeverityModel:
    """``markers`` with their ``weights``, and the ascending ``thresholds`` between grades."""

    markers: list[bytes]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and threshold (column)."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(
    rows: list[dict[int, float]], grades: np.ndarray, features: int, steps: int = 1000, penalty: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of ``grades`` (0, 1, ...), by Adam."""
    top = int(grades.max())
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], np.int64)
    value = np.array([v for r in rows for v in r.values()])
    # Thresholds are the first one plus exponentials, so they stay in order.
    state = np.concatenate([np.zeros(features), [0.0], np.zeros(top - 1)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, gaps = state[:features], np.exp(state[features + 1 :])
        thresholds = state[features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, value * weights[column], len(rows))
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = 1 / (1 + np.exp(-np.clip(edge[grades + 1] - score, -30, 30)))
        lower = 1 / (1 + np.exp(-np.clip(edge[grades] - score, -30, 30)))
        share = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / share, lower * (1 - lower) / share  # slopes of the log-likelihood
        by_edge = (np.bincount(grades + 1, up, top + 2) - np.bincount(grades, low, top + 2))[1:-1] / len(rows)
        slope = np.concatenate(
            [
                np.bincount(column, value * (low - up)[row], features) / len(rows) - penalty * weights,
                [by_edge.sum()],
                [by_edge[k:].sum() * gaps[k - 1] for k in range(1, top)],
            ]
        )
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        state = state + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    weights, gaps = state[:features], np.exp(state[features + 1 :])
    return weights, state[features] + np.concatenate([[0], np.cumsum(gaps)])


def train_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learns from the texts of ``docs`` and the grades in ``labels`` (doc_id, label).

    At most MAX_TRAINING_ROWS documents are used.  Grades are 0 (clean), 1, 2,
    ...; rows without a grade are ignored.  If there is only one toxic grade,
    toxic rows are graded anew by how many markers they hold, in GRADES parts of
    equal size.  Without toxic rows or markers the model calls every text clean.
    """
    sample = training_sample(docs, labels, MAX_TRAINING_ROWS).repartition(8)

    def occurrences(only: frozenset | None = None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: Counter = Counter()
                for text in batch.column(0).to_pylist():
                    own = {f for word in set(words_of(text)) for f in _features(word)}
                    found.update(own if only is None else own & only)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["feature", "docs"])

        return count

    def spread(rows: DataFrame, only: frozenset | None = None) -> DataFrame:
        found = rows.select("text").mapInArrow(occurrences(only), "feature binary, docs long")
        return found.groupBy("feature").agg(F.sum("docs").alias("docs"))

    n_toxic, n_clean = (sample.filter(side).count() for side in ("label > 0", "label = 0"))
    common = spread(sample.filter("label > 0")).filter(F.col("docs") >= MIN_DOCUMENTS)
    in_toxic = {bytes(r["feature"]): r["docs"] for r in common.orderBy(F.desc("docs"), "feature").limit(MAX_FEATURES).collect()}
    in_clean = {bytes(r["feature"]): r["docs"] for r in spread(sample.filter("label = 0"), frozenset(in_toxic)).collect()}
    markers = [
        f for f, docs in in_toxic.items() if docs / n_toxic > MIN_RATIO * (in_clean.get(f, 0) + 0.5) / (n_clean + 1)
    ]
    if not markers:
        return SeverityModel([], np.zeros(0), np.array([30.0]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Markers({feature: i for i, feature in enumerate(markers)})
        for batch in batches:
            counts = [own.counts(text) for text in batch.column(0).to_pylist()]
            columns = [pa.array([list(part(c)) for c in counts], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], ["label", "features", "counts"])

    rows = sample.mapInArrow(vectors, "label int, features array<int>, counts array<int>").collect()
    grades = np.array([row["label"] for row in rows])
    toxic = grades > 0
    amounts = [{f: float(np.log1p(c)) for f, c in zip(row["features"], row["counts"])} for row in rows]
    if grades.max() == 1:
        amount = np.array([sum(v.values()) for v in amounts])
        order = pd.Series(amount[toxic]).rank(method="first").to_numpy() - 1
        grades[toxic] = 1 + (order * GRADES // toxic.sum()).astype(grades.dtype)
    weights, thresholds = fit_ordinal(amounts, grades, len(markers))
    return SeverityModel(markers, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with columns severity (expected grade, from 0) and toxic (grade 0 is less likely than not).

    Texts are read whole.  Null and empty texts hold no marker.  Columns of
    these names are replaced; all rows and other columns stay as they are.
    """
    @F.arrow_udf("struct<severity double, toxic boolean>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        markers = _Markers({feature: i for i, feature in enumerate(model.markers)})
        for column in columns:
            counts = [markers.counts(text) for text in column.to_pylist()]
            above = model.above(np.array([sum(np.log1p(c) * model.weights[i] for i, c in found.items()) for found in counts], float))
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)], ["severity", "toxic"])

    scored = docs.drop("severity", "toxic")
    scored = scored.select("*", score.asNondeterministic()(text_column).alias("_severity"))
    return scored.select("*", "_severity.severity", "_severity.toxic").drop("_severity")
