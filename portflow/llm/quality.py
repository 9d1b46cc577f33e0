"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for it are its own features, those of
the lines before and after, and the label of its neighbours.  Forward-backward
gives each line's probability of being good; their mean, weighted by line
length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import runs, training_sample

#: Labelled documents that a model is fitted on at most, taken in the order of a hash of their id.
MAX_TRAINING_ROWS = 4_000
#: In training, so many documents follow each other as one text, so that labels change within it.
JOINED_DOCUMENTS = 4
#: In training, longer texts are cut into chains of so many lines.
CHAIN_LINES = 200
STEPS = 400

SENTENCE_MARKS = b".,;:'\"-?()"
OWN_FEATURES = 9


def _byte_kinds() -> np.ndarray:
    """For each byte 1 in the column of its kind: letter, capital, digit, exclamation mark, other symbol."""
    kinds = np.zeros((256, 5), np.uint8)
    for b in range(256):
        char = chr(b)
        kinds[b] = (b > 127 or char.isalpha(), b < 128 and char.isupper(), char.isdigit() and b < 128, char == "!", 0)
        kinds[b, 4] = 32 < b < 127 and not kinds[b].any() and b not in SENTENCE_MARKS
    return kinds


KINDS = _byte_kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes) of every line, and the number of lines of each text.

    Features: constant, length, shares of letters, capitals, digits, exclamation
    marks and other symbols, share of words that repeat the one before, mean word length; then
    the shares of the line before and of the line after (0 at the ends).
    """
    lines = [text.split("\n") for text in texts]
    count = np.array([len(own) for own in lines])
    data = np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    sums = np.stack([np.add.reduceat(KINDS[:, k][data], starts, dtype=np.int64) for k in range(5)], 1)
    words = [line.split() for own in lines for line in own]
    n_words = np.array([len(w) for w in words])
    repeated = np.array([sum(map(eq, w, w[1:])) for w in words]) / np.maximum(n_words, 1)
    letters = np.maximum(sums[:, 0], 1)
    shares = np.stack(
        [
            sums[:, 0] / np.maximum(size, 1),
            sums[:, 1] / letters,
            sums[:, 2] / np.maximum(size, 1),
            10 * sums[:, 3] / np.maximum(size, 1),
            10 * sums[:, 4] / np.maximum(size, 1),
            5 * repeated,
            np.minimum(size / np.maximum(n_words, 1), 50) / 10,
        ],
        1,
    )
    own = np.concatenate([np.ones((len(size), 1)), np.log1p(size)[:, None] / 5, shares], 1)
    before, after = np.zeros_like(shares), np.zeros_like(shares)
    before[1:], after[:-1] = shares[:-1], shares[1:]
    last = np.cumsum(count) - 1
    before[last - count + 1] = 0
    after[last] = 0
    return np.concatenate([own, before, after], 1), size, count


def chain_marginals(scores: np.ndarray, count: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each line, and expected numbers of label pairs over all chains.

    ``scores`` holds a row of two label scores for each line, ``count`` the lines
    of each chain, ``switch`` the score of each pair of neighbouring labels.
    Works on all chains at once, one position after the other.
    """
    order = np.argsort(-count, kind="stable")
    first = (np.cumsum(count) - count)[order]
    lengths = count[order]
    pot, move = np.exp(scores - scores.max(1, keepdims=True)), np.exp(switch - switch.max())
    forward, backward = pot.copy(), np.full_like(pot, 0.5)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # chains longer than the position
    forward[first] /= forward[first].sum(1, keepdims=True)
    for t in range(1, longest):
        at = first[: active[t]] + t
        now = (forward[at - 1] @ move) * pot[at]
        forward[at] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        right = pot[at] * backward[at]
        both = forward[at - 1][:, :, None] * move * right[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = right @ move.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    found = forward * backward
    return found / found.sum(1, keepdims=True), pairs


@dataclass
class QualityModel:
    """``weights`` of a line's features for label good against bad, and ``switch`` scores."""

    weights: np.ndarray
    switch: np.ndarray

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's quality; each line's probability of being good; lines of each text."""
        features, size, count = line_features(texts)
        good = features @ self.weights
        found = chain_marginals(np.stack([np.zeros_like(good), good], 1), count, self.switch)[0][:, 1]
        starts, weight = np.cumsum(count) - count, size + 1e-6
        return np.add.reduceat(found * weight, starts) / np.add.reduceat(weight, starts), found, count


def fit_chain(features: np.ndarray, count: np.ndarray, labels: np.ndarray, penalty: float = 1e-6) -> QualityModel:
    """Maximises the likelihood of the line labels (0 or 1), by Adam."""
    width = features.shape[1]
    starts = np.cumsum(count) - count
    inner = np.ones(len(labels), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * labels[at - 1] + labels[at], minlength=4).reshape(2, 2)
    state = np.zeros(width + 4)
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        good = features @ state[:width]
        found, pairs = chain_marginals(np.stack([np.zeros_like(good), good], 1), count, state[width:].reshape(2, 2))
        slope = np.concatenate([features.T @ (labels - found[:, 1]), (seen - pairs).ravel()]) / len(labels) - penalty * state
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        state = state + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return QualityModel(state[:width], state[width:].reshape(2, 2))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from the texts of ``docs`` and ``labels`` (doc_id, label 0 or 1).

    At most MAX_TRAINING_ROWS documents are used, joined into texts in the order
    of a hash.  The lines of a document carry its label; where documents meet, the
    model learns how labels change from one line to the next.  Rows without a
    label are ignored, null texts count as empty; without rows every text scores
    one half.
    """
    key = F.xxhash64("text")
    sample = training_sample(docs, labels, MAX_TRAINING_ROWS).repartition(8, key).sortWithinPartitions(key, "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, quality = [text or "" for text in batch.column(0).to_pylist()], batch.column(1).to_numpy()
            for i in range(0, len(texts), JOINED_DOCUMENTS):
                joined = texts[i : i + JOINED_DOCUMENTS]
                features, _, _ = line_features(["\n".join(joined)])
                of_lines = np.repeat(quality[i : i + JOINED_DOCUMENTS], [text.count("\n") + 1 for text in joined]).astype(np.int8)
                for at in range(0, len(features), CHAIN_LINES):
                    part = features[at : at + CHAIN_LINES].astype(np.float32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([of_lines[at : at + CHAIN_LINES].tobytes()]), pa.array([part.tobytes()])], ["quality", "features"]
                    )

    chains = sample.mapInArrow(measure, "quality binary, features binary").toPandas()
    width = OWN_FEATURES + 14
    if not len(chains):
        return QualityModel(np.zeros(width), np.zeros((2, 2)))
    parts = [np.frombuffer(f, np.float32).reshape(-1, width) for f in chains["features"]]
    count = np.array([len(p) for p in parts])
    return fit_chain(np.concatenate(parts).astype(float), count, np.frombuffer(b"".join(chains["quality"]), np.int8).astype(int))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score, predicted, bad_lines) for every document, over its whole text.

    score is between 0 and 1; predicted is 1 from one half on; bad_lines counts
    lines that are more likely bad.  Null counts as empty, which is one line
    without characters.  Repeated rows are scored each; other columns are
    ignored; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), [text or "" for text in batch.column(1).to_pylist()]
            for a, b in runs([len(t) for t in texts], 4 << 20):
                quality, lines, count = model.scores(texts[a:b])
                bad = np.add.reduceat((lines < 0.5).astype(np.int64), np.cumsum(count) - count)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), pa.array(np.clip(quality, 0, 1)), pa.array((quality >= 0.5).astype(np.int32)), pa.array(bad)],
                    ["doc_id", "score", "predicted", "bad_lines"],
                )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(score, "doc_id long, score double, predicted int, bad_lines long")
