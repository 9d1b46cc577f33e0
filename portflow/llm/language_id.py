"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over character
n-grams predicts each bit; the language whose codeword costs the least under
the classifiers' margins wins.  Codewords differ in many bits, so a few wrong
classifiers do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import runs

#: Documents of each language that a model is fitted on, about.
TRAINING_ROWS_PER_LANGUAGE = 2_000
BUCKET_BITS = 16
#: Codes of so many languages use every way to split them in two; larger ones use random splits.
EXHAUSTIVE = 6
#: Turns the mean log-odds of an n-gram into a margin.
SHARPNESS = 20.0
#: A prediction is ambiguous if the runner-up's score is this close.
AMBIGUOUS = 0.2

def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language."""
    if languages <= EXHAUSTIVE:
        rest = [bits for bits in product((1, -1), repeat=max(languages - 1, 0)) if -1 in bits]
        return np.array([(1, *bits) for bits in rest] or [(1,) * languages]).T
    rng, bits = np.random.default_rng(7), int(15 * np.log2(languages))
    codes = [rng.choice((-1, 1), (languages, bits)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def _plain_bytes() -> np.ndarray:
    """Lower case for A-Z; every other ASCII character that is no letter becomes a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]
    return table


PLAIN = _plain_bytes()


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all 3-byte sequences of the texts, and where each text's begin.

    Every text gets two spaces around it, so each has some of its own.
    """
    data = PLAIN[np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)].astype(np.uint32)
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
    return ((joined * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), starts


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    #: Log-odds of each n-gram bucket (row) for each bit of the code (column).
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text with a share of certainty for each language."""
        grams, starts = _ngrams(texts)
        counts = np.diff(np.append(starts, len(grams)))
        margins = SHARPNESS * np.add.reduceat(self.weights[grams], starts, axis=0) / counts[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        shares = np.exp(loss.min(1, keepdims=True) - loss)
        return shares / shares.sum(1, keepdims=True)


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang), about TRAINING_ROWS_PER_LANGUAGE rows a language.

    Rows without a language or text are ignored; without any other row the model
    knows no language.
    """
    usable = labelled.filter("lang is not null and text is not null")
    totals = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << BUCKET_BITS, 0), np.float32))
    million = 1_000_000
    share = F.create_map(
        *[F.lit(x) for lang, n in totals.items() for x in (lang, min(million, -(-million * TRAINING_ROWS_PER_LANGUAGE // n)))]
    )
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[languages.index(lang)] += np.bincount(_ngrams([text.encode()])[0], minlength=1 << BUCKET_BITS)
        at, bucket = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bucket), pa.array(found[at, bucket])], ["at", "bucket", "n"])

    sums = sample.select("lang", "text").mapInArrow(count, "at long, bucket long, n long").groupBy("at", "bucket").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    found = sums.toPandas()  # at most one row for each language and bucket
    counts[found["at"], found["bucket"]] += found["n"]
    rates = counts / counts.sum(1, keepdims=True)
    code = codewords(len(languages))
    positive, negative = np.maximum(code, 0), np.maximum(-code, 0)
    mean = [side.T @ rates / np.maximum(side.sum(0), 1)[:, None] for side in (positive, negative)]
    odds = np.log(mean[0] + 1e-12) - np.log(mean[1] + 1e-12)
    return LanguageModel(languages, code, odds.T.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every document, from its whole text.

    ``und`` with score 0 if the text is null or has no letter, or if the model
    knows no language.  Of languages with equal scores the first by name is
    chosen.  Repeated rows are predicted each; other columns are ignored; an
    empty table gives no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            lettered = [bool(model.languages) and any(map(str.isalpha, text)) for text in texts]
            encoded = [text.encode() for text in texts]
            names, best, close = [], [], []
            for a, b in runs([len(t) for t in encoded], 1 << 20):
                shares = model.scores(encoded[a:b]) if model.languages else np.ones((b - a, 1))
                top = shares.argmax(1)
                score = shares.max(1)
                second = np.sort(shares, axis=1)[:, -2] if shares.shape[1] > 1 else np.zeros(b - a)
                names += [model.languages[t] if ok else "und" for t, ok in zip(top, lettered[a:b])]
                best += np.where(lettered[a:b], score, 0.0).tolist()
                close += (~np.array(lettered[a:b]) | (score - second < AMBIGUOUS)).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(best, pa.float64()), pa.array(close, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
