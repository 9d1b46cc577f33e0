"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, so equal texts are cut alike.  Every
chunk is named by the first bytes of its SHA-256 digest; names are verified
against the whole digests over the corpus and lengthened until no two different
chunks share one.  Documents are then equal exactly when their ordered lists of
names are.  The text is read once and never shuffled: only names move.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import runs, staged

#: A cut follows each 8-byte window whose product with MULTIPLIER starts with CUT_BITS zero bits.
CUT_BITS = 11
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Longest chunk, for texts that offer no cut of their own.
MAX_CHUNK = 1 << 16
DIGEST_BYTES = 32


def cut_ends(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of the texts ``data[starts[i]:ends[i]]`` end, and the text each belongs to.

    The texts follow one another in ``data``.  A window never reaches into the
    text before, so a text is cut the same wherever it lies.
    """
    n = len(data)
    after = []
    for phase in range(8):
        count = (n - phase) // 8
        if count > 0:
            words = np.frombuffer(data, "<u8", count, phase)
            hits = np.flatnonzero((words * MULTIPLIER) >> np.uint64(64 - CUT_BITS) == 0)
            after.append(hits * 8 + phase + 8)
    cuts = np.sort(np.concatenate(after)) if after else np.zeros(0, np.int64)
    owner = np.searchsorted(ends, cuts, "left")
    inside = owner < len(ends)
    cuts, owner = cuts[inside], owner[inside]
    own = cuts - starts[owner] >= 8
    full = np.flatnonzero(ends > starts)
    found = np.concatenate([cuts[own], ends[full]])
    owner = np.concatenate([owner[own], full])
    found, first = np.unique(found, return_index=True)
    owner = owner[first]
    begins = np.maximum(np.concatenate([[0], found[:-1]]), starts[owner])
    if len(found) and (found - begins).max() > MAX_CHUNK:
        more = [np.arange(b + MAX_CHUNK, e, MAX_CHUNK) for b, e in zip(begins, found)]
        owner = np.repeat(owner, [len(m) + 1 for m in more])
        found = np.concatenate([np.append(m, e) for m, e in zip(more, found)])
    return found, owner


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text or "").encode() for text in batch.column(1).to_pylist()]
        for a, b in runs([len(t) for t in texts], 8 << 20):
            part = texts[a:b]
            ends = np.cumsum([len(t) for t in part])
            starts = ends - [len(t) for t in part]
            data = b"".join(part)
            cuts, owner = cut_ends(data, starts, ends)
            begins = np.maximum(np.concatenate([[0], cuts[:-1]]), starts[owner]) if len(cuts) else cuts
            names = [sha256(data[x:y]).digest() for x, y in zip(begins.tolist(), cuts.tolist())]
            per_text = np.bincount(owner, minlength=len(part))
            offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
            whole = [names[offsets[i]].hex() if per_text[i] == 1 else sha256(t).hexdigest() for i, t in enumerate(part)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(a, b - a),
                    pa.array(whole, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(names, pa.binary())),
                ],
                ["doc_id", "text_sha256", "digests"],
            )


def _name_bytes(digests: DataFrame, width: int = 8) -> int:
    """The shortest width (8, 16, 24 or 32 bytes) at which names tell all chunks apart."""
    chunks = digests.select(F.explode("digests").alias("digest"))
    while width < DIGEST_BYTES:
        names = chunks.groupBy(F.substring("digest", 1, width).alias("name"))
        if names.agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a <> b").isEmpty():
            break
        width += 8
    return width


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Returns doc_id, keep_id (largest id of the group), group_size, kept and
    text_sha256.  Texts are compared byte for byte after no change; null counts
    as empty, and all empty texts are one group.  Repeated rows count as
    documents of their own; of several with the largest id all are ``kept``, and so
    are all copies of a text that no row with an id has.
    Other columns are ignored; an empty table gives no rows.
    """
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    recipes = staged(
        narrow.mapInArrow(_recipes, "doc_id long, text_sha256 string, digests array<binary>"), "chunk-recipes"
    )
    width = _name_bytes(recipes)
    named = recipes.select(
        "doc_id", "text_sha256", F.transform("digests", lambda d: F.substring(d, 1, width)).alias("recipe")
    )
    groups = named.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # The hash beside the recipe gives both sides an exchange of their own, which lets
    # adaptive execution split the partition of a very large group.
    place = F.xxhash64("recipe").alias("place")
    joined = named.select("*", place).join(groups.select("*", place), ["place", "recipe"])
    return joined.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
