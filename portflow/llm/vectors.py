"""Embedding vectors as exact integers, in tables and in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integer components stay below this size, so distances and products of 64 components fit 64 bits.
LARGEST = 1 << 27


def integer_vectors(
    vectors: DataFrame, scale: int, components: int | None = None, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(vec_id, point): every component x as the integer floor(scale * x), x as double.

    Vectors that are null, hold a null, infinite or undefined component, or have
    another number of components than asked for are left out, and so are those
    with an integer of LARGEST or more in size.  Other columns are ignored;
    repeated rows stay.
    """
    vector = F.col(vector_column)
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    if components is not None:
        usable &= F.size("scaled") == components
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), scaled.alias("scaled")).filter(usable)
    return rows.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The lists of a column as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
