"""Stacking yearly frames of one subject.

``union_by_name`` is the safe default: columns align by name, absent ones are
NULL.  ``union_by_position`` reproduces the original job's behaviour (columns
matched by position, names from the first frame), which silently swaps values
when a year reorders its header; it exists for comparing with old outputs.
Both are UNION ALL and keep duplicates; Catalyst flattens chains of unions
into one ``Union`` node, so n frames cost one pass over each input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column position; names and types come from the first frame.

    Each later frame's values are cast to the first frame's type at the same
    position, so mixing text and numbers never raises under ANSI mode.
    """
    if not frames:
        raise ValueError("no frames to union")
    first = frames[0]
    fields = first.schema.fields
    aligned = [first]
    for df in frames[1:]:
        if len(df.columns) != len(fields):
            raise ValueError(f"frame has {len(df.columns)} columns, first has {len(fields)}")
        aligned.append(
            df.select(*[
                F.col(f"`{name}`").cast(f.dataType).alias(f.name)
                for name, f in zip(df.columns, fields)
            ])
        )
    return reduce(DataFrame.union, aligned)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns a frame lacks are NULL."""
    if not frames:
        raise ValueError("no frames to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
