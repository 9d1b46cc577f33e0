"""Text rules: the source's outlier marker and token splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The exact text the source writes into a cell it flags as an outlier value.
OUTLIER_MARKER = "Valor Discrepante"

# Leading/trailing white space in the Unicode sense (no-break space included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker(c: Column | str) -> Column:
    """True when the whole cell equals the marker exactly (case and spaces count)."""
    return _col(c) == F.lit(OUTLIER_MARKER)


def is_near_marker(c: Column | str) -> Column:
    """True for cells that are the marker only after trimming and case folding."""
    s = _col(c)
    lowered = F.lower(s)
    folded = F.regexp_replace(lowered, _OUTER_SPACE, "")
    # Cheap containment test first; the Unicode-aware trim only runs on candidates.
    return (
        lowered.contains(OUTLIER_MARKER.lower())
        & (s != F.lit(OUTLIER_MARKER))
        & (folded == F.lit(OUTLIER_MARKER.lower()))
    )


def sentinel_to_null(df: DataFrame, marker: str = OUTLIER_MARKER) -> DataFrame:
    """Set every string cell exactly equal to ``marker`` to NULL.

    Whole cell, case-sensitive, no trimming; non-string columns, column order
    and row count are unchanged.  Applying it twice equals applying it once.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, NBSP)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def split_tokens(c: Column | str) -> Column:
    """Split text on newline or comma, strip each piece, drop empty pieces.

    Order and duplicates are kept.  ``trim`` is not used because it keeps tabs.
    """
    pieces = F.split(_col(c), r"[\n,]")
    stripped = F.transform(pieces, strip_outer_space)
    return F.filter(stripped, lambda x: F.length(x) > 0)
