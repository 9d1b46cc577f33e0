"""Unicode normalisation of names (vectorised Python, Arrow batches).

Spark SQL has no NFC normalisation, so these two helpers are Pandas UDFs.
Callers apply them to *distinct* values only, which keeps the Python work
proportional to the number of spellings, not to the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _clean(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip()


@F.pandas_udf(StringType())
def nfc_strip(values: pd.Series) -> pd.Series:
    """NFC normalisation with leading and trailing white space removed; case kept."""
    return values.map(_clean, na_action="ignore")


@F.pandas_udf(StringType())
def nfc_strip_fold(values: pd.Series) -> pd.Series:
    """NFC normalisation, outer white space removed and case folded."""
    return values.map(lambda s: _clean(s).casefold(), na_action="ignore")
