"""Day-first timestamps as the source delivers them.

The source writes date-times as ``dd/MM/yyyy HH:mm:ss`` with no zone.  They are
parsed into ``TIMESTAMP_NTZ`` from their numeric fields, so the session time
zone (and its daylight-saving gaps) can never shift or reject a value, and a
bad value is NULL whatever the ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Parse exactly ``dd/MM/yyyy HH:mm:ss`` (zero padded, real calendar moment).

    Anything else -- empty, date-only, unpadded, ISO ordered, 31/02, hour 24 --
    gives NULL.  The result is zone-less wall-clock time.
    """
    s = _col(c)
    fmt = F.lit(DAY_FIRST_FORMAT)
    # The shape check enforces zero padding; the strict resolver of
    # ``try_to_timestamp`` rejects impossible moments (31/02, hour 24) as NULL.
    # Only values that pass both reach ``to_timestamp_ntz``, which reads the
    # wall-clock time with no zone, so no session zone or DST gap can shift it.
    valid = s.rlike(DAY_FIRST_PATTERN) & F.try_to_timestamp(s, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(s, fmt))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def padded_month(ts: Column | str) -> Column:
    """Month of a timestamp as two-character text '01'..'12' (NULL stays NULL)."""
    return F.lpad(F.month(_col(ts)).cast("string"), 2, "0")
