"""Call-time parsing: text or epoch milliseconds to ``timestamp_ntz`` and back.

All expressions are independent of the session time zone: epoch milliseconds are
read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Largest epoch millisecond value that still lies in year 9999.
MAX_EPOCH_MS = 253402300799999



def epoch() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_call_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' text, or epoch milliseconds as digits; else null."""
    c = _col(c)
    ms = F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))
    return (
        F.when(c.rlike(TEXT_TIME_PATTERN), c.try_cast("timestamp_ntz"))
        .when(
            c.rlike(DIGITS_PATTERN) & (ms <= F.lit(MAX_EPOCH_MS)),
            F.timestamp_add("MILLISECOND", ms, epoch()),
        )
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def epoch_millis(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MILLISECOND", epoch(), _col(c))


def format_seconds(c: Column | str) -> Column:
    """Format as 'yyyy-MM-dd HH:mm:ss', dropping any fraction of a second."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
