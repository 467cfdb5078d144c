"""Phone normalization and the three mobile validity rules.

Phones are compared as exact text everywhere; these rules never trim or change case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leading country or trunk prefix ('+86', '0086', '86', '00'), removed only when
# exactly eleven characters starting with '1' remain. '\z' anchors at the very end so
# a trailing newline is not skipped over.
PREFIX_PATTERN = r"(?s)^(?:\+86|0086|86|00)(1.{10})\z"

# Second characters allowed by the carrier rule: numbers starting 13, 14, 15, 17 or 18.
CARRIER_PREFIXES = ["13", "14", "15", "17", "18"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c: Column | str) -> Column:
    """Strip one known prefix when an 11-character number starting with '1' remains."""
    return F.regexp_replace(_col(c), PREFIX_PATTERN, "$1")


def carrier_valid(c: Column | str) -> Column:
    """Length 11, not ending in '.', and starting 13, 14, 15, 17 or 18."""
    c = _col(c)
    return (F.length(c) == 11) & ~c.endswith(".") & F.substring(c, 1, 2).isin(CARRIER_PREFIXES)


def loose_valid(c: Column | str) -> Column:
    """Length 11 and first character '1'."""
    c = _col(c)
    return (F.length(c) == 11) & c.startswith("1")


def digits_valid(c: Column | str) -> Column:
    """Exactly '1' followed by ten ASCII digits."""
    return _col(c).rlike(r"^1[0-9]{10}\z")
