"""Column expressions shared by the jobs."""

from creditmesh.functions.codes import (
    APPROVED,
    CRAWL_SUCCESS,
    EXCLUDED,
    INCOMING,
    OUTGOING,
    REPAID,
)
from creditmesh.functions.phones import (
    carrier_valid,
    digits_valid,
    loose_valid,
    normalize_phone,
)
from creditmesh.functions.times import epoch_millis, format_seconds, parse_call_time

__all__ = [
    "APPROVED",
    "CRAWL_SUCCESS",
    "EXCLUDED",
    "INCOMING",
    "OUTGOING",
    "REPAID",
    "carrier_valid",
    "digits_valid",
    "epoch_millis",
    "format_seconds",
    "loose_valid",
    "normalize_phone",
    "parse_call_time",
]
