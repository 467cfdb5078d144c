"""Snapshot and increment reads of ``dt``-partitioned warehouse tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def read_snapshot(df: DataFrame, as_of, column: str = "dt") -> DataFrame:
    """Rows of the daily snapshot ``dt = as_of``; a literal so the partition is pruned."""
    return df.where(F.col(column) == F.lit(as_date(as_of)))


def read_history(df: DataFrame, until, since=None, column: str = "dt") -> DataFrame:
    """All increments with ``dt <= until`` (and ``dt >= since`` when given)."""
    cond = F.col(column) <= F.lit(as_date(until))
    if since is not None:
        cond = cond & (F.col(column) >= F.lit(as_date(since)))
    return df.where(cond)
