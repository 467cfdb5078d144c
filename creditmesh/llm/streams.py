"""Work on the turns of each conversation as they stream through a task in order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH = 5000


def content_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn's role and text."""
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def plain_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; null roles and texts are empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def map_groups(
    rows: DataFrame, key: list[str], order: list[str], work: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``work(key values, rows)`` to the rows of each key; it gives result rows.

    Rows come in the order of the columns ``order``, nulls first. They are sorted on disk where
    they are many and read one after another, so a task holds only what ``work`` keeps.
    The result has the key columns and those of ``schema``.
    """
    result = StructType([rows.schema[k] for k in key] + StructType.fromDDL(schema).fields)
    kinds, width = to_arrow_schema(result), len(key)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)], schema=kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = []
        for group, members in groupby(every, itemgetter(slice(0, width))):
            for row in work(group, members):
                found.append((*group, *row))
                if len(found) == BATCH:
                    yield batch(found)
                    found = []
        if found:
            yield batch(found)

    columns = [*key, *[c for c in rows.columns if c not in key]]
    # Adaptive execution may leave out a repartition by plain columns above a union of inputs that are
    # partitioned by them, and then join partitions that don't match; a hash keeps the shuffle.
    return rows.select(columns).repartition(F.xxhash64(*key)).sortWithinPartitions(*key, *order).mapInArrow(run, result)
