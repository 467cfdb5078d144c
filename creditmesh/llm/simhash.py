"""Near-duplicates by SimHash, found through an inverted index of positional bytes.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``max_bits`` bits
share at least ``8 - max_bits`` bytes at equal positions: the guaranteed minimum. A list
for a single byte at a position would hold every 256th fingerprint and its pairs would
grow with the square of the corpus, so the index has a list for each choice of that many
positions and their bytes. Every pair that reaches the minimum meets in a list; its
shared bytes are tallied, pairs below the minimum go, and the rest are verified bit by
bit. Nothing is capped.

Texts with equal fingerprints are one entry of the index, so a group of copies of any
size adds no pairs. Links are between fingerprints, and documents get the component of
their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmesh.llm.components import connected_components
from creditmesh.sources.stages import run_folder, store_stage

BYTES = 8


def simhash(text: str, shingle: int = 3, block: int = 50_000) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    Words are split at ASCII white space after A-Z are lower-cased. Bit i is set if it is
    set in over half of the XXH64 hashes (seed 42) of all runs of ``shingle`` words; a
    shorter text is one run, a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    runs = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), runs)
    counts, n = np.zeros(64, dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, block), dtype=">u8")):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def simhash_column(text: str, shingle: int = 3) -> Column:
    """The fingerprint (long) of a text column; null counts as a text without words."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t or "", shingle) for t in texts], dtype="int64")

    return fingerprint(F.col(text))


def similar_fingerprints(fingerprints: DataFrame, fingerprint: str = "fingerprint", max_bits: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits."""
    least_shared = BYTES - max_bits
    if not 1 <= least_shared <= BYTES:
        raise ValueError(f"the largest bit distance must be from 0 to {BYTES - 1}")
    lists = F.array(*[
        F.struct(
            F.lit(k).cast("byte").alias("positions"),
            F.col(fingerprint).bitwiseAND(F.lit(_mask(chosen))).alias("bytes"),
        )
        for k, chosen in enumerate(combinations(range(BYTES), least_shared))
    ])
    index = fingerprints.select(fingerprint, F.explode(lists).alias("list")).select(
        "list.positions", "list.bytes", F.col(fingerprint).alias("a")
    )
    # The estimated size of the lists is that of the fingerprints, many times too small to be broadcast by.
    met = index.join(index.withColumnRenamed("a", "b").hint("merge"), ["positions", "bytes"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((differing.bitwiseAND(F.lit(_mask([k]))) == 0).cast("int") for k in range(BYTES))
    return (
        met.withColumn("shared_bytes", shared)
        .where((F.col("shared_bytes") >= least_shared) & (F.bit_count(differing) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def _mask(positions) -> int:
    """A signed 64-bit mask over the bytes at the given positions."""
    mask = sum(0xFF << 8 * k for k in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that links of at most ``max_bits`` differing bits lead to. Null and blank
    texts have fingerprint zero and are linked like any other. Repeated rows stay. A row
    without an id gets the component of its fingerprint, null if no linked row has an id.
    """
    folder = run_folder(df.sparkSession)
    prints = store_stage(
        df.select(F.col(doc_id).alias("doc_id"), simhash_column(text, shingle).alias("fingerprint")),
        f"{folder}/fingerprints",
    )
    classes = store_stage(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/classes"
    )
    pairs = similar_fingerprints(classes, max_bits=max_bits)
    linked = connected_components(pairs, "a", "b")
    grouped = classes.join(linked, classes["fingerprint"] == linked["vertex"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Of repeated rows of that document one stays. Rows without an id cannot be told apart
    by it and all stay. The columns are those of the input.
    """
    folder = run_folder(df.sparkSession)
    groups = near_duplicates(df, doc_id, text, shingle, max_bits).where(F.col(doc_id).isNotNull())
    counts = groups.groupBy(doc_id, "component_id").agg(F.count(F.lit(1)).alias("rows"))
    marked = store_stage(
        counts.where((F.col(doc_id) != F.col("component_id")) | (F.col("rows") > 1)).select(
            F.col(doc_id).alias("_id"), (F.col(doc_id) == F.col("component_id")).alias("repeated")
        ),
        f"{folder}/marked",
    )
    same = F.col(doc_id) == F.col("_id")
    once = df.join(marked, same, "left_anti")
    first_rows = df.join(marked.where("repeated"), same, "left_semi").dropDuplicates([doc_id])
    return once.unionByName(first_rows)
