"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.sources.stages import run_folder, store_stage


class NotConvergedError(RuntimeError):
    """The components did not settle within the allowed rounds."""


def connected_components(edges: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """Label each vertex of ``edges`` with the smallest vertex it is connected to.

    Alternates two steps until the edges form stars around the labels: every vertex's
    larger neighbours are linked to its smallest one, then its smaller neighbours are.
    Long chains shrink by a constant factor each round. Rounds are written to the
    shared folder, so a lost executor costs one round; only two sums per round reach
    the driver. Returns (vertex, component); vertices without an edge do not appear,
    and edges with a null end are ignored.
    """
    folder = run_folder(edges.sparkSession)
    stars = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct()
    stars = store_stage(stars, f"{folder}/edges-0")
    before = None
    for i in range(1, max_rounds + 1):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(low, "u").select("u", "v", "m")
        small = linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            low.select("u", F.col("m").alias("v"))
        ).distinct()
        stars = store_stage(small, f"{folder}/edges-{i}")
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            roots = stars.select(F.col("v").alias("vertex")).distinct()
            return stars.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                roots.select("vertex", F.col("vertex").alias("component"))
            )
        before = state
    raise NotConvergedError(f"components did not settle within {max_rounds} rounds")
