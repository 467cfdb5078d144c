"""Sharding by a weighted hash tree: a row descends region, rack and shard by hash draws.

Every node of the tree draws a number for the row's key: ``-ln(u) / weight`` with ``u``
from a hash of the key and the node. The smallest draw of a level wins and the row goes
on below that node. A node's draws depend on nothing but the key, its name and its
weight, so a changed weight moves rows only between that node and its siblings, and
rows outside the changed subtrees stay. A shard that is added as a region of its own
(``with_new_shard``) takes rows only into itself.

The work is one expression per row, with no shuffle. Slots need the rows of a shard
numbered without a gap: rows are counted by shard and hash bucket, the counts give each
bucket its first slot, and rows are numbered inside their bucket, so no task ever
holds a whole shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it hangs, and its share of the rows."""

    shard: int
    rack: int
    region: int
    weight: float = 1.0


def shard_tree(n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``n_shards - 1`` of weight 1, filled into racks and regions in order."""
    per_region = shards_per_rack * racks_per_region
    return [Shard(i, i // shards_per_rack, i // per_region) for i in range(n_shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a new region: no row moves between the others."""
    return [*tree, Shard(*(max(getattr(s, k) for s in tree) + 1 for k in ("shard", "rack", "region")), weight)]


def _nodes(weights: dict[int, float]) -> Column:
    return F.array(*[
        F.struct(F.lit(k).alias("id"), F.lit(float(w)).alias("weight")) for k, w in sorted(weights.items())
    ])


def _draw(key: list[Column], level: str, nodes: Column) -> Column:
    """The id of the node with the smallest draw."""

    def score(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*key, F.lit(level), node["id"]), 11)
        u = (bits.cast("double") + 0.5) / F.lit(float(2**53))
        return F.struct((-F.log(u) / node["weight"]).alias("draw"), node["id"].alias("id"))

    return F.array_min(F.transform(nodes, score))["id"]


def shard_of(key: list[Column], tree: list[Shard]) -> Column:
    """The shard (int) of a key. Nodes of weight 0 take no rows; equal keys share a shard."""
    regions: dict[int, float] = {}
    racks: dict[int, dict[int, float]] = {}
    shards: dict[int, dict[int, float]] = {}
    for s in tree:
        if s.weight > 0:
            regions[s.region] = regions.get(s.region, 0.0) + s.weight
            below = racks.setdefault(s.region, {})
            below[s.rack] = below.get(s.rack, 0.0) + s.weight
            shards.setdefault(s.rack, {})[s.shard] = s.weight
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")

    def under(children: dict[int, dict[int, float]], parent: Column) -> Column:
        entries = [x for k, v in sorted(children.items()) for x in (F.lit(k), _nodes(v))]
        return F.element_at(F.create_map(*entries), parent)

    region = _draw(key, "region", _nodes(regions))
    rack = _draw(key, "rack", under(racks, region))
    return _draw(key, "shard", under(shards, rack)).cast("int")


def with_slots(df: DataFrame, shard: str, order_by: list[str], slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, as column ``slot``.

    Rows are numbered inside one of ``buckets`` hash buckets of their shard. The table
    of first slots has at most shards x buckets rows, a bound that does not grow with
    the data, so it is broadcast. Rows that agree in all of ``order_by`` share a bucket
    and are numbered in any order.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), *order_by), F.lit(buckets)).cast("int"))
    counts = keyed.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(shard, "_bucket").orderBy(*order_by)
    return (
        keyed.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(F.broadcast(first), [shard, "_bucket"])
        .withColumn(slot, F.col("_first") + F.col("_inside"))
        .select(*[c for c in df.columns if c.lower() != slot.lower()], slot)
    )


def assign_shards(
    df: DataFrame, key: str, tree: list[Shard], shard: str = "shard", slot: str = "slot", buckets: int = 1024
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df``.

    The key alone decides the shard. Rows without a key, and repeated rows, are kept:
    equal keys, null included, share a shard. Input columns named like the new ones
    are replaced. An empty input gives an empty output.
    """
    placed = df.withColumn(shard, shard_of([F.col(key)], tree))
    return with_slots(placed, shard, [key], slot, buckets)
