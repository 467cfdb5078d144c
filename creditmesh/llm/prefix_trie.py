"""The trie of shared conversation openings, with what caching each opening saves.

A node is a distinct sequence of first turns. Every conversation gives one digest per
prefix. A count-min sketch of all digests screens them: an estimate of one proves that a
prefix belongs to one conversation, so the nodes below it are that conversation's own and
are written where they are. Only prefixes that may be shared are shuffled and grouped
exactly; a wrong estimate sends a lone prefix there too and changes no result.

A node is named by its members' smallest conv_id. Each node has exactly one such member, so
sums over a subtree are sums over members' own paths: no step per level of the trie. Groups are
counted before they are shuffled, and the joins meet one row per prefix, so an opening that a
third of all conversations share is no hot spot.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmesh.llm.streams import content_digest, map_groups, plain_turns
from creditmesh.sources.stages import run_folder, store_stage

#: The sketch has two rows of 8 places per prefix; above 2**26 places (16 MB in all, one bit
#: each) it stops growing and more prefixes go to exact grouping.
MIN_PLACES, MAX_PLACES = 1 << 16, 1 << 26
#: Bits in one row of the stored bit map.
PAGE = 1 << 15
KEY = ["hi", "lo"]
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix, the empty one of depth 0 included.

    ``hi`` and ``lo`` are the prefix's digest, ``parent_hi`` and ``parent_lo`` that of the prefix
    without its last turn, ``n_chars`` the length of the last turn's text, and ``last`` marks
    the whole conversation.
    """
    rows = plain_turns(turns).select(
        "conv_id", "turn", content_digest(F.col("role"), F.col("text")).alias("content"),
        F.char_length("text").cast("long").alias("n_chars"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    def work(_, rows: Iterator[tuple]) -> Iterator[tuple]:
        depth, parent, digest, size = 0, b"\0" * 16, b"\0" * 16, 0
        for _, _, content, n_chars in rows:
            if content is None:
                continue  # only names the conversation
            yield depth, *struct.unpack("<4q", digest + parent), size, False
            depth, parent, size = depth + 1, digest, n_chars
            digest = hashlib.blake2b(digest + content, digest_size=16).digest()
        yield depth, *struct.unpack("<4q", digest + parent), size, True

    schema = "depth long, hi long, lo long, parent_hi long, parent_lo long, n_chars long, last boolean"
    return map_groups(rows.where("conv_id is not null"), ["conv_id"], ["turn", "content"], work, schema)


def _sketch(prefixes: DataFrame, places: int) -> np.ndarray:
    """For both rows of the sketch, a bit for each place that counts two prefixes or more."""
    place = [F.col(half).bitwiseAND(F.lit(places - 1)) + row * places for row, half in enumerate(KEY)]
    counts = prefixes.where("depth > 0").select(F.explode(F.array(*place)).alias("place")).groupBy("place").count()
    pages = counts.where("count > 1").groupBy((F.col("place") / PAGE).cast("int").alias("page")).agg(
        F.bitmap_construct_agg(F.col("place") % PAGE).alias("bits")
    )
    bits = np.zeros((2 * places // PAGE, PAGE // 8), np.uint8)
    for page, found in pages.toLocalIterator():
        bits[page] = np.frombuffer(found, np.uint8)
    return bits.reshape(2, -1)


def screen_prefixes(prefixes: DataFrame) -> DataFrame:
    """Add ``alone``: whether the sketch proves that the prefix and its parent are one conversation's.

    The first turn's parent is the root, so it is never marked.
    """
    n = prefixes.count()
    places = min(max(1 << (8 * n).bit_length(), MIN_PLACES), MAX_PLACES)
    shared = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, places))

    @F.pandas_udf("boolean")
    def single(hi: pd.Series, lo: pd.Series) -> pd.Series:
        def twice(row: int, half: pd.Series) -> np.ndarray:
            place = half.to_numpy() & (places - 1)
            return shared.value[row][place >> 3] >> (place & 7) & 1

        return pd.Series((twice(0, hi) & twice(1, lo)) == 0)

    return prefixes.withColumn("alone", (F.col("depth") > 1) & single("hi", "lo") & single("parent_hi", "parent_lo"))


def _digest_of_ids(_, rows: Iterator[tuple]) -> list[tuple[str]]:
    digest, between = hashlib.sha256(), ""
    for *_, conv_id in rows:
        digest.update(f"{between}{conv_id}".encode())
        between = ","
    return [(digest.hexdigest(),)]


def _own_nodes(alone: DataFrame) -> DataFrame:
    """The nodes that one conversation has for itself, below another of its own."""
    ends = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS)
    return alone.select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), ends.alias("ends_sha256"),
    )


def _named(rows: DataFrame) -> DataFrame:
    """Add to every prefix ``name``, its node's smallest conv_id, ``members``, and ``extended``.

    Every conversation has the root, so its name comes from one number and not from a join.
    """
    found = rows.where("depth > 0")
    groups = found.groupBy(*KEY).agg(
        F.min("conv_id").alias("name"), F.count(F.lit(1)).alias("members"), F.max(~F.col("last")).alias("extended")
    )
    roots = rows.where("depth = 0")
    first, extended = roots.agg(F.min("conv_id"), F.max(~F.col("last"))).first()
    named_roots = roots.withColumns(
        {"name": F.lit(first).cast(rows.schema["conv_id"].dataType), "members": F.lit(1), "extended": F.lit(extended)}
    )
    return found.join(groups, KEY).unionByName(named_roots)


def _shared_nodes(rows: DataFrame) -> DataFrame:
    path = Window.partitionBy("conv_id").orderBy("depth")
    below = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    names_it = F.col("name") == F.col("conv_id")
    following = F.lead("depth").over(path)
    next_row_is_child = F.coalesce(following == F.col("depth") + 1, F.lit(False))
    # A turn that follows but is not among these rows belongs to this conversation alone.
    child = F.when(next_row_is_child, F.lead(names_it).over(path)).otherwise(~F.col("last"))
    leaf = following.isNull() & (~F.col("last") | (names_it & ~F.col("extended")))
    parent_is_row = F.lag("depth").over(path) == F.col("depth") - 1
    parent = F.when(F.coalesce(parent_is_row, F.lit(False)), F.lag("name").over(path)).otherwise(F.col("conv_id"))
    steps = _named(rows).select(
        "conv_id", "depth", *KEY, "last", F.when(F.col("depth") > 0, parent).alias("parent"),
        child.cast("long").alias("child"), leaf.cast("long").alias("leaf"),
        F.when(names_it, (F.col("members") - 1) * F.col("n_chars")).otherwise(0).alias("saved"),
    )
    members = steps.select(
        "conv_id", "depth", *KEY, "parent", "child", F.sum("leaf").over(below).alias("leaves"),
        F.sum("saved").over(below).alias("saved"),
    )
    nodes = members.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    ends = map_groups(rows.where("last").select(*KEY, "conv_id"), KEY, ["conv_id"], _digest_of_ids, "ends_sha256 string")
    return nodes.join(ends, KEY, "left").drop(*KEY).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations' first turns.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, those without one
    first, ties by a digest of role and text. Null roles and texts count as empty, rows without a
    conv_id as no conversation's. ``conversations`` may name, in conv_id, conversations
    that have no turns: they are members of the root. Other columns are ignored. Without any
    conversation there is no node.

    The result has conv_id (the smallest of the node's members), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (nodes without children in the subtree),
    saved_tokens (over the subtree, the characters of each node's last text times its members
    beyond the first) and ends_sha256 (the digest of the ids, joined by commas in ascending
    order, of the conversations that end there).
    """
    folder = run_folder(turns.sparkSession)
    prefixes = store_stage(conversation_prefixes(turns, conversations), f"{folder}/prefixes")
    screened = store_stage(screen_prefixes(prefixes), f"{folder}/screened")
    return _shared_nodes(screened.where("not alone")).unionByName(_own_nodes(screened.where("alone")))
