"""Mixing sources to target weights by hierarchical budgeting.

The documents' levels, such as domain, language and source, form a tree. A token budget
goes down the tree: each node divides its budget among its children by weight, no child
gets more than its documents can give in ``max_epochs`` passes, and what a short child
leaves goes to its siblings. A node counts with all that lies below it, so only a
shortage of the whole subtree reaches the ancestors.

A leaf's budget buys full epochs over its documents and then a prefix of one more epoch,
in an order drawn from the seed, the epoch and the document's key. The end of that
prefix is found from token sums of hash buckets and an exact look at one bucket per
leaf, so a source with a third of all rows never meets in one task, and the documents
themselves are read once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmesh.sources.stages import run_folder, store_stage

NO_VALUE = "(none)"
#: An order number has 63 bits; its upper 12 name its bucket.
BUCKET_SHIFT = 51


def divide(children: DataFrame, parent: list[str], budget: str, weight: str, capacity: str, share: str) -> DataFrame:
    """Add each child's ``share`` of its parent's ``budget``, by weight and up to its capacity.

    Children are filled in the order in which they run short; the first that does not
    sets the price per weight for itself and all after it.
    """
    by_need = Window.partitionBy(*parent).orderBy(F.col(capacity) / F.col(weight), F.struct(*children.columns))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col(budget) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))
    priced = children.withColumn("_price", left / F.sum(weight).over(after))
    open_price = F.when(F.col(capacity) / F.col(weight) > F.col("_price"), F.col("_price"))
    price = F.max(open_price).over(Window.partitionBy(*parent))
    return priced.withColumn("_level", price).withColumn(
        share, F.least(F.col(capacity), F.coalesce(F.col(weight) * F.col("_level"), F.col(capacity)))
    ).drop("_price", "_level")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: Column, max_epochs: int
) -> DataFrame:
    """The token budget of every leaf. ``leaves`` has the levels and ``supply``, its tokens.

    ``weights`` names nodes by their path from the top; nodes that it does not name weigh 1.
    """

    def weight(depth: int) -> Column:
        named = {k: v for k, v in weights.items() if len(k) == depth}
        if not named:
            return F.lit(1.0)
        pairs = [x for k, v in named.items() for x in (F.array(*map(F.lit, k)), F.lit(float(v)))]
        return F.coalesce(F.element_at(F.create_map(*pairs), F.array(*levels[:depth])), F.lit(1.0))

    nodes = leaves.withColumn("capacity", F.col("supply").cast("double") * max_epochs)
    top = nodes.agg(F.sum("supply").cast("double").alias("supply")).select(budget.cast("double").alias("budget"))
    shared = top
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(depth))
        children = children.where("weight > 0 and capacity > 0")
        above = children.join(shared, path[:-1]) if depth > 1 else children.crossJoin(F.broadcast(shared))
        shared = divide(above, path[:-1], "budget", "weight", "capacity", "share").select(
            *path, F.col("share").alias("budget")
        )
    return leaves.join(shared, levels, "left").fillna(0.0, ["budget"])


def mix_sources(
    df: DataFrame,
    levels: list[str],
    tokens: Column,
    budget: float = 0.5,
    weights: dict[tuple[str, ...], float] | None = None,
    max_epochs: int = 1,
    key: str = "doc_id",
    seed: int = 0,
    epoch: str = "epoch",
) -> DataFrame:
    """The documents of the mix, once for each epoch that takes them, numbered in ``epoch``.

    ``tokens`` is the exact number of tokens of a row; it is computed once and stored with
    the key. ``budget`` is the share of all tokens to select. A leaf's last, partial epoch stops
    before the document that would exceed its budget. A null level is a branch of its
    own. Rows with equal keys in a leaf are taken or left together; rows whose text has
    no tokens follow their place in the order. An empty input gives an empty output.
    """
    folder = run_folder(df.sparkSession)
    path = [f"_level{i}" for i in range(len(levels))]
    branch = {p: F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for p, c in zip(path, levels, strict=True)}

    def order(epochs: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epochs + 1, F.col("_key")), 1)

    rows = df.select(*[c.alias(p) for p, c in branch.items()], F.col(key).alias("_key"), tokens.alias("n"))
    rows = store_stage(rows, f"{folder}/sizes")
    leaves = rows.groupBy(*path).agg(F.sum("n").alias("supply"))
    plan = leaf_budgets(leaves, path, weights or {}, F.col("supply") * budget, max_epochs)
    full = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply"))).otherwise(0).cast("int")
    plan = plan.withColumn("full", full).withColumn("rest", F.col("budget") - F.col("full") * F.col("supply"))
    plan = store_stage(plan, f"{folder}/budgets")

    placed = rows.join(plan, path).withColumn("at", order(F.col("full"))).withColumn(
        "bucket", F.shiftright("at", BUCKET_SHIFT)
    )
    sums = placed.groupBy(*path, "rest", "bucket").agg(F.sum("n").alias("n"))
    running = F.sum("n").over(Window.partitionBy(*path).orderBy("bucket"))
    crossed = sums.withColumn("sum", running).where(F.col("sum") > F.col("rest")).groupBy(*path).agg(
        F.min_by(F.struct("bucket", (F.col("rest") - F.col("sum") + F.col("n")).alias("left")), "bucket").alias("x")
    ).select(*path, "x.bucket", "x.left")
    last = placed.join(crossed, [*path, "bucket"]).withColumn(
        "sum", F.sum("n").over(Window.partitionBy(*path).orderBy("at"))  # equal places count together
    )
    ends = last.groupBy(*path, "bucket").agg(F.max(F.when(F.col("sum") <= F.col("left"), F.col("at"))).alias("end"))
    ends = ends.select(*path, F.coalesce("end", F.shiftleft("bucket", BUCKET_SHIFT) - 1).alias("end"))
    cuts = store_stage(plan.join(ends, path, "left").select(*path, "full", "end"), f"{folder}/cuts")

    kept = df.withColumns(branch | {"_key": F.col(key)}).join(cuts.withColumnsRenamed({"full": "_full", "end": "_end"}), path)
    taken = F.col("_full") + F.coalesce(order(F.col("_full")) <= F.col("_end"), F.lit(False)).cast("int")
    return (
        kept.withColumn("_taken", taken)
        .where("_taken > 0")
        .withColumn(epoch, F.explode(F.sequence(F.lit(1), F.col("_taken"))))
        .select(*[c for c in df.columns if c.lower() != epoch.lower()], epoch)
    )
