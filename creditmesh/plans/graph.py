"""Jobs for borrower risk segments and the call graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import graph
from creditmesh.plans import sql_fragments as _q
from creditmesh.sources.stages import replace_table, table_path, write_text
from creditmesh.sources.tables import TableSet

log = logging.getLogger("creditmesh")

SEGMENTS = ["never_borrowed", "white", "grey", "black"]


def risk_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Segment every approved borrower phone; the table is partitioned by segment,
    so each segment's phone list is its own folder."""
    seg = graph.risk_segments(TableSet(spark, root).borrowers, as_of)
    return replace_table(seg, "risk_segments", out, partition_by=["segment"]).select(
        "phone", "first_loan_ts", "max_overdue", "segment"
    )


def call_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed caller-to-callee edges of the call graph from all call logs."""
    return graph.call_edges(TableSet(spark, root).call_logs)


def approved_call_subgraph(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Edges between approved, well-formed phones; logs their count and exports them as text."""
    t = TableSet(spark, root)
    sub = graph.approved_subgraph(graph.call_edges(t.call_logs), graph.risk_segments(t.borrowers, as_of))
    stored = replace_table(sub, "approved_call_subgraph", out)
    log.info("approved call subgraph: %d edges", stored.count())
    write_text(stored, table_path(spark, "approved_call_subgraph_text", out))
    return stored


def weighted_call_edges(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Call counts and mean call length of pairs called more than once by approved phones."""
    t = TableSet(spark, root)
    return graph.weighted_edges(t.call_logs, graph.risk_segments(t.borrowers, as_of))


def call_graph_pagerank(spark: SparkSession, root: str, tol: float = 1e-4, max_iter: int = 200) -> DataFrame:
    """PageRank of every phone in the directed call graph, iterated to convergence."""
    return graph.pagerank(graph.call_edges(TableSet(spark, root).call_logs), tol=tol, max_iter=max_iter)


def call_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected components of the call graph; logs the number of components."""
    comps = graph.strong_components(graph.call_edges(TableSet(spark, root).call_logs)).checkpoint()
    log.info("call graph: %d strong components", comps.select("component").distinct().count())
    return comps


def segment_pagerank_top(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """The ``top`` highest-ranked call-graph phones within each risk segment."""
    t = TableSet(spark, root)
    ranks = graph.pagerank(graph.call_edges(t.call_logs))
    seg = graph.risk_segments(t.borrowers, as_of).select("phone", "segment")
    w = Window.partitionBy("segment").orderBy(F.desc("rank"), F.asc("phone"))
    ranked = ranks.join(seg, "phone").withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= top).select("segment", "position", "phone", "rank")


def component_risk_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per component of two or more phones: size and member counts per risk segment."""
    t = TableSet(spark, root)
    comps = graph.strong_components(graph.call_edges(t.call_logs)).where(F.col("size") >= 2)
    seg = graph.risk_segments(t.borrowers, as_of).select("phone", "segment")
    members = comps.join(seg, "phone", "left")
    counts = [F.count_if(F.col("segment") == s).alias(s) for s in ["black", "grey", "white", "never_borrowed"]]
    return members.groupBy("component").agg(
        F.first("size").alias("size"), *counts, F.count_if(F.col("segment").isNull()).alias("unsegmented")
    )


def approx_phone_degree(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Sketched distinct callers and callees of every phone, without de-duplicating edges.

    Sketches merge map-side, so a hub number costs one sketch per task. A sketch holds
    small sets as lists, so low degrees are all but exact.
    """
    from creditmesh.functions import loose_valid

    rows = graph.oriented_calls(TableSet(spark, root).call_logs).where(loose_valid("src") & loose_valid("dst"))
    indeg = rows.groupBy(F.col("dst").alias("phone")).agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).alias("in_degree"))
    outdeg = rows.groupBy(F.col("src").alias("phone")).agg(F.hll_sketch_estimate(F.hll_sketch_agg("dst", lg_k)).alias("out_degree"))
    both = indeg.join(outdeg, "phone", "full")
    return both.select(
        "phone",
        F.coalesce("in_degree", F.lit(0)).cast("double").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("double").alias("out_degree"),
    )


# DuckDB SQL over the raw tables (as views) restating what each job returns; the tests compare each job with it.
RISK_SEGMENTS_SQL = _q.with_(_q.SEGMENTS) + "SELECT phone, first_loan_ts, max_overdue, segment FROM seg"
CALL_EDGES_SQL = _q.with_(_q.EDGES) + "SELECT src, dst FROM edges"
APPROVED_CALL_SUBGRAPH_SQL = _q.with_(_q.EDGES, _q.SEGMENTS) + f"""
SELECT src, dst FROM edges WHERE {_q.digits('src')} AND {_q.digits('dst')}
  AND src IN (SELECT phone FROM seg) AND dst IN (SELECT phone FROM seg)"""
WEIGHTED_CALL_EDGES_SQL = _q.with_(_q.EDGES, _q.SEGMENTS) + f"""
SELECT src, dst, count(*) AS calls,
  {_q.ratio("sum(coalesce(CASE WHEN regexp_full_match(duration, '[0-9]+') THEN try_cast(duration AS BIGINT) END, 0))",
            'count(*)', 2)} AS avg_secs
FROM oriented WHERE holder IN (SELECT phone FROM seg) AND {_q.digits('src')} AND {_q.digits('dst')}
GROUP BY src, dst HAVING count(*) > 1"""
