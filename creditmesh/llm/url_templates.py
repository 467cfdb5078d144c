"""URL filtering by rules and by a tree of path templates with labelled purity.

A host's paths form a tree of segments. Segments that vary, such as numbers, become the
wildcard ``*``. On each level, branches whose share of bad pages does not differ
significantly from that of their siblings are merged into the wildcard too; what
remains are the branches that labels tell apart. A template is rejected when its smoothed
purity, the share of good pages with a prior of the whole corpus, is too low.

The tree is learnt from counts per template, so a host with a third of all pages is a few
rows. Only branches that stand apart are stored, and pages are matched to them level by
level. Everything is a DataFrame expression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmesh.sources.stages import run_folder, store_stage


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths of a host and its subdomains that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a URL; both are empty without ``://``. A-Z of a host are lower-cased."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase) if part == 1 else found


def first_rule(rules: list[Rule], host: Column, path: Column, what: str) -> Column:
    """The ``name`` or ``verdict`` of the longest rule that fits, else null."""
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(r.fits(host, path), F.lit(getattr(r, what))) for r in longest
    ])


def _segments(path: Column) -> Column:
    parts = F.filter(F.split(path, "/", -1), lambda s: s != "")
    variable = r"[0-9]|^.{25,}$"
    return F.transform(parts, lambda s: F.when(s.rlike(variable), F.lit("*")).otherwise(s))


def _grow(df: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """Extend each row's ``template`` by its segment at ``level``, or by the wildcard."""
    segment = F.get("segments", F.lit(level))
    known = branches.withColumnsRenamed({"host": "_host", "template": "_template", "segment": "_segment"})
    on = (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")) & (segment == F.col("_segment"))
    step = F.when(segment.isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("_segment", F.lit("*"))))
    return df.join(known, on, "left").withColumn("template", F.concat("template", step)).drop(*known.columns)


def _place(df: DataFrame, levels: dict[int, DataFrame], depth: int) -> DataFrame:
    """Add each row's ``template``, down to ``depth``. Levels without branches are wildcards and need no join."""

    def wildcards(first: int, end: int) -> Column:
        return F.concat("template", F.repeat(F.lit("/*"), F.least(F.size("segments"), F.lit(end)) - first))

    df, done = df.withColumn("template", F.lit("")), 0
    for level, branches in levels.items():
        df, done = _grow(df.withColumn("template", wildcards(done, level)), branches, level), level + 1
    return df.withColumn("template", wildcards(done, depth))


def learn_templates(
    labelled: DataFrame, prior_pages: float = 20.0, least_purity: float = 0.5, z_apart: float = 2.58
) -> tuple[dict[int, DataFrame], int, DataFrame]:
    """Learn from ``labelled`` pages (url, bad) which branches stand apart and which templates to reject.

    Returns the branches (host, template, segment) of each level that has any, the length
    of the longest labelled path, and the templates (host, template, purity, rejected).
    Rows without a label are ignored.

    The tree grows over whole paths. A level goes on only with templates that labels can
    still divide: those with good and bad pages, and at least ``z_apart ** 2`` of them, as
    the test statistic of n pages never exceeds the square root of n.
    """
    folder = run_folder(labelled.sparkSession)
    url = F.col("url")
    pages = labelled.where("bad is not null").select(
        url_part(url, 1).alias("host"), _segments(url_part(url, 2)).alias("segments"), F.col("bad").cast("int").alias("bad")
    )
    counts = pages.groupBy("host", "segments").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    paths = store_stage(counts, f"{folder}/paths")
    depth = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    tree = paths.withColumn("template", F.lit(""))
    levels = {}
    for level in range(depth):
        parent = tree.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.max(F.size("segments")).alias("longest")
        ).where((F.col("longest") > level) & (F.col("all_n") >= z_apart**2)).where("all_bad > 0 and all_bad < all_n")
        tree = store_stage(tree.join(parent.drop("longest"), ["host", "template"]), f"{folder}/open-{level}")
        if tree.isEmpty():
            break
        segment = F.get("segments", F.lit(level)).alias("segment")
        child = tree.groupBy("host", "template", segment, "all_n", "all_bad").agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")
        )
        others = F.col("all_n") - F.col("n")
        share = F.col("all_bad") / F.col("all_n")
        apart = F.col("bad") / F.col("n") - (F.col("all_bad") - F.col("bad")) / others
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / others))
        distinct = child.where("segment is not null and segment != '*' and all_n > n").where(F.abs(apart) > z_apart * error)
        branches = store_stage(distinct.select("host", "template", "segment"), f"{folder}/branches-{level}")
        if not branches.isEmpty():
            levels[level] = branches
        tree = _grow(tree.drop("all_n", "all_bad"), branches, level)
    tree = _place(paths, levels, depth)
    prior = tree.agg((1 - F.sum("bad") / F.sum("n")).alias("prior"))
    purity = (F.col("n") - F.col("bad") + F.lit(prior_pages) * F.col("prior")) / (F.col("n") + F.lit(prior_pages))
    templates = (
        tree.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .crossJoin(F.broadcast(prior))
        .select("host", "template", purity.alias("purity"))
        .withColumn("rejected", F.col("purity") < least_purity)
    )
    return levels, depth, store_stage(templates, f"{folder}/templates")


def judge_urls(df: DataFrame, labelled: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule, template, purity and verdict (allow or block) to every row.

    The longest rule that fits decides; without one, pages of a rejected template are
    blocked. Templates without labelled pages are allowed; what lies deeper than the longest
    labelled path belongs to its last level. A null URL, or one without
    ``://``, has an empty host and path. Input columns of these names are replaced.
    """
    made = {"host", "path", "rule", "template", "purity", "verdict", "segments", "rejected"}
    rest = [c for c in df.columns if c.lower() not in made]
    parts = df.withColumns({"_h": url_part(F.col(url), 1), "_p": url_part(F.col(url), 2)}).select(
        *rest, F.col("_h").alias("host"), F.col("_p").alias("path")
    )
    levels, depth, templates = learn_templates(labelled)
    placed = _place(parts.withColumn("segments", _segments(F.col("path"))), levels, depth)
    host, path = F.col("host"), F.col("path")
    learnt = F.when(F.coalesce("rejected", F.lit(False)), "block").otherwise("allow")
    return placed.join(templates, ["host", "template"], "left").select(
        *rest, "host", "path", first_rule(rules, host, path, "name").alias("rule"), "template", "purity",
        F.coalesce(first_rule(rules, host, path, "verdict"), learnt).alias("verdict"),
    )
