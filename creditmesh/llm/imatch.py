"""I-Match fingerprints: hashes of a document's terms within randomised lexicon subsets.

Terms are numbered by a hash. The lexicon holds the terms whose document frequency lies in
a band: common words say nothing about a document, and rare ones are often misspelt. A
document's distinct terms within the lexicon are sorted, divided among 256 randomised
subsets, and hashed subset by subset. An edit changes only the subsets that hold a
changed term, so the share of equal hashes measures likeness.

Document frequencies are counted over the whole corpus in ``2**LEXICON_BITS`` places, so
the lexicon is a bit map of 128 KB whatever the corpus, and is broadcast. Fingerprints are then
expressions over one row's text: no shuffle, however often a text or a word occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmesh.llm.columns import bind
from creditmesh.sources.stages import run_folder, store_stage

LEXICON_BITS = 20
#: Hexadecimal digits of an entry: two for the subset, four for the hash of its terms.
ENTRY = 6


def term_numbers(text: Column) -> Column:
    """The distinct terms of a text, lower-case runs of letters and digits, as 32-bit numbers."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.hash(w)))


def _place(number: Column) -> Column:
    return number.bitwiseAND(F.lit((1 << LEXICON_BITS) - 1))


def lexicon(df: DataFrame, text: str = "text", min_share: float = 0.001, max_share: float = 0.2) -> DataFrame:
    """The terms that occur in ``min_share`` to ``max_share`` of all documents, as one row ``lexicon``.

    The row is a bit map in 64-bit parts. In a small corpus a term still needs two
    documents. ``min_share`` must stay well above the share of documents that rare terms
    falling on one place add up to: mean terms of a document / 2**LEXICON_BITS.
    """
    total = df.agg(F.count(F.lit(1)).alias("total"))
    counts = (
        df.select(F.explode(term_numbers(F.col(text))).alias("number"))
        .groupBy(_place(F.col("number")).alias("place"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    share = F.col("documents") / F.col("total")
    band = counts.where("documents > 1").crossJoin(F.broadcast(total)).where(
        (share >= min_share) & (share <= max_share)
    )
    parts = band.groupBy(F.shiftright("place", 6).cast("long").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits")
    )
    every = df.sparkSession.range(1 << (LEXICON_BITS - 6)).withColumnRenamed("id", "part")
    filled = every.join(parts, "part", "left").select(F.struct("part", F.coalesce("bits", F.lit(0)).alias("bits")).alias("p"))
    row = filled.agg(F.transform(F.array_sort(F.collect_list("p")), lambda p: p["bits"]).alias("lexicon"))
    return store_stage(row, f"{run_folder(df.sparkSession)}/lexicon")


def _digits(value: Column, n: int) -> Column:
    return F.lpad(F.lower(F.hex(F.pmod(F.xxhash64(value), F.lit(16**n)))), n, "0")


def _fingerprint(text: Column, words: Column) -> Column:
    def known(number: Column) -> Column:
        part = F.get(words, F.shiftright(_place(number), 6))
        return F.getbit(part, number.bitwiseAND(F.lit(63))) == 1

    def entries(numbers: Column) -> Column:
        """Numbers are sorted, so those with the same first byte, their subset, are neighbours."""
        def part(n: Column, i: Column) -> Column:
            same = F.coalesce(F.shiftright(F.get(numbers, i - 1), 24) == F.shiftright(n, 24), F.lit(False))
            digits = F.substring(F.concat(F.lit("0000000"), F.hex(n)), -8, 8)
            return F.concat(F.when(same, F.lit(" ")).otherwise(F.lit("\n")), digits)

        groups = F.filter(F.split(F.array_join(F.transform(numbers, part), ""), "\n", -1), lambda g: g != "")
        return F.array_join(F.transform(groups, lambda g: F.concat(F.lower(F.substring(g, 1, 2)), _digits(g, 4))), "")

    found = bind(F.array_sort(F.filter(term_numbers(text), known)), entries)
    return bind(found, lambda f: F.when(f != "", f).otherwise(_digits(F.coalesce(text, F.lit("")), ENTRY)))


def fingerprints(df: DataFrame, words: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps new names to texts.

    A fingerprint is a string of entries, one for each subset in which the text has
    terms: the subset's number and the hash of its sorted terms. ``words`` is the lexicon.
    A text without a term of the lexicon, such as a null or empty one, gets one entry from
    the whole text, so equal texts always have equal fingerprints. Rows are neither dropped
    nor merged; input columns of the new names are replaced.
    """
    joined = df.crossJoin(F.broadcast(words.select(F.col("lexicon").alias("_lexicon"))))
    return joined.withColumns({k: _fingerprint(F.col(t), F.col("_lexicon")) for k, t in texts.items()}).drop("_lexicon")


def likeness(a: str, b: str) -> Column:
    """The share (0 to 1) of equal hashes among the subsets in which either text has terms."""

    def entries(c: str) -> Column:
        n = (F.char_length(c) / ENTRY).cast("int")
        return F.transform(F.sequence(F.lit(1), n), lambda i: F.substr(F.col(c), (i - 1) * ENTRY + 1, F.lit(ENTRY)))

    def share(x: Column) -> Column:
        either = F.array_distinct(F.transform(F.concat(x["a"], x["b"]), lambda e: F.substring(e, 1, 2)))
        return F.size(F.array_intersect(x["a"], x["b"])) / F.size(either)

    return bind(F.struct(entries(a).alias("a"), entries(b).alias("b")), share)
