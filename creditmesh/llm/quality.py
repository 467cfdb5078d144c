"""Quality rules, line first: drop bad lines, then documents that lose too much text.

Each line is judged alone. It fails as *punctuation* when many of its words end in runs
of marks (``word!!``, ``word$$$``) or when it is a short scrap without an end mark; as
*navigation* when separators such as ``|`` stand between its words; as *boilerplate*
when it is short and holds a stock phrase of page furniture; a long line that mentions one
is prose. The surviving lines form the cleaned
text. A document is rejected when its failed lines hold more than ``max_loss`` of its
characters, or when it fails the base rules: too few words, or too many of its words
inside repeated word triples.

Everything is an expression over the text of one row, so there is no shuffle and no
Python; a hot source or a group of copies costs what its rows cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmesh.llm.columns import BLANKS, bind, blank_words

SYMBOLS = "#*$%&|<>"
#: Stock phrases of page furniture in English, German, French and Spanish, matched without regard to case.
BOILERPLATE = [
    "all rights reserved", "cookie policy", "cookie settings", "we use cookies", "accept cookies", "privacy policy",
    "terms of use", "terms of service", "terms and conditions", "enable javascript", "javascript is disabled",
    "subscribe to our newsletter", "sign up for our newsletter", "powered by wordpress", "skip to content",
    "back to top", "click here to",
    "alle rechte vorbehalten", "datenschutzerklärung", "wir verwenden cookies", "nutzungsbedingungen", "newsletter abonnieren",
    "zum inhalt springen", "nach oben",
    "tous droits réservés", "politique de confidentialité", "nous utilisons des cookies", "conditions d'utilisation",
    "mentions légales", "abonnez-vous à notre newsletter", "haut de page",
    "todos los derechos reservados", "política de privacidad", "utilizamos cookies", "términos y condiciones", "aviso legal",
    "suscríbete a nuestro boletín", "volver arriba",
]
#: Words of the longest line that one of these phrases condemns.
FURNITURE_WORDS = 12
#: Marks that stand between the entries of a menu.
SEPARATORS = "|•·»›"


def _length_without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a window of words found twice or more in the list.

    Windows are compared by a 64-bit hash. When no window repeats, the sort that finds
    the repeated ones is skipped.
    """

    def hashes(ws: Column) -> Column:
        n = F.size(ws) - window
        every = F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(window)]))
        return F.when(n >= 0, every).otherwise(F.array().cast("array<bigint>"))

    def starts(hs: Column) -> Column:
        pairs = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def twice(ps: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(ps, j)["h"] == x["h"], F.lit(False))

            kept = F.filter(ps, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.array_sort(F.transform(kept, lambda x: x["at"]))

        return bind(pairs, twice)

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda a, x: a + x)

    return bind(
        bind(words, hashes),
        lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(
            bind(starts(hs), covered)
        ),
    )


def bad_line(line: Column) -> Column:
    """Whether a line fails the punctuation, navigation or boilerplate rule; blank lines pass."""
    marked = F.regexp_count(line, F.lit(r"[!?#*$%&~=_^]{2,}(?=[\x20\x09-\x0D]|$)"))
    ended = line.rlike(r"[.!?…:;。！？]['\")\]»”’]*\s*$")
    separators = F.char_length(line) - _length_without(line, SEPARATORS)
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))

    def fails(n: Column) -> Column:
        punctuation = (marked * 4 > n) | ((n <= 3) & ~ended)
        return punctuation | bind(separators, lambda s: (s >= 2) & (s * 6 > n)) | ((n <= FURNITURE_WORDS) & boilerplate)

    return (F.btrim(line, F.lit(BLANKS)) != "") & bind(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), fails)


def quality_rules(
    df: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_loss: float = 0.3,
) -> DataFrame:
    """Judge every document and clean its text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    lost_share (double), clean_text, base_failed and kept (boolean); input columns of
    these names are replaced. A null or blank text has no words, fails the base rules
    and has an empty clean text. Repeated rows are judged alike; none is dropped here.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(t, "\n", -1)
    with_word = F.filter(lines, lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    chars = F.char_length(t)
    measured = df.withColumns({
        "_measures": bind(blank_words(t), lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"), repeated_words(ws).alias("n_repeat_words"))),
        "word_chars": _length_without(t, BLANKS).cast("long"),
        "n_symbols": (chars - _length_without(t, SYMBOLS)).cast("long"),
        "n_dup_lines": bind(with_word, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
        "clean_text": F.array_join(F.filter(lines, lambda x: ~bad_line(x)), "\n"),
    })
    n_words, repeated = F.col("_measures.n_words"), F.col("_measures.n_repeat_words")
    lost = F.when(F.col("word_chars") > 0, 1 - _length_without(F.col("clean_text"), BLANKS) / F.col("word_chars"))
    return measured.withColumns({
        "n_words": n_words,
        "n_repeat_words": repeated,
        "lost_share": F.coalesce(lost, F.lit(0.0)),
        "base_failed": (n_words < min_words) | (repeated * 100 > n_words * max_repeated_percent),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_loss)).drop("_measures")
