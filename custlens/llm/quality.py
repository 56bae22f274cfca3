"""Line-first quality rules for documents, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, bind

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
RUN = 8

# A sentence ends in one of these, before closing quotes and brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'\)\]»”’]*$"""
# Menus and table rows: three or more short parts between bars, arrows or bullets.
NAVIGATION = r"(?:^|[|>»•·])(?:[^|>»•·]{0,40}[|>»•·]){3}"
# Phrases of page furniture and notices.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|"
               r"enable javascript|click here|sign up|log in|subscribe to our|licensed under|read more|share this)\b")


def repeated_words(words: Column) -> Column:
    """Number of words in runs of eight words that the text holds twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(ordered, lambda runs: F.array_sort(F.transform(
            F.filter(runs, lambda x, k: F.get(runs, k - 1)["h"].eqNullSafe(x["h"]) | F.get(runs, k + 1)["h"].eqNullSafe(x["h"])), lambda x: x["i"])))
        count = F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                            lambda seen, i: F.struct((seen["n"] + i + RUN - F.greatest(seen["end"], i)).alias("n"), (i + RUN).alias("end")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(count["n"])

    starts = F.sequence(F.lit(0), F.size(words) - RUN)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))
    return F.when(F.size(words) > RUN, bind(hashes, covered)).otherwise(0)


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: it ends a sentence and is neither a menu nor a notice. Blank lines pass."""
    bare = F.trim(line, F.lit(SPACES))
    return (bare == "") | (bare.rlike(SENTENCE_END) & ~bare.rlike(NAVIGATION) & ~bare.rlike(BOILERPLATE))


def clean_by_lines(docs: DataFrame, most_lost: float = 0.5, text: str = "text") -> DataFrame:
    """Remove lines that fail a rule, then reject documents that lose too much of their text.

    A document is kept if it passes the base rules (at least 20 words, at most 30 % of them
    in repeated runs of eight) and its removed lines hold at most ``most_lost`` of its
    characters.

    Returns the rows of ``docs`` with ``cleaned`` (the text without failed lines),
    ``lost`` (share of characters removed), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``; these replace columns
    of the same names. Null counts as empty: no words, not kept. Other columns, nulls and
    repeated rows pass through.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, SPACE_RUN), lambda w: w != "")
    by_words = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("again")))

    def of_lines(lines: Column) -> Column:
        filled = F.filter(lines, lambda x: F.trim(x, F.lit(SPACES)) != "")
        return F.struct(bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"),
                        F.array_join(F.filter(lines, line_passes), "\n").alias("kept"))

    measured = F.struct(by_words.alias("words"), bind(F.split(value, "\n"), of_lines).alias("lines"),
                        F.length(F.regexp_replace(value, SPACE_RUN, "")).cast("long").alias("chars"),
                        F.regexp_count(value, F.lit(SYMBOL)).cast("long").alias("symbols"), F.length(value).alias("size"))

    def results(m: Column) -> Column:
        n, again = m["words"]["n"], m["words"]["again"]
        lost = F.when(m["size"] > 0, 1 - F.length(m["lines"]["kept"]) / m["size"]).otherwise(0.0)
        failed = (n < 20) | (100 * again > 30 * n)
        return F.struct(m["lines"]["kept"].alias("cleaned"), lost.alias("lost"), n.alias("n_words"), m["chars"].alias("word_chars"),
                        m["symbols"].alias("n_symbols"), m["lines"]["again"].alias("n_dup_lines"), again.alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & (lost <= most_lost)).alias("kept"))

    names = ("cleaned", "lost", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return docs.select(*others, F.inline(F.array(bind(measured, results))))
