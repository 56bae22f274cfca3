"""Mixing sources to target weights by systematic sampling, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import free_names, word_count

CLASSES_PER_DOUBLING = 16
SHARES = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source, from one row per source with its total ``size``.

    Sources in code-point order, null last, take the weights in turn. They divide
    ``share`` times all words by weight, but none gets over ``most`` times its own
    words; what is over goes to the others by weight. In ascending order of
    ``most * size / weight``, a source is full exactly if what the sources before it
    leave, divided by the weight from here on, reaches that ratio.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    listed = sizes.select("source", "size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
                          (F.col("size") * float(most)).alias("limit"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    placed = (listed.withColumn("total", F.sum("size").over(everything) * float(share))
              .withColumn("full", left / F.sum("weight").over(onwards) >= F.col("limit") / F.col("weight")))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return placed.select("source", F.col("size").alias("source_size"),
                         F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / weight).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how often each document enters a mix whose sources meet their target sizes.

    Every document of a source is expected ``target / source_size`` times. The
    documents stand in a fixed order; the expected copies are summed along it, one
    random offset per source is added, and a document enters once for each whole
    number that the sum crosses at it. The order runs by size, so that the words taken
    stay within about the size of one document of the target.

    A source may hold any share of the rows: its documents are numbered in parts (a
    narrow range of sizes and a share of the keys), and only the parts' counts are
    summed over the whole source.

    Returns the rows of ``docs`` with ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (= copies * size); these replace columns of the same names. Null and
    empty texts have size 0, a null source is a source of its own, null keys and
    repeated rows count like any other row, and an empty table gives an empty result.
    """
    results = ("size", "source_size", "target", "copies", "taken")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in results or c in (key, text, source)])
    size, named, part, place = free_names(docs, "mix_size", "mix_source", "mix_part", "mix_place")
    source_key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.withColumns({size: word_count(F.col(text)), named: source_key})
    sized = sized.withColumn(part, F.floor(F.log2(F.col(size) + 1.0) * CLASSES_PER_DOUBLING) * SHARES
                             + F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SHARES)))
    parts = sized.groupBy(named, part).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("size"))
    before = Window.partitionBy(named).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(named).agg(F.sum("size").alias("size"))
    targets = source_targets(totals.withColumn("source", F.when(F.col(named) != "", F.expr(f"substring({named}, 2)"))), weights, share, most)
    targets = targets.withColumn(named, F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    starts = (parts.select(named, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
              .join(targets, named))
    in_part = Window.partitionBy(named, part).orderBy(size, key)
    numbered = sized.withColumn(place, F.row_number().over(in_part)).join(starts, [named, part])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(named)), F.lit(1 << 30)) / float(1 << 30)
    last = F.col("before") + F.col(place)
    copies = F.floor(rate * last + offset) - F.floor(rate * (last - 1) + offset)
    return numbered.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(size).alias("size"), "source_size", "target",
                           copies.alias("copies"), (copies * F.col(size)).alias("taken"))
