"""Exact order statistics, interpolated quantiles, quantile bins and ordinal ranks.

Spark's exact ``percentile`` merges every distinct value of a column into one
aggregation buffer, and an unpartitioned window sorts all rows in one task.
Neither survives a column of billions of distinct spend values. The operators
here get the same exact answers from a few small jobs:

* ``order_statistics`` narrows a value bracket around each wanted position with
  the distributed ``percentile_approx`` sketch, counts exactly how many values
  fall below and inside the bracket, and finishes with a window over the
  distinct values of the bracket only (a bounded set, whatever the data size).
* ``exact_quantiles`` interpolates between the two order statistics around
  position ``p (n - 1)``, which is what pandas, DuckDB and ``percentile`` return.
* ``ordinal_rank`` range-partitions rows on their sort key, checkpoints them so
  every later job sees the same partitions, and adds per-partition offsets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import literal_frame
from ..session import checkpoint_dir

GROUP = "_qgroup"
VALUE = "_qvalue"


class NoValuesError(ValueError):
    """A column has no value to take quantiles of."""


class EqualEdgesError(ValueError):
    """Two quantile bin edges are equal, so the bins are not well defined."""


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack numeric columns into (column name, value) rows, skipping nulls and NaN."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(GROUP), F.col(c).cast(T.DoubleType()).alias(VALUE))
        for c in columns]))
    stacked = df.select(pairs.alias("_p")).select("_p.*")
    return stacked.where(F.col(VALUE).isNotNull() & ~F.isnan(F.col(VALUE)))


def group_counts(values: DataFrame) -> dict[str, int]:
    """Number of values per group of a ``long_values`` frame (one small job)."""
    return {r[GROUP]: int(r["n"])
            for r in values.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n")).collect()}


def _in_bracket(g: str, lo: float | None, hi: float | None) -> Column:
    cond = F.col(GROUP) == F.lit(g)
    if lo is not None:
        cond = cond & (F.col(VALUE) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(VALUE) <= F.lit(hi))
    return cond


def order_statistics(values: DataFrame, wanted: dict[str, Iterable[int]],
                     counts: dict[str, int], *, accuracy: int = 10_000,
                     finish_rows: int = 200_000, max_rounds: int = 12
                     ) -> dict[tuple[str, int], float]:
    """Values at 0-based ascending positions, per group of a ``long_values`` frame.

    ``wanted`` maps a group to the positions needed and ``counts`` gives each
    group's number of values. Returns ``{(group, position): value}``.

    Each bracket of candidate values starts as the whole group. While a bracket
    holds more than ``finish_rows`` values of many distinct kinds, one job asks
    the approximate-percentile sketch (rank error below ``count / accuracy``)
    for values a safe margin either side of the position, and a second job
    counts exactly how many values lie below and inside the new bracket. A
    bracket whose count fails to contain the position is widened and retried.
    The last job joins each value to the (few, broadcast) brackets that contain
    it, collapses equal values with their multiplicity and runs a window over
    each bracket's distinct values to read off the wanted positions.
    """
    values = values.select(GROUP, VALUE)
    targets: list[dict] = []
    for g, ks in wanted.items():
        n = counts.get(g, 0)
        for k in sorted(set(int(k) for k in ks)):
            if not 0 <= k < n:
                raise ValueError(f"position {k} outside 0..{n - 1} for {g}")
            targets.append({"g": g, "k": k, "lo": None, "hi": None, "offset": 0,
                            "count": n, "distinct": n, "margin": 2.0})
    if not targets:
        return {}

    for _ in range(max_rounds):
        todo = [t for t in targets
                if t["count"] > finish_rows and t["distinct"] > finish_rows // 2
                and not (t["lo"] is not None and t["lo"] == t["hi"])]
        if not todo:
            break
        # One sketch per distinct bracket, asked for every fraction its targets need.
        brackets: dict[tuple, list[dict]] = {}
        for t in todo:
            brackets.setdefault((t["g"], t["lo"], t["hi"]), []).append(t)
        exprs, plan = [], []
        for i, ((g, lo, hi), ts) in enumerate(brackets.items()):
            fracs = []
            for t in ts:
                j = t["k"] - t["offset"]
                delta = t["margin"] * t["count"] / accuracy + 2
                fracs += [max(0.0, (j - delta) / t["count"]),
                          min(1.0, (j + 1 + delta) / t["count"])]
            exprs.append(F.percentile_approx(
                F.when(_in_bracket(g, lo, hi), F.col(VALUE)),
                F.array(*[F.lit(f) for f in fracs]), accuracy).alias(f"b{i}"))
            plan.append(ts)
        row = values.agg(*exprs).first()
        proposals = []
        for i, ts in enumerate(plan):
            got = row[f"b{i}"]
            for m, t in enumerate(ts):
                proposals.append((t, got[2 * m], got[2 * m + 1]))
        # Exact counts below and inside each proposed bracket.
        cexprs = []
        for m, (t, lo, hi) in enumerate(proposals):
            parent = _in_bracket(t["g"], t["lo"], t["hi"])
            cexprs += [F.count_if(parent & (F.col(VALUE) < F.lit(lo))).alias(f"below{m}"),
                       F.count_if(_in_bracket(t["g"], lo, hi)).alias(f"inside{m}"),
                       F.approx_count_distinct(F.when(_in_bracket(t["g"], lo, hi),
                                                      F.col(VALUE))).alias(f"distinct{m}")]
        crow = values.agg(*cexprs).first()
        for m, (t, lo, hi) in enumerate(proposals):
            offset = t["offset"] + int(crow[f"below{m}"])
            inside = int(crow[f"inside{m}"])
            if offset <= t["k"] < offset + inside:
                t.update(lo=lo, hi=hi, offset=offset, count=inside,
                         distinct=int(crow[f"distinct{m}"]))
            else:
                t["margin"] *= 4
    else:
        raise RuntimeError("order statistics did not narrow within the round limit")

    found = finish_positions(values, [(t["g"], t["k"], t["lo"], t["hi"]) for t in targets])
    out = {}
    for i, t in enumerate(targets):
        if i not in found:
            raise RuntimeError(f"position {t['k']} of {t['g']} not found")
        out[(t["g"], t["k"])] = found[i]
    return out


def finish_positions(values: DataFrame, targets: list[tuple]) -> dict[int, float]:
    """Exact values at absolute positions from brackets that should contain them.

    ``targets`` holds ``(group, position, lo, hi)``; ``None`` bounds are open. Every
    value up to ``hi`` joins its group's (few, broadcast) brackets; values below
    ``lo`` collapse into one null-keyed count per bracket before the shuffle, so the
    window that accumulates counts only sorts the distinct values inside the
    bracket. Returns ``{target index: value}``; a target whose bracket missed its
    position is absent.
    """
    spark = values.sparkSession
    bracket_ids: dict[tuple, int] = {}
    for g, _, lo, hi in targets:
        bracket_ids.setdefault((g, lo, hi), len(bracket_ids))
    brackets_df = literal_frame(
        spark, [(b, g, lo, hi) for (g, lo, hi), b in bracket_ids.items()],
        "bid int, g string, lo double, hi double")
    targets_df = literal_frame(
        spark, [(bracket_ids[(g, lo, hi)], i, int(k)) for i, (g, k, lo, hi) in enumerate(targets)],
        "bid int, tid int, k long")
    cond = ((F.col(GROUP) == F.col("g"))
            & (F.col("hi").isNull() | (F.col(VALUE) <= F.col("hi"))))
    inside = F.col("lo").isNull() | (F.col(VALUE) >= F.col("lo"))
    keyed = (values.join(F.broadcast(brackets_df), cond)
             .select("bid", F.when(inside, F.col(VALUE)).alias("_v")))
    distinct = keyed.groupBy("bid", "_v").agg(F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy("bid").orderBy(F.col("_v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = distinct.withColumn("cum", F.sum("c").over(w))
    picked = (cum.join(F.broadcast(targets_df), "bid")
              .where(F.col("_v").isNotNull() & (F.col("cum") - F.col("c") <= F.col("k"))
                     & (F.col("k") < F.col("cum")))
              .select("tid", "_v").collect())
    return {int(r["tid"]): float(r["_v"]) for r in picked}


def interpolation_positions(n: int, p: float) -> tuple[int, int, float]:
    """Lower and upper 0-based positions around ``p (n - 1)`` and the fraction between.

    ``p`` is taken as the simple fraction it stands for, so that 0.7 of 90 is exactly 63.
    """
    share = Fraction(p).limit_denominator(1_000_000)
    lo, rest = divmod(share.numerator * (n - 1), share.denominator)
    return lo, lo + (rest > 0), rest / share.denominator


def interpolate(lo_value: float, hi_value: float, frac: float) -> float:
    """Linear interpolation ``lo + frac (hi - lo)``; exact when the two values agree."""
    if frac == 0 or lo_value == hi_value:
        return lo_value
    return lo_value + frac * (hi_value - lo_value)


def _clean(c: str) -> Column:
    x = F.col(c).cast(T.DoubleType())
    return F.when(~F.isnan(x), x)


def sketch_positions(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int
                     ) -> tuple[dict[str, int], dict[str, list[float]]]:
    """One job: values per column and sketch values a margin either side of each ``p``."""
    margin = 3.0 / accuracy
    fracs = []
    for p in probs:
        fracs += [max(0.0, p - margin), min(1.0, p + margin)]
    frac_array = F.array(*[F.lit(f) for f in fracs])
    row = df.agg(*[e for i, c in enumerate(columns) for e in (
        F.count(_clean(c)).alias(f"n{i}"),
        F.percentile_approx(_clean(c), frac_array, accuracy).alias(f"q{i}"))]).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}
    sketch = {c: list(row[f"q{i}"]) for i, c in enumerate(columns) if row[f"q{i}"] is not None}
    return counts, sketch


def finish_columns(df: DataFrame, targets: list[tuple]) -> dict[int, float]:
    """Exact values at absolute positions of columns of ``df`` from brackets around them.

    ``targets`` holds ``(column, position, lo, hi)``. Only values inside a bracket
    are emitted as rows; the values below each bracket are counted by one
    aggregate in the same job. A window over each bracket's distinct values,
    the below-count first, then reads off the positions. Returns
    ``{target index: value}``; a target whose bracket missed is absent.
    """
    spark = df.sparkSession
    bracket_ids: dict[tuple, int] = {}
    for c, _, lo, hi in targets:
        bracket_ids.setdefault((c, lo, hi), len(bracket_ids))
    members = F.array(*[
        F.when(_clean(c).between(F.lit(lo), F.lit(hi)),
               F.struct(F.lit(b).alias("bid"), _clean(c).alias("_v")))
        for (c, lo, hi), b in bracket_ids.items()])
    inside = (df.select(F.explode(members).alias("_m")).where(F.col("_m").isNotNull())
              .select("_m.bid", "_m._v", F.lit(1).cast(T.LongType()).alias("c")))
    below_counts = df.agg(*[F.count_if(_clean(c) < F.lit(lo)).alias(f"b{b}")
                            for (c, lo, hi), b in bracket_ids.items()])
    below = below_counts.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("bid"), F.lit(None).cast(T.DoubleType()).alias("_v"),
                 F.col(f"b{b}").cast(T.LongType()).alias("c"))
        for b in bracket_ids.values()])))
    distinct = inside.unionByName(below).groupBy("bid", "_v").agg(F.sum("c").alias("c"))
    targets_df = literal_frame(
        spark, [(bracket_ids[(c, lo, hi)], i, int(k)) for i, (c, k, lo, hi) in enumerate(targets)],
        "bid int, tid int, k long")
    w = (Window.partitionBy("bid").orderBy(F.col("_v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = distinct.withColumn("cum", F.sum("c").over(w))
    picked = (cum.join(F.broadcast(targets_df), "bid")
              .where(F.col("_v").isNotNull() & (F.col("cum") - F.col("c") <= F.col("k"))
                     & (F.col("k") < F.col("cum")))
              .select("tid", "_v").collect())
    return {int(r["tid"]): float(r["_v"]) for r in picked}


def values_at_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], *,
                        accuracy: int = 2_000, finish_rows: int = 200_000, **kwargs
                        ) -> tuple[dict[tuple[str, int], float], dict[str, int]]:
    """The values on either side of each quantile of several columns; nulls and NaN skipped.

    Returns ``({(column, 0-based ascending position): value}, {column: count})``. The first job counts the values and brackets each wanted
    position with the sketch; the second reads the exact values from the
    brackets. Columns too large for one bracket window, or a bracket that
    missed, go through the narrowing loop of ``order_statistics``.
    """
    counts, sketch = sketch_positions(df, columns, probs, accuracy)
    targets, keys = [], []
    slow: dict[str, set[int]] = {}
    for c in columns:
        n = counts.get(c, 0)
        if n == 0:
            continue
        small = 6.0 * n / accuracy + 2 <= finish_rows
        for i, p in enumerate(probs):
            lo, hi, _ = interpolation_positions(n, p)
            for k in {lo, hi}:
                if small:
                    targets.append((c, k, sketch[c][2 * i], sketch[c][2 * i + 1]))
                    keys.append((c, k))
                else:
                    slow.setdefault(c, set()).add(k)
    stats: dict[tuple[str, int], float] = {}
    if targets:
        found = finish_columns(df, targets)
        for i, key in enumerate(keys):
            if i in found:
                stats[key] = found[i]
            else:
                slow.setdefault(key[0], set()).add(key[1])
    if slow:
        stats.update(order_statistics(long_values(df, list(slow)), slow, counts,
                                      accuracy=accuracy, finish_rows=finish_rows, **kwargs))
    return stats, counts


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], **kwargs
                    ) -> tuple[dict[tuple[str, float], float | None], dict[str, int]]:
    """Linearly interpolated quantiles of several columns; nulls and NaN skipped.

    Returns ``({(column, p): value}, {column: count})``; a column without values gives ``None``.
    """
    stats, counts = values_at_quantiles(df, columns, probs, **kwargs)
    return interpolated(stats, counts, columns, probs), counts


def interpolated(stats: dict[tuple[str, int], float], counts: dict[str, int], columns: Sequence[str],
                 probs: Sequence[float]) -> dict[tuple[str, float], float | None]:
    """Quantiles from the values around them, as ``values_at_quantiles`` gives them."""
    out: dict[tuple[str, float], float | None] = {}
    for c in columns:
        n = counts.get(c, 0)
        for p in probs:
            if n == 0:
                out[(c, p)] = None
                continue
            lo, hi, frac = interpolation_positions(n, p)
            out[(c, p)] = interpolate(stats[(c, lo)], stats[(c, hi)], frac)
    return out


TEXT_BYTES = 6  # bytes of text that a double holds exactly


def _text_number(text: str, chunk: int) -> Column:
    """Six bytes of a text as a number that sorts as they do; missing bytes count as 0."""
    held = F.substring(F.encode(F.col(text), "utf-8"), chunk * TEXT_BYTES + 1, TEXT_BYTES)
    return F.conv(F.rpad(F.hex(held), 2 * TEXT_BYTES, "0"), 16, 10).cast(T.DoubleType())


def texts_within_ties(df: DataFrame, number: str, text: str, wanted: Sequence[tuple[int, float]], *,
                      last_rows: int = 100_000, **kwargs) -> list[str]:
    """The text at each 0-based position in ascending order of (number, text).

    ``wanted`` holds (position, the number there). The rows that tie on that number are
    narrowed by the text, six bytes at a time, as ``order_statistics`` narrows numbers; at
    most ``last_rows`` texts of each tie are sorted in the end. Rows with a null are left out.
    """
    df = df.where(F.col(number).isNotNull() & F.col(text).isNotNull())
    tied = [F.col(number) == F.lit(v) for _, v in wanted]

    def sizes(before: list[Column], within: list[Column]) -> list[tuple[int, int]]:
        row = df.agg(*[F.count_if(c).alias(f"b{i}") for i, c in enumerate(before)], *[F.count_if(c).alias(f"w{i}") for i, c in enumerate(within)],
                     F.max(F.octet_length(text)).alias("longest")).first()
        nonlocal longest
        longest = row["longest"] or 0
        return [(row[f"b{i}"], row[f"w{i}"]) for i in range(len(before))]

    longest = 0
    held = sizes([F.col(number) < F.lit(v) for _, v in wanted], tied)
    left, count = [k - b for (k, _), (b, _) in zip(wanted, held)], [w for _, w in held]
    chunk = 0
    while max(count, default=0) > last_rows and chunk * TEXT_BYTES < longest:
        value = _text_number(text, chunk)
        large = [i for i, n in enumerate(count) if n > last_rows]
        member = F.explode(F.array(*[F.when(tied[i], F.struct(F.lit(str(i)).alias(GROUP), value.alias(VALUE))) for i in large])).alias("m")
        values = df.select(member).where("m is not null").select("m.*")
        found = order_statistics(values, {str(i): [left[i]] for i in large}, {str(i): count[i] for i in large}, **kwargs)
        at = {i: F.lit(found[(str(i), left[i])]) for i in large}
        for i, (b, w) in zip(large, sizes([tied[i] & (value < at[i]) for i in large], [tied[i] & (value == at[i]) for i in large])):
            left[i], count[i], tied[i] = left[i] - b, w, tied[i] & (value == at[i])
        chunk += 1
    row = df.agg(*[F.sort_array(F.collect_list(F.when(c, F.col(text))))[F.lit(k)].alias(f"t{i}") for i, (c, k) in enumerate(zip(tied, left))]).first()
    return list(row)


def quantile_edges(df: DataFrame, column: str, bins: int, *,
                   allow_equal: bool = False, **kwargs) -> list[float]:
    """The ``bins - 1`` interpolated cut points of equal-frequency bins of a column."""
    probs = [j / bins for j in range(1, bins)]
    q, counts = exact_quantiles(df, [column], probs, **kwargs)
    if counts.get(column, 0) == 0:
        raise NoValuesError(f"no values in {column} to bin")
    edges = [q[(column, p)] for p in probs]
    check_edges(edges, column, allow_equal)
    return edges


def check_edges(edges: Sequence[float], name: str, allow_equal: bool = False) -> None:
    """Fail when two consecutive edges are equal (bins would be ambiguous)."""
    if allow_equal:
        return
    for a, b in zip(edges, edges[1:]):
        if a == b:
            raise EqualEdgesError(f"bin edges of {name} are not unique: {list(edges)}")


def bin_by_edges(column: str | Column, edges: Sequence[float]) -> Column:
    """1 plus the number of edges strictly below the value; null stays null.

    Bins are right-closed and the lowest includes the minimum, as in ``qcut``.
    """
    c = F.col(column) if isinstance(column, str) else column
    count = sum((F.when(c > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(c.isNull(), F.lit(None)).otherwise(1 + count).cast(T.IntegerType())


def ordinal_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ascending order of ``order_by`` (a unique key).

    Rows are range-partitioned on the key (Spark samples the splitters), sorted
    within partitions and checkpointed to the shared checkpoint folder so that
    the offset job and the final projection read identical partitions, even if
    an executor is lost in between. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    sizes = {int(r["_pid"]): int(r["n"]) for r in
             ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if not offsets:
        return ranged.drop("_pid", "_pos").withColumn(rank_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                          F.col("_pid") + 1)
    within = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.withColumn(rank_col, offset + within + 1)
            .drop("_pid", "_pos"))


def approx_quantiles_of(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                        rank_error: float = 0.001) -> dict[str, list[float | None]]:
    """Quantiles of several columns from Spark's mergeable sketch, in one pass over the rows.

    Each lies within ``rank_error n`` ranks; a column without values gives ``None``.
    """
    accuracy = max(1, int(math.ceil(2.0 / rank_error)))
    fractions = F.array(*[F.lit(p) for p in probs])
    row = df.agg(*[F.percentile_approx(_clean(c), fractions, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    return {c: list(q) if q is not None else [None] * len(probs) for c, q in zip(columns, row)}


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     rank_error: float = 0.001) -> list[float | None]:
    """``approx_quantiles_of`` a single column."""
    return approx_quantiles_of(df, [column], probs, rank_error)[column]
