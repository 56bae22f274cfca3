"""Finding and redacting personal data: format rules plus boosted trees, in DataFrame functions only.

Four kinds have rules that can be checked. High-recall generators propose further spans;
boosted trees, fitted to tell the spans that rules confirm from the rest, score them by format
and context, and a calibrated threshold selects those that are redacted too.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind

# Each pattern matches leftmost and longest. Possessive repeats and the look behind keep the
# time in proportion to the text: a run of characters is tried from its start only.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda v: F.lit(True)),
    "ip": (IP, lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
    "card": (CARD, lambda v: F.length(digits(v)).between(12, 19) & F.call_function("luhn_check", digits(v))),
    "phone": (PHONE, lambda v: F.length(digits(v)).between(9, 15)),
}
OTHER = "other"

# Proposals: words with a digit or an at sign, and groups of digits.
PROPOSALS = (r"""(?:\G|(?<=[\s"'<>,;=]))[^\s"'<>,;=0-9@]*+[0-9@][^\s"'<>,;=]*+""", r"(?:\G|(?<![0-9]))\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
# Values that a name before them marks as secret.
SECRET = r"""(?i)(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?$"""


def located(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value, before), in code points; before: up to 24 characters."""
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")

    def place(pieces: Column) -> Column:
        def add(seen: Column, pair: Column) -> Column:
            start = seen["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            item = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("before"))
            return F.struct(end.alias("at"), F.concat(seen["found"], F.array(item)).alias("found"))

        return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), add)["found"]

    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x: x["value"].isNotNull())
    return F.when(text.rlike(pattern), place(pairs)).otherwise(empty)


def rule_spans(text: Column) -> Column:
    """(start, order, end, kind) of every match that passes its kind's check, by start, then kind."""

    def of_kind(order: int, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        spans = F.filter(located(text, pattern), lambda s: valid(s["value"]))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[of_kind(i, kind, *rule) for i, (kind, rule) in enumerate(KINDS.items())]))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def span_features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span as small whole numbers."""
    value, before, size = span["value"], span["before"], F.length(span["value"])
    step = lambda x, *edges: sum((F.when(x >= e, 1).otherwise(0) for e in edges), F.lit(0))
    return {
        "length": step(size, 7, 11, 15, 20, 32),
        "digits": step(F.length(digits(value)) / size, 0.2, 0.5, 0.8, 1.0),
        "letters": value.rlike("[A-Za-z]").cast("int"),
        "at": value.contains("@").cast("int"),
        "dots": step(F.regexp_count(value, F.lit(r"\.")), 1, 2, 3),
        "groups": step(F.regexp_count(value, F.lit(r"[\x20()-]+")), 1, 2),
        "plus": before.rlike(r"\+[0-9]{0,3}\x20?$").cast("int") + value.startswith("+").cast("int"),
        "assigned": before.rlike(r"""[=:]\s{0,3}["']?$""").cast("int"),
    }


@dataclass
class Trees:
    """Depth-two trees as nested (feature, cut, below, from there on), and the least sum to accept."""

    trees: list[tuple | float]
    threshold: float

    def accept(self, features: Column) -> Column:
        def score(tree: tuple | float) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(tree)
            return F.when(features[tree[0]] < tree[1], score(tree[2])).otherwise(score(tree[3]))

        return sum(map(score, self.trees), F.lit(0.0)) >= self.threshold


def fit_trees(rows: list[dict], names: list[str], rounds: int = 12, rate: float = 0.5, precision: float = 0.95) -> Trees | None:
    """Boost depth-two trees on grouped examples (features, ``yes`` and ``no`` counts; ``test`` rows calibrate).

    Each round fits one tree to the logistic loss's gradient. The threshold is the lowest
    score from which confirmed spans make up ``precision`` of the rows kept for calibration.
    """
    learn = [r for r in rows if not r["test"]]
    if not sum(r["yes"] for r in learn) or not sum(r["no"] for r in learn):
        return None
    total = {id(r): 0.0 for r in rows}
    cuts = [(n, c) for n in names for c in sorted({r[n] for r in learn})[1:]]

    def sums(part: list[dict]) -> tuple[float, float]:
        g = h = 0.0
        for r in part:
            p = 1 / (1 + math.exp(-total[id(r)]))
            g += r["yes"] * (1 - p) - r["no"] * p
            h += (r["yes"] + r["no"]) * p * (1 - p)
        return g, h + 1.0

    def grow(part: list[dict], depth: int) -> tuple | float:
        g, h = sums(part)
        best = (g * g / h + 1e-6, None)
        for name, cut in cuts if depth else ():
            sides = [r for r in part if r[name] < cut], [r for r in part if r[name] >= cut]
            if all(sides):
                gain = sum(a * a / b for a, b in map(sums, sides))
                best = max(best, (gain, (name, cut)), key=lambda x: x[0])
        if best[1] is None:
            return max(-3.0, min(3.0, rate * g / h))
        name, cut = best[1]
        return name, cut, grow([r for r in part if r[name] < cut], depth - 1), grow([r for r in part if r[name] >= cut], depth - 1)

    def value(tree: tuple | float, r: dict) -> float:
        while isinstance(tree, tuple):
            tree = tree[2 + (r[tree[0]] >= tree[1])]
        return tree

    trees = []
    for _ in range(rounds):
        trees.append(grow(learn, 2))
        for r in rows:
            total[id(r)] += value(trees[-1], r)
    yes = no = 0
    threshold = math.inf
    tested = sorted((r for r in rows if r["test"]), key=lambda r: -total[id(r)])
    for i, r in enumerate(tested):
        yes, no = yes + r["yes"], no + r["no"]
        last = i + 1 == len(tested) or total[id(tested[i + 1])] < total[id(r)]
        if last and yes >= precision * (yes + no):
            threshold = total[id(r)] - 1e-9
    return Trees(trees, threshold) if threshold < math.inf else None


def proposals(text: Column) -> Column:
    return F.concat(*[located(text, p) for p in PROPOSALS])


def fit_span_trees(docs: DataFrame, text: str = "text") -> Trees | None:
    """Learn which proposals look like confirmed personal data.

    A proposal is confirmed if it overlaps a span that a rule accepts or if the name of a
    secret stands before it. Only counts for each combination of features leave the
    executors: at most some thousands, whatever the size of the corpus.
    """
    value = F.col(text)
    spans = docs.where(value.rlike("[0-9@]")).select(
        (F.crc32(value) % 2 == 0).alias("test"),
        F.explode(bind(rule_spans(value), lambda rules: F.transform(proposals(value), lambda s: F.struct(
            s.alias("s"), (overlaps(s, rules) | s["before"].rlike(SECRET)).alias("yes"))))).alias("x"))
    features = span_features(F.col("x.s"))
    counted = spans.select("test", F.col("x.yes").alias("ok"), *[c.alias(n) for n, c in features.items()]).groupBy("test", *features).agg(
        F.count(F.when(F.col("ok"), 1)).alias("yes"), F.count(F.when(~F.col("ok"), 1)).alias("no"))
    return fit_trees([r.asDict() for r in counted.orderBy("test", *features).collect()], list(features))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find personal data in whole texts and redact it.

    Returns the rows of ``docs`` with ``spans`` (start, order, end, kind; code points, end
    exclusive, by start, then kind) and ``redacted`` (the text with each span replaced by its
    kind in brackets); these replace columns of the same names. Spans of kind ``other`` come
    from the trees and never overlap a rule's span. A null text has no spans and is redacted
    to an empty text. Repeated rows and nulls elsewhere pass through.
    """
    trees = fit_span_trees(docs, text)
    value = F.coalesce(F.col(text), F.lit(""))

    def with_others(rules: Column) -> Column:
        free = F.filter(proposals(value), lambda s: ~overlaps(s, rules))
        scored = F.transform(free, lambda s: F.struct(s.alias("s"), F.struct(*[c.alias(n) for n, c in span_features(s).items()]).alias("f")))
        accepted = F.array_distinct(F.transform(F.filter(scored, lambda x: trees.accept(x["f"])), lambda x: F.struct(
            x["s"]["start"].alias("start"), F.lit(len(KINDS)).alias("order"), x["s"]["end"].alias("end"), F.lit(OTHER).alias("kind"))))
        size = lambda s: s["end"] - s["start"]
        wins = lambda o, s: (size(o) > size(s)) | ((size(o) == size(s)) & (o["start"] < s["start"]))
        longest = bind(accepted, lambda all_: F.filter(all_, lambda s: ~F.exists(
            all_, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]) & wins(o, s))))
        return F.array_sort(F.concat(rules, longest))

    def redact(seen: Column, span: Column) -> Column:
        gap = F.substring(value, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        mark = F.when(span["start"] < seen["at"], "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.concat(seen["out"], gap, mark).alias("out"))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("spans", "redacted")]
    spans = rule_spans(value) if trees is None else bind(rule_spans(value), with_others)
    found = docs.select(*kept, F.when(value.rlike("[0-9@]"), spans).otherwise(F.expr(
        "cast(array() as array<struct<start:int,order:int,end:int,kind:string>>)")).alias("spans"))
    rest = bind(F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), redact),
                lambda r: F.concat(r["out"], F.substring(value, r["at"] + 1, F.length(value))))
    return found.withColumn("redacted", rest)
