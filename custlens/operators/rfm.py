"""Recency, frequency and monetary metrics, quintile scores and behavioural segments.

Customers group by their exact id text. Recency is whole days from a
customer's latest order to the analysis date; frequency and monetary sum all
of the customer's snapshot rows. Scores follow equal-frequency quintiles with
interpolated edges (the ``qcut`` rule, not ``ntile``); frequency is scored on
its ordinal rank so that ties split by id.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import days_between, money_sum_or_zero, sum_or_zero
from ..sources import snapshot as s
from .joins import attach_per_key
from .prepare import TOTAL_ORDERS, TOTAL_VALUE, analysis_date_value
from .quantiles import (NoValuesError, bin_by_edges, check_edges, interpolated, ordinal_rank,
                        texts_within_ties, values_at_quantiles)

RECENCY, FREQUENCY, MONETARY = "recency", "frequency", "monetary"
ROW_COUNT = "n_rows"
FREQUENCY_RANK = "frequency_rank"
SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]
RF_SCORE = "RF_SCORE"
SEGMENT = "segment"
QUINTILES = 5

# Segment of each two-digit RF code (recency score, then frequency score),
# as regular expressions over the code. Together they cover the 25 codes once.
SEGMENT_RULES = [
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_risk"),
    (r"[1-2]5", "cant_loose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
]

METRIC_COLUMNS = [s.ID, RECENCY, FREQUENCY, MONETARY]
SCORE_OUTPUT = METRIC_COLUMNS + SCORE_COLUMNS + [RF_SCORE]
TABLE_OUTPUT = SCORE_OUTPUT + [SEGMENT, s.INTERESTS]


def customer_totals(prepared: DataFrame) -> DataFrame:
    """Per id: latest order date, summed orders and summed spend.

    Partial aggregates combine before the shuffle, so a hot id is cheap.
    """
    return (prepared.groupBy(s.ID)
            .agg(F.max(s.LAST_DATE).alias("_last"),
                 sum_or_zero(TOTAL_ORDERS).cast(T.DoubleType()).alias(FREQUENCY),
                 money_sum_or_zero(TOTAL_VALUE).alias(MONETARY)))


def rfm_metrics(prepared: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary per customer with monetary above 0.

    ``as_of`` defaults to the analysis date over all rows of ``prepared``.
    """
    as_of = analysis_date_value(prepared) if as_of is None else as_of
    totals = customer_totals(prepared)
    out = (totals.where(F.col(MONETARY) > 0)
           .withColumn(RECENCY, days_between(F.col("_last"), F.lit(as_of))))
    return out.select(*METRIC_COLUMNS)


def frequency_rank(metrics: DataFrame, rank_col: str = FREQUENCY_RANK) -> DataFrame:
    """Each customer's 1-based position by (frequency, id); ties split by id."""
    return ordinal_rank(metrics, [FREQUENCY, s.ID], rank_col)


def frequency_cuts(metrics: DataFrame, n: int, frequency_at: dict[int, float]) -> list[tuple[float, str]]:
    """The last (frequency, id) of each quintile of the ordinal rank but the highest.

    Rank k of n lies above the j-th edge, 1 + j (n - 1) / 5, exactly if the customer comes
    after the one at 0-based position j (n - 1) div 5. ``frequency_at`` gives the frequency at
    these positions.
    """
    wanted = [(k, frequency_at[k]) for k in (j * (n - 1) // QUINTILES for j in range(1, QUINTILES))]
    return [(f, customer) for (_, f), customer in zip(wanted, texts_within_ties(metrics, FREQUENCY, s.ID, wanted))]


def rfm_edges(metrics: DataFrame, **quantile_args) -> dict:
    """Quintile edges of recency and monetary and the frequency cuts, from a few small aggregates."""
    probs = [j / QUINTILES for j in range(1, QUINTILES)]
    columns = [RECENCY, FREQUENCY, MONETARY]
    stats, counts = values_at_quantiles(metrics, columns, probs, **quantile_args)
    n = counts.get(RECENCY, 0)
    if n == 0:
        raise NoValuesError("no customers with positive spend to score")
    q = interpolated(stats, counts, columns, probs)
    edges = {name: [q[(name, p)] for p in probs] for name in (RECENCY, MONETARY)}
    for name, e in (*edges.items(), (FREQUENCY_RANK, [1 + j * (n - 1) / QUINTILES for j in range(1, QUINTILES)])):
        check_edges(e, name)
    return edges | {FREQUENCY: frequency_cuts(metrics, n, {k: v for (c, k), v in stats.items() if c == FREQUENCY})}


def frequency_score(cuts: list[tuple[float, str]]) -> F.Column:
    """1 plus the number of cuts that a customer comes after, by frequency and then id."""
    after = [(F.col(FREQUENCY) > F.lit(f)) | ((F.col(FREQUENCY) == F.lit(f)) & (F.col(s.ID) > F.lit(customer))) for f, customer in cuts]
    return sum((F.when(c, 1).otherwise(0) for c in after), F.lit(1)).cast(T.IntegerType())


def score_by_edges(metrics: DataFrame, edges: dict) -> DataFrame:
    """Scores and RF code of customers whose edges and frequency cuts are known."""
    scored = metrics.withColumns({
        "recency_score": (F.lit(QUINTILES + 1) - bin_by_edges(RECENCY, edges[RECENCY])).cast(T.IntegerType()),
        "frequency_score": frequency_score(edges[FREQUENCY]),
        "monetary_score": bin_by_edges(MONETARY, edges[MONETARY]),
    })
    return scored.withColumn(RF_SCORE, F.concat(F.col("recency_score").cast("string"),
                                                F.col("frequency_score").cast("string")))


def rfm_scores(metrics: DataFrame, **quantile_args) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 and the two-digit RF code.

    Customers are scored by comparing them with a few cut points, so nothing is sorted or
    ranked as a whole. The metrics are cached, as the cut points and the result all read them;
    call ``metrics.unpersist()`` once the result is written.
    """
    metrics.persist(StorageLevel.MEMORY_AND_DISK)
    edges = rfm_edges(metrics, **quantile_args)
    return score_by_edges(metrics, edges).select(*SCORE_OUTPUT)


def segment_of(code: str | F.Column) -> F.Column:
    """Segment of an RF code by the built-in rules; null code gives null."""
    c = F.col(code) if isinstance(code, str) else code
    codes = [f"{i}{j}" for i in range(1, QUINTILES + 1) for j in range(1, QUINTILES + 1)]
    # A lookup works out the code once; a chain of conditions would do so for each rule.
    named = [(x, next(name for pattern, name in SEGMENT_RULES if re.fullmatch(pattern, x))) for x in codes]
    return F.try_element_at(F.create_map(*[F.lit(v) for pair in named for v in pair]), c)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores plus each customer's segment from its RF code."""
    return scores.withColumn(SEGMENT, segment_of(RF_SCORE))


def all_codes(spark) -> DataFrame:
    """The 25 two-digit RF codes with their recency and frequency scores."""
    cells = spark.range(0, QUINTILES * QUINTILES).select(
        (F.floor(F.col("id") / QUINTILES) + 1).cast("int").alias("recency_score"),
        (F.col("id") % QUINTILES + 1).cast("int").alias("frequency_score"))
    return cells.withColumn(RF_SCORE, F.concat(F.col("recency_score").cast("string"),
                                               F.col("frequency_score").cast("string")))


def code_segments_from_rules(spark, rules: DataFrame) -> DataFrame:
    """Map each of the 25 RF codes to the segment of its first matching rule.

    The rule table, of any size, is matched against the broadcast 25-code table (never
    against customers), so the result has at most 25 rows and is safe to broadcast.
    """
    codes = all_codes(spark).select(RF_SCORE)
    pattern = F.concat(F.lit("^(?:"), F.col("rf_pattern"), F.lit(")$"))
    matched = rules.select("rule_order", "rf_pattern", SEGMENT).join(
        F.broadcast(codes), F.rlike(F.col(RF_SCORE), pattern))
    return matched.groupBy(RF_SCORE).agg(
        F.min_by(F.col(SEGMENT), F.col("rule_order")).alias(SEGMENT))


def rfm_segments_by_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Scores plus the segment of the lowest-order rule matching the whole RF code."""
    mapping = code_segments_from_rules(scores.sparkSession, rules)
    return scores.join(F.broadcast(mapping), RF_SCORE, "left")


def rfm_segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: mean and count of recency, frequency and monetary (flat names)."""
    aggs = []
    for m in (RECENCY, FREQUENCY, MONETARY):
        aggs += [F.avg(F.col(m).cast(T.DoubleType())).alias(f"{m}_mean"),
                 F.count(F.col(m)).cast(T.LongType()).alias(f"{m}_count")]
    return segmented.where(F.col(SEGMENT).isNotNull()).groupBy(SEGMENT).agg(*aggs)


def rfm_score_grid(segmented: DataFrame) -> DataFrame:
    """All 25 recency-by-frequency cells with their segment and customer count."""
    counts = (segmented.groupBy("recency_score", "frequency_score")
              .agg(F.countDistinct(s.ID).cast(T.LongType()).alias("n_customers")))
    grid = all_codes(segmented.sparkSession)
    return (grid.join(F.broadcast(counts), ["recency_score", "frequency_score"], "left")
            .select("recency_score", "frequency_score", segment_of(RF_SCORE).alias(SEGMENT),
                    F.coalesce(F.col("n_customers"), F.lit(0)).cast(T.LongType()).alias("n_customers")))


def attach_interests(segmented: DataFrame, prepared: DataFrame) -> DataFrame:
    """Pair every scored customer with each of its snapshot rows' interest text.

    Ids with many rows, such as the walk-in account, are joined in place instead of in one
    shuffle partition.
    """
    rows = prepared.select(s.ID, s.INTERESTS)
    joined = attach_per_key(rows, segmented, s.ID, how="inner")
    return joined.select(*TABLE_OUTPUT)


def build_rfm(prepared: DataFrame, as_of: dt.date | None = None, **quantile_args) -> DataFrame:
    """Scored and segmented customers, one row each."""
    metrics = rfm_metrics(prepared, as_of)
    return rfm_segments(rfm_scores(metrics, **quantile_args))


def rfm_table(prepared: DataFrame, as_of: dt.date | None = None, **quantile_args) -> DataFrame:
    """The full RFM table: one row per snapshot row of a scored customer."""
    return attach_interests(build_rfm(prepared, as_of, **quantile_args), prepared)
