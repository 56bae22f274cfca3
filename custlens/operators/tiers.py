"""Lifetime-value tiers: four equal-frequency groups D (lowest) to A (highest).

Edges are the interpolated quartiles of the non-null CLTV values; a row's tier
counts how many edges lie strictly below its CLTV. Tiers are assigned from the
unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import literal_frame
from .lifetime import AGE_W, CUSTOMER_ID, FREQUENCY, MONETARY_AVG, RECENCY_W
from .prepare import top_k
from .quantiles import approx_quantiles, bin_by_edges, check_edges, quantile_edges

CLTV = "cltv"
TIER = "cltv_segment"
TIER_LABELS = ["D", "C", "B", "A"]
SUMMARY_MEANS = [RECENCY_W, AGE_W, FREQUENCY, MONETARY_AVG, "exp_sales_3_month",
                 "exp_sales_6_month", "exp_average_value", CLTV]


def tier_edges(scores: DataFrame, value: str = CLTV, **quantile_args) -> list[float]:
    """The three interpolated quartile edges of the non-null values (fails if two are equal)."""
    return quantile_edges(scores, value, len(TIER_LABELS), **quantile_args)


def approx_tier_edges(scores: DataFrame, value: str = CLTV, rank_error: float = 0.001) -> list[float]:
    """Quartile edges from the sketch, each within ``rank_error n`` ranks of exact."""
    probs = [j / len(TIER_LABELS) for j in range(1, len(TIER_LABELS))]
    edges = approx_quantiles(scores, value, probs, rank_error)
    check_edges(edges, value)
    return edges


def tier_of(value: str, edges: list[float]) -> F.Column:
    labels = F.array(*[F.lit(x) for x in TIER_LABELS])
    return F.element_at(labels, bin_by_edges(value, edges))


def assign_tiers(scores: DataFrame, edges: list[float], value: str = CLTV) -> DataFrame:
    """Scores plus ``cltv_segment``; a null CLTV gives a null tier."""
    return scores.withColumn(TIER, tier_of(value, edges))


def tier_edges_frame(spark, edges: list[float]) -> DataFrame:
    rows = [(j + 1, float(e), TIER_LABELS[j], TIER_LABELS[j + 1]) for j, e in enumerate(edges)]
    return literal_frame(spark, rows, "j int, edge double, lower_tier string, upper_tier string")


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Per tier present: row count and the means of the model inputs and predictions,
    highest mean CLTV first."""
    aggs = [F.count(F.lit(1)).cast(T.LongType()).alias("customers")]
    aggs += [F.avg(F.col(c).cast(T.DoubleType())).alias(c) for c in SUMMARY_MEANS]
    return (tiered.where(F.col(TIER).isNotNull()).groupBy(TIER).agg(*aggs)
            .orderBy(F.col(CLTV).desc()))


def top_lifetime_value(tiered: DataFrame, k: int = 20) -> DataFrame:
    return top_k(tiered, CLTV, k, id_col=CUSTOMER_ID, columns=[CUSTOMER_ID, CLTV, TIER])
