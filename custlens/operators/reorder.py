"""Which customers order again: a logistic model learned from one export and what the next one shows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import days_between, money_sum_or_zero, sum_or_zero
from ..session import run_concurrently
from ..sources import snapshot as s
from .prepare import TOTAL_ORDERS, TOTAL_VALUE

LABEL = "ordered_again"
SCORE = "p_reorder"
FOLDS = 5
KNOTS = (0.0, 1.0, 2.0)


def customer_features(prepared: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer id: how long ago, how often and for how much it ordered, on log scales.

    ``overdue`` compares the time since the latest order with the customer's usual time between
    orders; its hinges let the model bend where customers are a few orders late.
    """
    totals = prepared.groupBy(s.ID).agg(
        F.max(s.LAST_DATE).alias("last"), F.min(s.FIRST_DATE).alias("first"), F.max(s.LAST_DATE_ONLINE).alias("online"),
        sum_or_zero(TOTAL_ORDERS).alias("orders"), money_sum_or_zero(TOTAL_VALUE).alias("spend"))
    log = lambda c: F.log1p(F.greatest(F.lit(0.0), c.cast("double")))
    since, held = days_between("last", F.lit(as_of)), days_between("first", "last")
    base = totals.select(s.ID, "last", log(since).alias("since"), log(held).alias("held"), log(F.col("orders")).alias("orders"),
                         log(F.col("spend")).alias("spend"), F.col("online").isNotNull().cast("double").alias("online"))
    overdue = F.col("since") + F.col("orders") - F.col("held")
    square = lambda c: F.col(c) * F.col(c)
    return base.select("*", overdue.alias("overdue"), *[F.greatest(F.lit(0.0), overdue - k).alias(f"overdue_{i}") for i, k in enumerate(KNOTS)],
                       square("since").alias("since_2"), square("orders").alias("orders_2"), square("held").alias("held_2"),
                       (F.col("since") * F.col("orders")).alias("since_orders"), (F.col("since") * F.col("held")).alias("since_held"),
                       (F.col("orders") * F.col("held")).alias("orders_held"), F.pow("since", F.lit(3)).alias("since_3"))


def with_outcome(features: DataFrame, later: DataFrame) -> DataFrame:
    """Customers found in both exports, and whether the later one shows a newer latest order."""
    newest = later.groupBy(s.ID).agg(F.max(s.LAST_DATE).alias("_newest"))
    return features.join(newest, s.ID).select(features["*"], (F.col("_newest") > F.col("last")).alias(LABEL))


def fit_reorder_model(labelled: DataFrame) -> PipelineModel:
    inputs = [c for c in labelled.columns if c not in (s.ID, "last", LABEL)]
    stages = [VectorAssembler(inputCols=inputs, outputCol="_inputs"),
              LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=1e-5, tol=1e-7)]
    return Pipeline(stages=stages).fit(labelled.withColumn("_label", F.col(LABEL).cast("double")))


def reorder_scores(features: DataFrame, model: PipelineModel) -> DataFrame:
    """The features' columns and the probability that the customer orders again."""
    return model.transform(features).select(*features.columns, vector_to_array("probability")[1].alias(SCORE))


def held_out_scores(labelled: DataFrame) -> DataFrame:
    """Every customer scored by a model learned without the customers of its fold."""
    fold = F.pmod(F.xxhash64(s.ID), F.lit(FOLDS))
    models = run_concurrently({str(k): (lambda k=k: fit_reorder_model(labelled.where(fold != k))) for k in range(FOLDS)})
    parts = [reorder_scores(labelled.where(fold == k), models[str(k)]) for k in range(FOLDS)]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    return scored.select(s.ID, LABEL, SCORE)
