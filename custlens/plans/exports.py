"""Jobs that follow customers over time: between two snapshot exports, over months, and into the future.

Each takes a session and the folder that holds ``shopper_profiles.parquet``; jobs that compare
exports also read ``later_profiles.parquet``, a later export of the same customers.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import money_sum, money_sum_or_zero
from ..operators import audiences as aud
from ..operators import history as hs
from ..operators import lifetime as lt
from ..operators import models as md
from ..operators import outliers as ol
from ..operators import prepare as pr
from ..operators import reorder as rd
from ..operators import rfm
from ..operators import tiers as tr
from ..operators.drift import distribution_shift
from ..operators.joins import attach_per_key
from ..operators.order_log import snapshot_from_orders, split_orders
from ..operators.saved_models import LifetimeModel, expected_by_frequency
from ..session import run_concurrently, run_folder
from ..sources import snapshot as s
from .jobs import SNAPSHOT, fit_and_score, fit_models, model_rows

LATER = "later_profiles"


def _prepared(spark: SparkSession, folder: str, name: str = SNAPSHOT) -> DataFrame:
    return pr.add_totals(s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rfm_segment_transitions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Customers per pair of segments in the earlier and the later export.

    Each export is scored by itself. A customer scored in one export only has a null segment
    for the other. ``share`` is the part of the earlier segment's customers. Each customer's
    two segments are written to the table ``moves``.
    """
    before, after = (rfm.build_rfm(_prepared(spark, folder, name)).select(s.ID, F.col(rfm.SEGMENT).alias(column))
                     for name, column in ((SNAPSHOT, "segment_before"), (LATER, "segment_after")))
    out = out_dir or run_folder(spark, "rfm_segment_transitions")
    moves = _written(before.join(after, s.ID, "full"), f"{out}/moves")
    counts = moves.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.withColumn("share", F.col("n_customers") / F.sum("n_customers").over(Window.partitionBy("segment_before")))


def _month(date: str | Column) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date)


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first order, how many customers still ordered in each later month or after it.

    Customers shrink to one count per pair of first and last month before anything is expanded.
    """
    rows = _prepared(spark, folder)
    spans = rows.groupBy(s.ID).agg(F.min(s.FIRST_DATE).alias("first"), F.max(s.LAST_DATE).alias("last"))
    counts = (spans.groupBy(F.trunc("first", "month").alias("cohort_month"), (_month("last") - _month("first")).alias("held"))
              .agg(F.count(F.lit(1)).alias("n")))
    latest = rows.agg(F.max(s.LAST_DATE).alias("latest"))
    sizes = counts.groupBy("cohort_month").agg(F.sum("n").alias("n_customers")).join(F.broadcast(latest))
    months = F.sequence(F.lit(0), F.greatest(F.lit(0), _month("latest") - _month("cohort_month")))
    grid = sizes.select("cohort_month", "n_customers", F.explode(months).alias("months_later"))
    active = (counts.select("cohort_month", "n", F.explode(F.sequence(F.lit(0), "held")).alias("months_later"))
              .groupBy("cohort_month", "months_later").agg(F.sum("n").alias("n_active")))
    return (grid.join(active, ["cohort_month", "months_later"], "left").fillna(0, ["n_active"])
            .select("cohort_month", "months_later", "n_customers", "n_active",
                    (F.col("n_active") / F.col("n_customers")).alias("share_active")))


def campaign_response(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, how many of its audience ordered again by the later export, and what they spent.

    The others are scored customers of the campaign's segments outside its audience. An audience
    lies within those segments, so the others are the segments' totals less the audience's.
    """
    prepared = _prepared(spark, folder)
    campaigns = s.read_table(spark, folder, "campaign_rules")
    state = lambda df, last, spend: df.groupBy(s.ID).agg(F.max(s.LAST_DATE).alias(last), money_sum_or_zero(pr.TOTAL_VALUE).alias(spend))
    outcome = (state(prepared, "last", "spend").join(state(_prepared(spark, folder, LATER), "new_last", "new_spend"), s.ID, "left")
               .select(s.ID, F.coalesce(F.col("new_last") > F.col("last"), F.lit(False)).cast("int").alias("responded"),
                       (F.col("new_spend") - F.col("spend")).alias("gained")))
    segmented = rfm.build_rfm(prepared)
    members = aud.campaign_audiences(rfm.attach_interests(segmented, prepared), campaigns).select("campaign_id", s.ID).distinct()
    reached = members.join(outcome, s.ID).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("responded").alias("yes"), money_sum(F.when(F.col("responded") == 1, F.col("gained"))).alias("gained"))
    by_segment = (segmented.select(s.ID, rfm.SEGMENT).join(outcome, s.ID).groupBy(rfm.SEGMENT)
                  .agg(F.count(F.lit(1)).alias("n_all"), F.sum("responded").alias("yes_all")))
    targets = campaigns.select("campaign_id", F.explode(F.array_distinct("segments")).alias(rfm.SEGMENT))
    targeted = targets.join(by_segment, rfm.SEGMENT).groupBy("campaign_id").agg(F.sum("n_all").alias("n_all"), F.sum("yes_all").alias("yes_all"))
    rate = lambda part, whole: F.when(whole > 0, part / whole)
    joined = (campaigns.select(F.col("campaign_id").cast("long"), "campaign_name").join(reached, "campaign_id", "left")
              .join(targeted, "campaign_id", "left").fillna(0, ["n", "yes", "gained", "n_all", "yes_all"]))
    others = F.col("n_all") - F.col("n")
    return joined.select("campaign_id", "campaign_name", F.col("n").alias("n_customers"), F.col("yes").alias("n_responded"),
                         rate(F.col("yes"), F.col("n")).alias("response_rate"), others.alias("n_others"),
                         rate(F.col("yes_all") - F.col("yes"), others).alias("others_rate"), F.col("gained").alias("value_gained"))


def merge_customers(snapshot: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """One current row per customer of a typed snapshot, merged into an earlier result if given.

    Ids that differ only in outer spaces or the case of A to Z are one customer. The newest row
    wins whole; equal times are settled by the other columns in table order, the id as delivered
    first. ``delivered_id`` keeps that id, so merging an export again changes nothing.
    """
    values = hs.STATE
    rows = snapshot.select(hs.cleaned_id().alias("customer"), F.struct(s.EXTRACTED_AT, F.col(s.ID).alias("delivered_id"), *values).alias("row"),
                           F.col(s.EXTRACTED_AT).alias("first_extracted_at"))
    if merged is not None:
        rows = rows.union(merged.select(s.ID, F.struct(s.EXTRACTED_AT, "delivered_id", *values), "first_extracted_at"))
    newest = rows.groupBy("customer").agg(F.max("row").alias("row"), F.min("first_extracted_at").alias("first_extracted_at"))
    return newest.select(F.col("customer").alias(s.ID), *[f"row.{c}" for c in values], f"row.{s.EXTRACTED_AT}", "first_extracted_at", "row.delivered_id")


def customer_master_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The customer table after both exports: the first is written, the second merged into it."""
    out = out_dir or run_folder(spark, "customer_master_merge")
    first, second = (s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in (SNAPSHOT, LATER))
    merged = _written(merge_customers(first), f"{out}/first")
    return _written(merge_customers(second, merged), f"{out}/second").drop("delivered_id")


def customer_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every state of every customer in both exports, with the time it was valid.

    The first export's sightings are written, the second's added to them, late rows included.
    Writes the tables ``first``, ``sightings`` and ``history``.
    """
    out = out_dir or run_folder(spark, "customer_history")
    first, second = (s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in (SNAPSHOT, LATER))
    seen = _written(hs.sightings(first), f"{out}/first")
    seen = _written(hs.sightings(second, seen), f"{out}/sightings")
    return _written(hs.state_periods(seen), f"{out}/history")


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far customers' RFM metrics and model inputs have shifted between the two exports.

    Each export has its own analysis date and fences, as when models and cut points are refitted.
    """
    typed = [s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in (SNAPSHOT, LATER)]
    metrics = [rfm.rfm_metrics(pr.add_totals(t)).withColumn(rfm.MONETARY, F.round(rfm.MONETARY, 2)) for t in typed]
    features = [lt.lifetime_features(ol.cap_outliers(t, ol.outlier_fences(t)), pr.analysis_date_value(t)) for t in typed]
    shifts = [distribution_shift(*metrics, [rfm.RECENCY, rfm.FREQUENCY, rfm.MONETARY]).select(F.lit("rfm_metrics").alias("source"), "*"),
              distribution_shift(*features, [lt.RECENCY_W, lt.AGE_W, lt.FREQUENCY, lt.MONETARY_AVG]).select(F.lit("lifetime_features").alias("source"), "*")]
    return shifts[0].union(shifts[1])


def reorder_propensity(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each customer of both exports orders again, from a model that did not learn from it.

    A model learned from all of them is written as ``model``, read back, and scores every
    customer of the later export as the table ``scores``.
    """
    out = out_dir or run_folder(spark, "reorder_propensity")
    before, after = (_prepared(spark, folder, name) for name in (SNAPSHOT, LATER))
    features = rd.customer_features(before, pr.analysis_date_value(before))
    labelled = _written(rd.with_outcome(features, after), f"{out}/labelled")
    rd.fit_reorder_model(labelled).save(f"{out}/model")
    newest = rd.customer_features(after, pr.analysis_date_value(after))
    rd.reorder_scores(newest, PipelineModel.load(f"{out}/model")).select(s.ID, rd.SCORE).write.parquet(f"{out}/scores")
    return rd.held_out_scores(labelled)


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each customer still buys, from the fitted purchase model, with the RFM segment.

    The job fails if the fit does not converge.
    """
    features = model_rows(spark, folder)
    p = md.fit_bgnbd(features, penalizer=md.BGNBD_PENALTY).params
    x, t, age = F.col(lt.FREQUENCY), F.col(lt.RECENCY_W), F.col(lt.AGE_W)
    gone = p.a / (p.b + x - 1) * F.pow((p.alpha + age) / (p.alpha + t), p.r + x)
    columns = [lt.RECENCY_W, lt.AGE_W, lt.FREQUENCY, lt.MONETARY_AVG]
    rows = features.select(F.col(lt.CUSTOMER_ID).alias(s.ID), *columns, (1 / (1 + gone)).alias("p_alive"))
    segmented = rfm.build_rfm(_prepared(spark, folder)).select(s.ID, rfm.SEGMENT)
    return attach_per_key(rows, segmented, s.ID, how="left").select(
        F.col(s.ID).alias(lt.CUSTOMER_ID), rfm.SEGMENT, *columns, "p_alive")


def _single_rows(rows: DataFrame, *numbers: str) -> DataFrame:
    """The given columns of ids that are on exactly one row; partial sums keep a hot id small."""
    once = rows.groupBy(s.ID).agg(F.count(F.lit(1)).alias("_n"), *[F.max(c).alias(c) for c in numbers])
    return once.where("_n = 1").drop("_n")


def backtest(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How forecasts from one typed snapshot compare with what a later one shows, by order count.

    Both models are fitted on the earlier snapshot; a fit that does not converge fails the job.
    The horizon is the time between the two analysis dates; it must be positive. Compared are
    model rows whose customer is on exactly one row of each snapshot and has a known later
    spend. Actual orders and spend are later minus earlier totals as delivered, never capped;
    a customer whose totals fell counts as negative.
    """
    as_of, until = pr.analysis_date_value(earlier), pr.analysis_date_value(later)
    if until <= as_of:
        raise ValueError(f"the later snapshot ({until}) must end after the earlier one ({as_of})")
    before = pr.add_totals(earlier)
    rows = lt.with_lifetime_columns(ol.cap_outliers(before, ol.outlier_fences(earlier)), as_of)
    _, fits = fit_models(lt.eligible(rows).select(*lt.FEATURE_COLUMNS))
    numbers = [lt.RECENCY_W, lt.AGE_W, lt.FREQUENCY, lt.MONETARY_AVG]
    first = lt.eligible(_single_rows(rows, *numbers, pr.TOTAL_ORDERS, pr.TOTAL_VALUE))
    second = _single_rows(pr.add_totals(later), pr.TOTAL_ORDERS, pr.TOTAL_VALUE).select(
        s.ID, F.col(pr.TOTAL_ORDERS).alias("_orders_then"), F.col(pr.TOTAL_VALUE).alias("_value_then"))
    compared = first.join(second.where(F.col("_value_then").isNotNull()), s.ID).select(
        *numbers, (F.col("_orders_then") - F.col(pr.TOTAL_ORDERS)).alias("more_orders"), (F.col("_value_then") - F.col(pr.TOTAL_VALUE)).alias("more_value"))
    return expected_by_frequency(compared, fits["bgnbd"].params, fits["gamma_gamma"].params, (until - as_of).days / lt.DAYS_PER_WEEK)


def cltv_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts from the first export against orders and spend by the second, by order count."""
    return backtest(*(s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in (SNAPSHOT, LATER)))


def learn_lifetime_model(typed: DataFrame, month: int = 6) -> LifetimeModel:
    """Fences, fitted models and tier edges of a typed snapshot."""
    fences = ol.outlier_fences(typed)
    features = lt.lifetime_features(ol.cap_outliers(typed, fences), pr.analysis_date_value(typed))
    _, fits = fit_and_score(features, month)
    return LifetimeModel({c: v[2:] for c, v in fences.items()}, fits["bgnbd"].params, fits["gamma_gamma"].params, fits["edges"], month)


def cltv_score_next_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The second export scored with a model learned from the first and read back from its table.

    Writes the tables ``model`` and ``scores``. A fit that does not converge fails the job.
    """
    out = out_dir or run_folder(spark, "cltv_score_next_export")
    first, second = (s.read_typed_snapshot(spark, f"{folder.rstrip('/')}/{name}.parquet") for name in (SNAPSHOT, LATER))
    learn_lifetime_model(first).save(spark, f"{out}/model")
    return _written(LifetimeModel.load(spark, f"{out}/model").score(second), f"{out}/scores")


def lifetime_value_report(snapshot: DataFrame, month: int = 6) -> tuple[DataFrame, DataFrame]:
    """The lifetime-value table of a loaded snapshot, with both models fitted, and its tier summary."""
    typed = s.type_snapshot(snapshot)
    capped = ol.cap_outliers(typed, ol.outlier_fences(typed))
    table, _ = fit_and_score(lt.lifetime_features(capped, pr.analysis_date_value(typed)), month)
    return table, tr.tier_summary(table)


def customer_report(snapshot: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Lifetime value and RFM segment of every model row of a loaded snapshot.

    Writes the RFM table, its segment summary, the lifetime-value table and its tier summary as CSV.
    """
    spark = snapshot.sparkSession
    out = out_dir or run_folder(spark, "customer_report")
    typed = _written(s.type_snapshot(snapshot), f"{out}/snapshot")
    prepared = pr.add_totals(typed)
    found = run_concurrently({"rfm": lambda: rfm.build_rfm(prepared), "lifetime": lambda: lifetime_value_report(typed)})
    segmented, (table, tiers) = found["rfm"], found["lifetime"]
    run_concurrently({
        "rfm_table": lambda: s.write_csv(rfm.attach_interests(segmented, prepared), f"{out}/rfm_table"),
        "rfm_segment_summary": lambda: s.write_csv(rfm.rfm_segment_summary(segmented), f"{out}/rfm_segment_summary", single_file=True),
        "cltv_table": lambda: s.write_csv(table, f"{out}/cltv_table"),
        "cltv_tier_summary": lambda: s.write_csv(tiers, f"{out}/cltv_tier_summary", single_file=True)})
    scored = segmented.select(F.col(s.ID).alias(lt.CUSTOMER_ID), rfm.RF_SCORE, rfm.SEGMENT)
    values = [c for c in table.columns if c != lt.CUSTOMER_ID]
    return attach_per_key(table, scored, lt.CUSTOMER_ID, how="left").select(
        lt.CUSTOMER_ID, rfm.RF_SCORE, rfm.SEGMENT, *values)


def snapshot_from_order_log(orders: DataFrame, lines: DataFrame, products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The customer snapshot of an order log, written as ``snapshot``; unusable orders go to ``set_aside``."""
    out = out_dir or run_folder(orders.sparkSession, "snapshot_from_orders")
    usable, set_aside = split_orders(orders)
    set_aside.write.parquet(f"{out}/set_aside")
    return _written(snapshot_from_orders(usable, lines, products), f"{out}/snapshot")
