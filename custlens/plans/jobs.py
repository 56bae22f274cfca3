"""End-to-end jobs over a folder of snapshot tables.

Each job takes a session and the folder that holds ``shopper_profiles.parquet``
(and, where needed, ``segment_rules``, ``campaign_rules`` and
``cltv_settings``) and returns its result as a DataFrame. Jobs that export
files write them into a new folder under the session's checkpoint folder (or
``out_dir`` when given) and never touch anything else.

Model-scoring jobs take declared parameters by default, so their results are
reproducible; ``cltv_prediction`` and ``cltv_report_run`` fit both models.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import contains_text, literal_frame, money_sum_or_zero, sum_or_zero
from ..operators import audiences as aud
from ..operators import categories as ct
from ..operators import lifetime as lt
from ..operators import models as md
from ..operators import outliers as ol
from ..operators import prepare as pr
from ..operators import profile as pf
from ..operators import quantiles as qt
from ..operators import rfm
from ..operators import tiers as tr
from ..operators.control_groups import hold_back
from ..operators.joins import attach_per_key
from ..session import run_concurrently, run_folder
from ..sources import snapshot as s

SNAPSHOT = "shopper_profiles"
DECLARED_BGNBD = md.BetaGeoParams(r=6.9, alpha=195.0, a=0.27, b=4.05)
DECLARED_GAMMA_GAMMA = md.GammaGammaParams(p=4.5, q=1.25, v=4.4)
QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
APPROX_SPEND_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
EXACT_QUANTILE_COLUMNS = [s.ORDERS_ONLINE, s.ORDERS_OFFLINE, s.VALUE_ONLINE, s.VALUE_OFFLINE]


# ---------------------------------------------------------------- loading

def raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return s.read_snapshot(spark, f"{folder.rstrip('/')}/{SNAPSHOT}.parquet")


def typed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return s.type_snapshot(raw_snapshot(spark, folder))


def prepared_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return pr.add_totals(typed_snapshot(spark, folder))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else run_folder(spark, name)


# ---------------------------------------------------------------- ingest and profile

def profile_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the declared schema, type dates and NaN, write a Parquet table, read it back."""
    typed = typed_snapshot(spark, folder)
    path = _out(spark, out_dir, "typed_snapshot")
    s.write_typed_snapshot(typed, path)
    return spark.read.parquet(path)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return pf.preview(raw_snapshot(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return pf.table_shape(raw_snapshot(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pf.column_profile(raw_snapshot(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pf.null_counts(raw_snapshot(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_snapshot(spark, folder)
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return pf.describe_numeric(raw, doubles)


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    return pf.repeated_ids(raw_snapshot(spark, folder))


def snapshot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return pf.snapshot_quality_report(raw_snapshot(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return s.parse_dates(raw_snapshot(spark, folder))


def prepare_customers(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_snapshot(spark, folder)


def analysis_date(spark: SparkSession, folder: str) -> DataFrame:
    return pr.analysis_date(typed_snapshot(spark, folder))


def channel_summary(spark: SparkSession, folder: str, out_dir: str | None = None,
                    export: bool = True) -> DataFrame:
    summary = pr.channel_summary(prepared_snapshot(spark, folder))
    if export:
        s.write_csv(summary, _out(spark, out_dir, "channel_summary"), single_file=True)
    return summary


def top_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_k(prepared_snapshot(spark, folder), pr.TOTAL_VALUE, 10)


def top_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_k(prepared_snapshot(spark, folder), pr.TOTAL_ORDERS, 10)


def _quantile_rows(spark, q: dict, columns, probs) -> DataFrame:
    rows = [(c, float(p), q[(c, p)]) for c in columns for p in probs]
    return literal_frame(spark, rows, "column_name string, p double, value double")


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated quantiles of the four count and spend columns (NaN skipped)."""
    q, _ = qt.exact_quantiles(raw_snapshot(spark, folder), EXACT_QUANTILE_COLUMNS, QUANTILE_PROBS)
    return _quantile_rows(spark, q, EXACT_QUANTILE_COLUMNS, QUANTILE_PROBS)


def approx_spend_quantiles(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    """Sketch quantiles of total spend, each within ``rank_error n`` ranks."""
    prepared = prepared_snapshot(spark, folder)
    accuracy = int(2.0 / rank_error)
    sketch = prepared.agg(F.percentile_approx(
        pr.TOTAL_VALUE, F.array(*[F.lit(p) for p in APPROX_SPEND_PROBS]), accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_SPEND_PROBS]).alias("p"),
                        F.col("q").alias("value"))
    return sketch.select(F.inline(rows))


def approx_distinct_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per non-null channel."""
    raw = raw_snapshot(spark, folder)
    return (raw.where(F.col(s.CHANNEL).isNotNull()).groupBy(s.CHANNEL)
            .agg(F.approx_count_distinct(s.ID, rsd).cast(T.LongType()).alias("n_distinct_ids")))


def csv_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed snapshot as a headed CSV folder and read it back with the declared schema."""
    typed = typed_snapshot(spark, folder)
    path = _out(spark, out_dir, "snapshot_csv")
    s.write_csv(typed, path)
    return s.read_csv(spark, path, s.TYPED_SCHEMA)


# ---------------------------------------------------------------- RFM

def _metrics(spark, folder):
    prepared = prepared_snapshot(spark, folder)
    as_of = pr.analysis_date_value(prepared)
    return prepared, rfm.rfm_metrics(prepared, as_of)


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(spark, folder)[1]


def ordinal_rank(spark: SparkSession, folder: str) -> DataFrame:
    ranked = rfm.frequency_rank(_metrics(spark, folder)[1])
    return ranked.select(s.ID, rfm.FREQUENCY, rfm.FREQUENCY_RANK)


def quantile_bins(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    metrics = _metrics(spark, folder)[1].persist(StorageLevel.MEMORY_AND_DISK)
    edges = qt.quantile_edges(metrics, rfm.MONETARY, bins)
    return metrics.select(s.ID, rfm.MONETARY,
                          qt.bin_by_edges(rfm.MONETARY, edges).alias("monetary_decile"))


def rfm_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    metrics = _metrics(spark, folder)[1]
    probs = [j / rfm.QUINTILES for j in range(1, rfm.QUINTILES)]
    q, counts = qt.exact_quantiles(metrics, [rfm.RECENCY, rfm.MONETARY], probs)
    n = counts.get(rfm.RECENCY, 0)
    rows = []
    for name in (rfm.RECENCY, rfm.FREQUENCY_RANK, rfm.MONETARY):
        for j, p in enumerate(probs, start=1):
            edge = 1 + j * (n - 1) / rfm.QUINTILES if name == rfm.FREQUENCY_RANK else q[(name, p)]
            rows.append((name, j, float(edge)))
    return literal_frame(spark, rows, "metric string, j int, edge double")


def _scored(spark, folder):
    prepared, metrics = _metrics(spark, folder)
    scores = rfm.rfm_scores(metrics)
    return prepared, scores


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder)[1]


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    scores = _scored(spark, folder)[1]
    return rfm.rfm_segments(scores).select(s.ID, rfm.RF_SCORE, rfm.SEGMENT)


def rfm_segments_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    scores = _scored(spark, folder)[1]
    rules = s.read_table(spark, folder, "segment_rules")
    return rfm.rfm_segments_by_rules(scores, rules).select(s.ID, rfm.RF_SCORE, rfm.SEGMENT)


def rfm_score_grid(spark: SparkSession, folder: str) -> DataFrame:
    scores = _scored(spark, folder)[1]
    return rfm.rfm_score_grid(scores)


def rfm_segment_summary(spark: SparkSession, folder: str, out_dir: str | None = None,
                        export: bool = True) -> DataFrame:
    segmented = rfm.rfm_segments(_scored(spark, folder)[1])
    summary = rfm.rfm_segment_summary(segmented)
    if export:
        s.write_csv(summary, _out(spark, out_dir, "rfm_segment_summary"), single_file=True)
    return summary


def _rfm_table(spark, folder):
    prepared, scores = _scored(spark, folder)
    segmented = rfm.rfm_segments(scores)
    return prepared, segmented, rfm.attach_interests(segmented, prepared)


def rfm_table(spark: SparkSession, folder: str, out_dir: str | None = None,
              export: bool = False) -> DataFrame:
    """Scores, segment and interest text per snapshot row of a scored customer."""
    table = _rfm_table(spark, folder)[2]
    if export:
        s.write_csv(table, _out(spark, out_dir, "rfm_table"))
    return table


def audience_new_brand(spark: SparkSession, folder: str, out_dir: str | None = None,
                       export: bool = True) -> DataFrame:
    ids = aud.audience_new_brand(_rfm_table(spark, folder)[2])
    if export:
        s.write_csv(ids, _out(spark, out_dir, "audience_new_brand"))
    return ids


def audience_discount(spark: SparkSession, folder: str, out_dir: str | None = None,
                      export: bool = True) -> DataFrame:
    ids = aud.audience_discount(_rfm_table(spark, folder)[2])
    if export:
        s.write_csv(ids, _out(spark, out_dir, "audience_discount"))
    return ids


def write_id_lists(audiences: DataFrame, campaigns: DataFrame, path: str) -> None:
    """One list of ids per campaign, also for a campaign that reaches nobody."""
    s.write_csv(audiences.select("campaign_id", s.ID), path, partition_by=["campaign_id"])
    reached = audiences.select("campaign_id").distinct()
    for row in campaigns.select("campaign_id").join(reached, "campaign_id", "left_anti").collect():
        s.write_csv(literal_frame(campaigns.sparkSession, [], f"{s.ID} string"), f"{path}/campaign_id={row['campaign_id']}")


def _campaigns(spark, folder, out_dir=None, export=True):
    table = _rfm_table(spark, folder)[2].persist(StorageLevel.MEMORY_AND_DISK)
    campaigns = s.read_table(spark, folder, "campaign_rules")
    audiences = aud.campaign_audiences(table, campaigns)
    if export:
        write_id_lists(audiences, campaigns, _out(spark, out_dir, "campaign_audiences"))
    return audiences, campaigns


def campaign_audiences(spark: SparkSession, folder: str, out_dir: str | None = None,
                       export: bool = True) -> DataFrame:
    """Audience rows of every campaign; exported as one id list per campaign."""
    return _campaigns(spark, folder, out_dir, export)[0]


def campaign_test_groups(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Every campaign's customers, a random tenth of each segment held back as control group.

    Writes the table ``groups`` and the id lists ``contact`` and ``held_back``.
    """
    out = _out(spark, out_dir, "campaign_test_groups")
    _, segmented, table = _rfm_table(spark, folder)
    campaigns = s.read_table(spark, folder, "campaign_rules")
    members = aud.campaign_audiences(table, campaigns).select("campaign_id", s.ID).distinct()
    members.join(segmented.select(s.ID, rfm.SEGMENT), s.ID).write.parquet(f"{out}/members")
    hold_back(spark.read.parquet(f"{out}/members"), seed).write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    write_id_lists(groups.where("not is_control"), campaigns, f"{out}/contact")
    write_id_lists(groups.where("is_control"), campaigns, f"{out}/held_back")
    return groups


def next_category(spark: SparkSession, folder: str) -> DataFrame:
    """The category to advertise to each customer next."""
    return ct.next_category(typed_snapshot(spark, folder))


def audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    audiences, campaigns = _campaigns(spark, folder, export=False)
    return aud.audience_sizes(audiences, campaigns)


def segment_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows of scored customers per (segment, channel), with their spend."""
    prepared, scores = _scored(spark, folder)
    segmented = rfm.rfm_segments(scores).select(s.ID, rfm.SEGMENT)
    rows = prepared.select(s.ID, s.CHANNEL, pr.TOTAL_VALUE)
    joined = attach_per_key(rows, segmented, s.ID)
    return (joined.groupBy(rfm.SEGMENT, s.CHANNEL)
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"),
                 money_sum_or_zero(pr.TOTAL_VALUE).alias("total_value")))


INTEREST_WORDS = {"n_kadin": "KADIN", "n_erkek": "ERKEK", "n_cocuk": "COCUK"}


def segment_interest_counts(spark: SparkSession, folder: str) -> DataFrame:
    table = _rfm_table(spark, folder)[2]
    return table.groupBy(rfm.SEGMENT).agg(
        F.countDistinct(s.ID).cast(T.LongType()).alias("n_customers"),
        *[F.countDistinct(F.when(contains_text(s.INTERESTS, w), F.col(s.ID)))
          .cast(T.LongType()).alias(name) for name, w in INTEREST_WORDS.items()])


def approx_rfm_scores(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    """RFM scores with recency and monetary edges from the sketch (frequency cuts are exact)."""
    metrics = _metrics(spark, folder)[1].persist(StorageLevel.MEMORY_AND_DISK)
    probs = [j / rfm.QUINTILES for j in range(1, rfm.QUINTILES)]
    edges = qt.approx_quantiles_of(metrics, [rfm.RECENCY, rfm.MONETARY], probs, rank_error)
    for name, e in edges.items():
        qt.check_edges(e, name)
    stats, counts = qt.values_at_quantiles(metrics, [rfm.FREQUENCY], probs)
    edges[rfm.FREQUENCY] = rfm.frequency_cuts(metrics, counts[rfm.FREQUENCY], {k: v for (_, k), v in stats.items()})
    scored = rfm.rfm_segments(rfm.score_by_edges(metrics, edges))
    return scored.select(s.ID, *rfm.SCORE_COLUMNS, rfm.SEGMENT)


def rfm_campaign_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole RFM report: profiles, channel summary, top lists, segment summary,
    RFM table and both audiences, exported as CSV; returns both audiences."""
    out = out_dir or run_folder(spark, "rfm_campaign_run")
    raw = raw_snapshot(spark, folder)
    side = {"table_shape": pf.table_shape(raw), "column_profile": pf.column_profile(raw),
            "null_counts": pf.null_counts(raw)}
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    side["describe_numeric"] = pf.describe_numeric(raw, doubles)
    # Not cached: typing is a cheap projection, and each later pass reads only the
    # columns it needs (small single-split inputs are already cached by read_snapshot).
    prepared = pr.add_totals(s.type_snapshot(raw))
    side["channel_summary"] = pr.channel_summary(prepared)
    side["top_by_spend"] = pr.top_k(prepared, pr.TOTAL_VALUE, 10)
    side["top_by_orders"] = pr.top_k(prepared, pr.TOTAL_ORDERS, 10)
    as_of = pr.analysis_date_value(prepared)
    metrics = rfm.rfm_metrics(prepared, as_of)
    segmented = rfm.rfm_segments(rfm.rfm_scores(metrics))
    side["rfm_segment_summary"] = rfm.rfm_segment_summary(segmented)
    table = rfm.attach_interests(segmented, prepared).persist(StorageLevel.MEMORY_AND_DISK)
    new_brand = aud.audience_new_brand(table)
    discount = aud.audience_discount(table)
    writes = {name: (lambda name=name, frame=frame: s.write_csv(frame, f"{out}/{name}", single_file=True))
              for name, frame in side.items()}
    # Writing the RFM table fills its cache; the audiences read it afterwards.
    first = {name: writes.pop(name) for name in ("table_shape", "column_profile", "null_counts",
                                                 "describe_numeric")}
    first["rfm_table"] = lambda: s.write_csv(table, f"{out}/rfm_table")
    run_concurrently(first)
    writes["audience_new_brand"] = lambda: s.write_csv(new_brand, f"{out}/audience_new_brand")
    writes["audience_discount"] = lambda: s.write_csv(discount, f"{out}/audience_discount")
    run_concurrently(writes)
    return (new_brand.select(F.lit("new_brand").alias("audience"), s.ID)
            .unionByName(discount.select(F.lit("discount").alias("audience"), s.ID)))


# ---------------------------------------------------------------- capping and features

def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    return ol.fences_frame(spark, ol.outlier_fences(typed_snapshot(spark, folder)))


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    return ol.fences_frame(spark, ol.approx_outlier_fences(typed_snapshot(spark, folder)))


def _capped(spark, folder):
    typed = typed_snapshot(spark, folder)
    fences = ol.outlier_fences(typed)
    return typed, fences, ol.cap_outliers(typed, fences)


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return _capped(spark, folder)[2]


def capping_report(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_snapshot(spark, folder)
    return ol.capping_report(typed, ol.outlier_fences(typed))


def model_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Lifetime features of the capped snapshot (analysis date over all rows)."""
    typed, _, capped = _capped(spark, folder)
    as_of = pr.analysis_date_value(typed)
    return lt.lifetime_features(capped, as_of, keep)


def lifetime_features(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(spark, folder)


def lifetime_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    typed, _, capped = _capped(spark, folder)
    return lt.lifetime_eligibility(capped, pr.analysis_date_value(typed))


# ---------------------------------------------------------------- models

def bgnbd_loglik(spark: SparkSession, folder: str,
                 params: md.BetaGeoParams = DECLARED_BGNBD) -> DataFrame:
    return md.bgnbd_loglik(model_rows(spark, folder), params)


def gamma_gamma_loglik(spark: SparkSession, folder: str,
                       params: md.GammaGammaParams = DECLARED_GAMMA_GAMMA) -> DataFrame:
    return md.gamma_gamma_loglik(model_rows(spark, folder), params)


def bgnbd_fit(spark: SparkSession, folder: str) -> DataFrame:
    fit = md.fit_bgnbd(model_rows(spark, folder))
    p = fit.params
    return literal_frame(spark, [(fit.n, p.r, p.alpha, p.a, p.b)],
                                 "n bigint, r double, alpha double, a double, b double")


def gamma_gamma_fit(spark: SparkSession, folder: str) -> DataFrame:
    fit = md.fit_gamma_gamma(model_rows(spark, folder))
    p = fit.params
    return literal_frame(spark, [(fit.n, p.p, p.q, p.v)], "n bigint, p double, q double, v double")


def expected_purchases(spark: SparkSession, folder: str,
                       params: md.BetaGeoParams = DECLARED_BGNBD) -> DataFrame:
    rows = model_rows(spark, folder)
    return rows.select(lt.CUSTOMER_ID, lt.FREQUENCY, lt.RECENCY_W, lt.AGE_W,
                       md.expected_purchases(params, 3 * md.SHORT_MONTH_WEEKS).alias("exp_sales_3_month"),
                       md.expected_purchases(params, 6 * md.SHORT_MONTH_WEEKS).alias("exp_sales_6_month"))


def top_expected_3m(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_k(expected_purchases(spark, folder), "exp_sales_3_month", 10, id_col=lt.CUSTOMER_ID)


def top_expected_6m(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_k(expected_purchases(spark, folder), "exp_sales_6_month", 10, id_col=lt.CUSTOMER_ID)


def expected_order_value(spark: SparkSession, folder: str,
                         params: md.GammaGammaParams = DECLARED_GAMMA_GAMMA) -> DataFrame:
    rows = model_rows(spark, folder)
    return rows.select(lt.CUSTOMER_ID, lt.FREQUENCY, lt.MONETARY_AVG,
                       md.expected_order_value(params).alias("exp_average_value"))


def top_expected_value(spark: SparkSession, folder: str) -> DataFrame:
    return pr.top_k(expected_order_value(spark, folder), "exp_average_value", 10, id_col=lt.CUSTOMER_ID)


SCORE_COLUMNS = lt.FEATURE_COLUMNS + ["exp_sales_3_month", "exp_sales_6_month",
                                      "exp_average_value", tr.CLTV]


def scored_rows(spark: SparkSession, folder: str, bg: md.BetaGeoParams = DECLARED_BGNBD,
                gg: md.GammaGammaParams = DECLARED_GAMMA_GAMMA, months: int = 6,
                keep: list[str] | None = None) -> DataFrame:
    return md.score_lifetime(model_rows(spark, folder, keep), bg, gg, months)


def cltv_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scored_rows(spark, folder).select(*SCORE_COLUMNS)


def _tiered(spark, folder, keep=None):
    scores = scored_rows(spark, folder, keep=keep).persist(StorageLevel.MEMORY_AND_DISK)
    edges = tr.tier_edges(scores)
    return scores, edges, tr.assign_tiers(scores, edges)


def cltv_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _tiered(spark, folder)[2].select(lt.CUSTOMER_ID, tr.CLTV, tr.TIER)


def cltv_tier_edges(spark: SparkSession, folder: str) -> DataFrame:
    scores = scored_rows(spark, folder)
    return tr.tier_edges_frame(spark, tr.tier_edges(scores))


def top_cltv(spark: SparkSession, folder: str) -> DataFrame:
    return tr.top_lifetime_value(_tiered(spark, folder)[2], 20)


def cltv_segment_summary(spark: SparkSession, folder: str, out_dir: str | None = None,
                         export: bool = True) -> DataFrame:
    summary = tr.tier_summary(_tiered(spark, folder)[2])
    if export:
        s.write_csv(summary, _out(spark, out_dir, "cltv_segment_summary"), single_file=True)
    return summary


def approx_cltv_tiers(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    scores = scored_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    edges = tr.approx_tier_edges(scores, rank_error=rank_error)
    return tr.assign_tiers(scores, edges).select(lt.CUSTOMER_ID, tr.CLTV, tr.TIER)


def cltv_horizons(spark: SparkSession, folder: str, bg: md.BetaGeoParams = DECLARED_BGNBD,
                  gg: md.GammaGammaParams = DECLARED_GAMMA_GAMMA) -> DataFrame:
    """CLTV of every model row under every (months, discount) setting.

    Expected purchases are evaluated once per row at each month end up to the
    longest horizon; each setting then sums its own discounted increments.
    """
    return horizon_values(model_rows(spark, folder), s.read_table(spark, folder, "cltv_settings"), bg, gg)


def horizon_values(features: DataFrame, settings: DataFrame, bg: md.BetaGeoParams, gg: md.GammaGammaParams,
                   at_once: int = 256) -> DataFrame:
    """CLTV of every model row under every row of ``settings``, ``at_once`` of them in one pass over the rows."""
    found = [(int(i), int(months), float(rate)) for i, months, rate in
             settings.select("setting_id", "months", "monthly_discount_rate").collect()]
    if not found:
        return literal_frame(features.sparkSession, [], "setting_id bigint, customer_id string, cltv double")
    parts = []
    for first in range(0, len(found), at_once):
        group = found[first:first + at_once]
        sums = md.discounted_purchases_by_setting(bg, [(months, rate) for _, months, rate in group])
        ids = F.array(*[F.lit(i).cast(T.LongType()) for i, _, _ in group])
        rows = features.select(lt.CUSTOMER_ID, md.expected_order_value(gg).alias("_value"), sums.alias("_sums"))
        each = rows.select(lt.CUSTOMER_ID, "_value", F.posexplode("_sums").alias("_i", "_sum"))
        parts.append(each.select(ids[F.col("_i")].alias("setting_id"), lt.CUSTOMER_ID, (F.col("_value") * F.col("_sum")).alias(tr.CLTV)))
    return reduce(DataFrame.union, parts)


def monthly_purchase_forecast(spark: SparkSession, folder: str, months: int = 6,
                              bg: md.BetaGeoParams = DECLARED_BGNBD,
                              gg: md.GammaGammaParams = DECLARED_GAMMA_GAMMA) -> DataFrame:
    """Six rows per model row: expected purchases in month i and their discounted value."""
    terms = md.series_terms(bg, months * md.WEEKS_PER_MONTH)
    ys = [F.lit(0.0)] + [md.expected_purchases(bg, i * md.WEEKS_PER_MONTH, terms=terms)
                         for i in range(1, months + 1)]
    value = md.expected_order_value(gg)
    rows = model_rows(spark, folder)
    per_month = F.array(*[F.struct(F.lit(i).cast(T.IntegerType()).alias("month"),
                                   (ys[i] - ys[i - 1]).alias("exp_purchases"))
                          for i in range(1, months + 1)])
    exploded = rows.select(lt.CUSTOMER_ID, value.alias("_value"), F.inline(per_month))
    return exploded.select(
        lt.CUSTOMER_ID, "month", "exp_purchases",
        (F.col("_value") * F.col("exp_purchases")
         / F.pow(F.lit(1.0 + md.MONTHLY_DISCOUNT), F.col("month").cast(T.DoubleType()))
         ).alias("discounted_value"))


def forecast_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    scores = scored_rows(spark, folder, keep=[s.CHANNEL])
    return scores.groupBy(s.CHANNEL).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_rows"),
        sum_or_zero("exp_sales_3_month").alias("sum_exp_sales_3_month"),
        sum_or_zero("exp_sales_6_month").alias("sum_exp_sales_6_month"),
        sum_or_zero(tr.CLTV).alias("sum_cltv"))


def segment_tier_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows per (RFM segment, CLTV tier); a model row of an unscored id has a null segment."""
    tiered = _tiered(spark, folder)[2].select(F.col(lt.CUSTOMER_ID).alias(s.ID), tr.TIER)
    _, scores = _scored(spark, folder)
    segmented = rfm.rfm_segments(scores).select(s.ID, rfm.SEGMENT)
    joined = attach_per_key(tiered, segmented, s.ID, how="left")
    return (joined.groupBy(rfm.SEGMENT, tr.TIER)
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_rows")))


def customer_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scored customer: RFM scores and segment with its model rows' best CLTV."""
    tiered = _tiered(spark, folder)[2]
    per_id = (tiered.groupBy(lt.CUSTOMER_ID)
              .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n_model_rows"),
                   F.max(tr.CLTV).alias("max_cltv"),
                   F.max_by(F.col(tr.TIER), F.col(tr.CLTV)).alias("best_tier"))
              .withColumnRenamed(lt.CUSTOMER_ID, s.ID))
    _, scores = _scored(spark, folder)
    segmented = rfm.rfm_segments(scores)
    joined = segmented.join(per_id, s.ID, "left")
    return joined.select(s.ID, rfm.RECENCY, rfm.FREQUENCY, rfm.MONETARY, rfm.RF_SCORE, rfm.SEGMENT,
                         F.coalesce(F.col("n_model_rows"), F.lit(0)).cast(T.LongType()).alias("n_model_rows"),
                         "max_cltv",
                         F.when(F.col("max_cltv").isNotNull(), F.col("best_tier")).alias("best_tier"))


# ---------------------------------------------------------------- full lifetime-value job

def fit_models(features: DataFrame) -> tuple[DataFrame, dict[str, md.FitResult]]:
    """Cache the model rows and fit BG/NBD (penalty 0.001) and Gamma-Gamma (0.01) side by side."""
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    features.count()  # fill the cache once before both fits read it side by side
    fits = run_concurrently({
        "bgnbd": lambda: md.fit_bgnbd(features, penalizer=md.BGNBD_PENALTY),
        "gamma_gamma": lambda: md.fit_gamma_gamma(features, penalizer=md.GAMMA_GAMMA_PENALTY)})
    return features, fits


def fit_and_score(features: DataFrame, month: int = 6) -> tuple[DataFrame, dict]:
    """Fit both models on the model rows, score them for ``month`` months and tier them."""
    features, fits = fit_models(features)
    bg_fit, gg_fit = fits["bgnbd"], fits["gamma_gamma"]
    scores = md.score_lifetime(features, bg_fit.params, gg_fit.params, month)
    scores = scores.select(*SCORE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    edges = tr.tier_edges(scores)
    return tr.assign_tiers(scores, edges), {"bgnbd": bg_fit, "gamma_gamma": gg_fit, "edges": edges}


def cltv_prediction(spark: SparkSession, folder: str, month: int = 6, out_dir: str | None = None,
                    export: bool = True) -> DataFrame:
    """Cap, build model rows, fit BG/NBD (penalty 0.001) and Gamma-Gamma (0.01), score
    ``month`` months of CLTV and tier; exports the table and the tier summary."""
    tiered, _ = fit_and_score(model_rows(spark, folder), month)
    if export:
        out = out_dir or run_folder(spark, "cltv_prediction")
        s.write_csv(tiered, f"{out}/cltv_table")
        s.write_csv(tr.tier_summary(tiered), f"{out}/cltv_tier_summary", single_file=True)
    return tiered


def model_fit_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """How both fits converged, one row per fitted parameter: rows used, the penalised
    objective at the optimum, Newton iterations, the largest gradient entry (in
    log-parameters) and the parameter's value. Lets a scheduled run check its fits
    without reading logs."""
    _, fits = fit_models(model_rows(spark, folder))
    rows = []
    for model, fit in fits.items():
        for name, value in fit.params.__dict__.items():
            rows.append((model, fit.n, fit.objective, fit.iterations, fit.gradient_norm,
                         name, float(value)))
    return literal_frame(spark, rows, "model string, n bigint, objective double, iterations int, "
                                      "gradient_norm double, parameter string, value double")


def cltv_horizons_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """CLTV of every model row under every horizon and discount setting, with both
    models fitted on the same rows instead of declared parameters."""
    features, fits = fit_models(model_rows(spark, folder))
    return horizon_values(features, s.read_table(spark, folder, "cltv_settings"), fits["bgnbd"].params, fits["gamma_gamma"].params)


def cltv_report_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole lifetime-value report with fitted models; returns the tier summary."""
    out = out_dir or run_folder(spark, "cltv_report_run")
    raw = raw_snapshot(spark, folder)
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    side = {"table_shape": pf.table_shape(raw), "column_profile": pf.column_profile(raw),
            "describe_numeric": pf.describe_numeric(raw, doubles), "null_counts": pf.null_counts(raw)}
    typed = s.type_snapshot(raw)  # not cached, as in rfm_campaign_run
    fences = ol.outlier_fences(typed)
    side["outlier_fences"] = ol.fences_frame(spark, fences)
    capped = ol.cap_outliers(typed, fences)
    side["cap_outliers"] = capped
    features = lt.lifetime_features(capped, pr.analysis_date_value(typed))
    tiered, fits = fit_and_score(features, 6)
    side["top_expected_3m"] = pr.top_k(tiered, "exp_sales_3_month", 10, id_col=lt.CUSTOMER_ID)
    side["top_expected_6m"] = pr.top_k(tiered, "exp_sales_6_month", 10, id_col=lt.CUSTOMER_ID)
    side["top_expected_value"] = pr.top_k(tiered, "exp_average_value", 10, id_col=lt.CUSTOMER_ID)
    side["top_cltv"] = tr.top_lifetime_value(tiered, 20)
    summary = tr.tier_summary(tiered)
    side["cltv_tier_summary"] = summary
    writes = {name: (lambda name=name, frame=frame: s.write_csv(
        frame, f"{out}/{name}", single_file=name != "cap_outliers")) for name, frame in side.items()}
    writes["cltv_table"] = lambda: s.write_csv(tiered, f"{out}/cltv_table")
    run_concurrently(writes)
    return summary
