import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.functions import special
from custlens.operators import models as md
from custlens.plans import jobs

FEATURE_SCHEMA = ("customer_id string, recency_cltv_weekly double, T_weekly double, "
                  "frequency bigint, monetary_cltv_avg double")
CDNOW_BG = md.BetaGeoParams(0.243, 4.414, 0.793, 2.426)
CDNOW_GG = md.GammaGammaParams(6.25, 3.74, 15.44)


def one_customer(spark):
    return spark.createDataFrame([("c", 30.43, 38.86, 2, 22.35)], FEATURE_SCHEMA)


def test_expected_purchases_test_vector(spark):
    row = one_customer(spark).select(
        *[md.expected_purchases(CDNOW_BG, t).alias(f"y{t}") for t in (12, 24, 39)],
        md.expected_order_value(CDNOW_GG).alias("value"),
        md.lifetime_value(CDNOW_BG, CDNOW_GG, 6).alias("cltv"),
        md.expected_purchases(md.BetaGeoParams(0.243, 4.414, 1.0, 2.426), 39).alias("limit")).first()
    assert row["y12"] == pytest.approx(0.424116, abs=1e-6)
    assert row["y24"] == pytest.approx(0.802290, abs=1e-6)
    assert row["y39"] == pytest.approx(1.226028, abs=1e-6)
    assert row["value"] == pytest.approx(24.663714, abs=1e-6)
    assert row["cltv"] == pytest.approx(20.600636, abs=1e-6)
    assert row["limit"] == pytest.approx(1.102137, abs=1e-6)


def test_expected_purchases_rise_with_horizon(spark, sf0001):
    rows = jobs.model_rows(spark, sf0001)
    ys = rows.select(*[md.expected_purchases(jobs.DECLARED_BGNBD, t).alias(f"y{t}")
                       for t in (4, 12, 24, 52)]).toPandas()
    assert (ys.diff(axis=1).iloc[:, 1:] > 0).all().all()


def test_bgnbd_loglik_matches_direct_formula(spark):
    data = [("a", 10.0, 40.0, 3, 20.0), ("b", 0.0, 5.0, 2, 10.0), ("c", 100.0, 120.0, 7, 55.5)]
    df = spark.createDataFrame(data, FEATURE_SCHEMA)
    p = md.BetaGeoParams(1.3, 20.0, 0.4, 2.5)
    got = md.bgnbd_loglik(df, p).first()
    want = 0.0
    for _, t, big_t, x, _ in data:
        r, al, a, b = p.r, p.alpha, p.a, p.b
        want += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(al) + math.lgamma(a + b)
                 + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x)
                 + math.log((al + big_t) ** -(r + x) + a / (b + x - 1) * (al + t) ** -(r + x)))
    assert got["n"] == 3
    assert got["ll_sum"] == pytest.approx(want, rel=1e-12)


def test_gamma_gamma_loglik_matches_direct_formula(spark):
    data = [("a", 10.0, 40.0, 3, 20.0), ("b", 0.0, 5.0, 2, 10.0), ("c", 100.0, 120.0, 7, 55.5)]
    df = spark.createDataFrame(data, FEATURE_SCHEMA)
    p = md.GammaGammaParams(4.5, 1.25, 4.4)
    got = md.gamma_gamma_loglik(df, p).first()
    want = sum(math.lgamma(p.p * x + p.q) - math.lgamma(p.p * x) - math.lgamma(p.q) + p.q * math.log(p.v)
               + (p.p * x - 1) * math.log(m) + p.p * x * math.log(x) - (p.p * x + p.q) * math.log(x * m + p.v)
               for _, _, _, x, m in data)
    assert got["ll_sum"] == pytest.approx(want, rel=1e-12)


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs.model_rows(spark, sf001).persist()


def penalised_bgnbd(features, p: md.BetaGeoParams, scale: float) -> float:
    scaled = features.select(F.col("frequency"), (F.col("recency_cltv_weekly") / scale).alias("recency_cltv_weekly"),
                             (F.col("T_weekly") / scale).alias("T_weekly"))
    q = md.BetaGeoParams(p.r, p.alpha / scale, p.a, p.b)
    row = md.bgnbd_loglik(scaled, q).first()
    return -row["ll_mean"] + md.BGNBD_PENALTY * (q.r ** 2 + q.alpha ** 2 + q.a ** 2 + q.b ** 2)


def test_bgnbd_fit_is_a_minimum_from_two_starts(features):
    first = md.fit_bgnbd(features)
    second = md.fit_bgnbd(features, initial=md.BetaGeoParams(3.0, 100.0, 0.5, 2.0))
    assert first.gradient_norm < 1e-6
    for name in ("r", "alpha", "a", "b"):
        assert getattr(first.params, name) == pytest.approx(getattr(second.params, name), rel=1e-5)
    scale = features.agg(F.max("T_weekly")).first()[0]
    best = penalised_bgnbd(features, first.params, scale)
    assert best == pytest.approx(first.objective, rel=1e-9)
    for name in ("r", "alpha", "a", "b"):
        for step in (0.99, 1.01):
            p = first.params.__dict__.copy()
            p[name] *= step
            assert penalised_bgnbd(features, md.BetaGeoParams(**p), scale) > best


def test_gamma_gamma_fit_is_a_minimum(features):
    fit = md.fit_gamma_gamma(features)
    assert fit.gradient_norm < 1e-6

    def objective(p):
        row = md.gamma_gamma_loglik(features, p).first()
        return -row["ll_mean"] + md.GAMMA_GAMMA_PENALTY * (p.p ** 2 + p.q ** 2 + p.v ** 2)

    best = objective(fit.params)
    assert best == pytest.approx(fit.objective, rel=1e-9)
    for name in ("p", "q", "v"):
        for step in (0.99, 1.01):
            p = fit.params.__dict__.copy()
            p[name] *= step
            assert objective(md.GammaGammaParams(**p)) > best


def test_monthly_forecast_sums_to_cltv(spark, sf0001):
    monthly = jobs.monthly_purchase_forecast(spark, sf0001)
    per_row = monthly.groupBy("customer_id").agg(F.sum("discounted_value").alias("s"),
                                                F.min("exp_purchases").alias("lo"), F.count("*").alias("n"))
    scores = jobs.cltv_scores(spark, sf0001).groupBy("customer_id").agg(F.sum("cltv").alias("cltv"))
    both = per_row.join(scores, "customer_id").toPandas()
    assert (both["lo"] >= 0).all()
    assert np.allclose(both["s"], both["cltv"], rtol=1e-9)


def test_horizon_setting_one_reproduces_cltv_scores(spark, sf0001):
    horizons = jobs.cltv_horizons(spark, sf0001).where("setting_id = 1")
    scores = jobs.cltv_scores(spark, sf0001)
    a = sorted(horizons.select("customer_id", "cltv").collect())
    b = sorted(scores.select("customer_id", "cltv").collect())
    assert len(a) == len(b)
    assert all(x[0] == y[0] and x[1] == pytest.approx(y[1], rel=1e-9) for x, y in zip(a, b))


def test_newton_stops_on_a_tiny_newton_step_when_the_gradient_has_a_floor():
    # Quadratic with its minimum at theta = (1, -2), but every gradient carries
    # an error of 2e-8 whose sign changes from one evaluation to the next, as
    # rounding in large sums does: the gradient test alone can never pass, the
    # Newton step test must.
    centre = np.array([1.0, -2.0])
    hess = np.array([[2.0, 0.3], [0.3, 1.0]])
    calls = []

    def evaluate(theta):
        calls.append(1)
        d = theta - centre
        bias = np.array([2e-8, -2e-8]) * (-1) ** len(calls)
        return 0.5 * float(d @ hess @ d), hess @ d + bias, hess

    theta, _, iters, gnorm = md._newton_minimise(evaluate, np.zeros(2), 1e-8, 50, "test")
    assert gnorm >= 1e-8
    assert iters < 10
    assert theta == pytest.approx(centre, abs=1e-6)


def test_newton_fails_rather_than_returning_when_it_cannot_descend():
    def evaluate(theta):
        # A gradient that points the wrong way: no step ever lowers the objective.
        return float(theta @ theta), -2 * theta - 1.0, np.eye(len(theta))

    with pytest.raises(md.ModelFitError):
        md._newton_minimise(evaluate, np.ones(2), 1e-8, 50, "test")


def test_gamma_functions_of_columns_match_the_driver(spark):
    values = [1e-3, 0.24, 1.0, 2.0, 7.5, 33.0, 1e4, 3e8]
    got = spark.createDataFrame([(v,) for v in values], "z double").selectExpr(
        "z", *[f"{f('z')} AS f{i}" for i, f in enumerate((special.lgamma_sql, special.digamma_sql, special.trigamma_sql))]).collect()
    for z, *found in got:
        assert found == pytest.approx([math.lgamma(z), special.digamma(z), special.trigamma(z)], rel=1e-11, abs=1e-13)


def test_likelihoods_and_fits_take_any_number_of_order_counts(spark):
    # Made-up customers, each with an order count of its own.
    rows = spark.range(200_000).selectExpr(
        "CAST(id AS STRING) AS customer_id", "50.0D + 40 * sin(id) AS recency_cltv_weekly", "100.0D + id % 7 AS T_weekly",
        "2 + id AS frequency", "20.0D + 15 * cos(id * id) AS monetary_cltv_avg").persist()
    p, g = md.BetaGeoParams(1.3, 20.0, 0.4, 2.5), md.GammaGammaParams(4.5, 1.25, 4.4)
    assert md.bgnbd_loglik(rows, p).first()["n"] == 200_000
    assert math.isfinite(md.bgnbd_loglik(rows, p).first()["ll_sum"]) and math.isfinite(md.gamma_gamma_loglik(rows, g).first()["ll_sum"])
    assert md.fit_bgnbd(rows).n == md.fit_gamma_gamma(rows).n == 200_000


def test_fit_diagnostics_report_the_fits_of_the_fit_queries(spark, sf0001):
    diag = jobs.model_fit_diagnostics(spark, sf0001).collect()
    assert sorted((r["model"], r["parameter"]) for r in diag) == sorted(
        [("bgnbd", p) for p in ("r", "alpha", "a", "b")] + [("gamma_gamma", p) for p in ("p", "q", "v")])
    bg = jobs.bgnbd_fit(spark, sf0001).first()
    gg = jobs.gamma_gamma_fit(spark, sf0001).first()
    for r in diag:
        fit = bg if r["model"] == "bgnbd" else gg
        assert r["n"] == fit["n"]
        assert r["value"] == pytest.approx(fit[r["parameter"]], rel=1e-9)
        assert r["iterations"] >= 1
        assert r["gradient_norm"] < 1e-6


def test_fitted_horizon_setting_one_reproduces_cltv_prediction(spark, sf0001):
    horizons = jobs.cltv_horizons_fitted(spark, sf0001).where("setting_id = 1")
    tiered = jobs.cltv_prediction(spark, sf0001, export=False)
    a = sorted(horizons.select("customer_id", "cltv").collect())
    b = sorted(tiered.select("customer_id", "cltv").collect())
    assert len(a) == len(b) > 0
    assert all(x[0] == y[0] and x[1] == pytest.approx(y[1], rel=1e-9) for x, y in zip(a, b))


def test_monthly_series_matches_single_horizons_for_long_series(spark):
    # A small alpha and two years of months need well over 48 series terms.
    params = md.BetaGeoParams(1.54, 24.0, 0.24, 3.65)
    assert md.series_terms(params, 24 * md.WEEKS_PER_MONTH) > md.HORNER_MAX_TERMS
    df = spark.createDataFrame([("a", 30.43, 38.86, 2, 22.35), ("b", 0.0, 5.0, 1, 10.0),
                                ("c", 100.0, 300.0, 40, 55.0)], FEATURE_SCHEMA)
    cols = [md.expected_purchases_by_month(params, 24).alias("y")]
    cols += [md.expected_purchases(params, i * md.WEEKS_PER_MONTH, terms=md.series_terms(
        params, 24 * md.WEEKS_PER_MONTH)).alias(f"y{i}") for i in (1, 6, 24)]
    for row in df.select(*cols).collect():
        assert row["y"][0] == 0.0
        for i in (1, 6, 24):
            assert row["y"][i] == pytest.approx(row[f"y{i}"], rel=1e-12)


def test_horizon_settings_share_one_series_in_numpy(spark, sf0001):
    features = jobs.model_rows(spark, sf0001)
    settings = spark.createDataFrame([(1, 6, 0.01), (2, 1, 0.0), (3, 30, 0.02)], "setting_id long, months int, monthly_discount_rate double")
    value = lambda at_once: jobs.horizon_values(features, settings, jobs.DECLARED_BGNBD, jobs.DECLARED_GAMMA_GAMMA, at_once)
    found = value(256)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    sums = lambda df: {r[0]: (r[1], r[2]) for r in df.groupBy("setting_id").agg(F.count("cltv"), F.sum("cltv")).collect()}
    plain = {i: features.select(md.lifetime_value(jobs.DECLARED_BGNBD, jobs.DECLARED_GAMMA_GAMMA, months, rate).alias("v")).agg(F.count("v"), F.sum("v")).first()
             for i, months, rate in settings.collect() if months < 12}
    one, two = sums(found), sums(value(2))
    assert one.keys() == two.keys() == {1, 2, 3}
    for i in one:
        assert one[i] == pytest.approx(two[i], rel=1e-11)
    for i, row in plain.items():
        assert one[i] == pytest.approx(tuple(row), rel=1e-9)
