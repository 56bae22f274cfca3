"""Jobs over two snapshot exports, churn and the CSV report, against pandas and the jobs they build on."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custlens.operators import audiences
from custlens.operators import lifetime as lt
from custlens.operators import models as md
from custlens.plans import exports, jobs
from custlens.sources import snapshot as s


def latest(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas().groupby("master_id")["last_order_date"].max()


def test_campaign_response_counts_customers_once(spark, sf0001):
    found = exports.campaign_response(spark, sf0001).toPandas().set_index("campaign_id")
    audiences = jobs.campaign_audiences(spark, sf0001, export=False).toPandas().drop_duplicates()
    before, after = latest(sf0001, "shopper_profiles"), latest(sf0001, "later_profiles")
    again = set(before.index[after.reindex(before.index).fillna("") > before])
    segments = jobs.rfm_segments(spark, sf0001).toPandas()
    for rule in pq.read_table(f"{sf0001}/campaign_rules.parquet").to_pylist():
        row, ids = found.loc[rule["campaign_id"]], set(audiences.loc[audiences["campaign_id"] == rule["campaign_id"], "master_id"])
        others = set(segments.loc[segments["segment"].isin(rule["segments"]), "master_id"]) - ids
        assert (row["n_customers"], row["n_responded"], row["n_others"]) == (len(ids), len(ids & again), len(others))
        assert not others or row["others_rate"] == pytest.approx(len(others & again) / len(others))


def test_merging_an_export_again_changes_nothing(spark, sf0001):
    typed = s.read_typed_snapshot(spark, f"{sf0001}/shopper_profiles.parquet")
    once = exports.merge_customers(typed)
    twice = exports.merge_customers(typed, once)
    assert once.exceptAll(twice).count() == 0 == twice.exceptAll(once).count()


def test_churn_risk_has_a_probability_for_every_model_row(spark, sf0001):
    found = exports.churn_risk(spark, sf0001)
    assert found.where(F.col("p_alive").between(0, 1)).count() == jobs.lifetime_features(spark, sf0001).count()


def test_report_from_csv_equals_report_from_table(spark, sf0001, out_dir):
    # Columns in another order, as other tools may write them.
    frame = pq.read_table(f"{sf0001}/shopper_profiles.parquet").to_pandas()
    path = f"{out_dir}/snapshot.csv"
    frame[frame.columns[::-1]].to_csv(path, index=False)
    got = exports.customer_report(s.read_csv_snapshot(spark, path)).toPandas()
    want = jobs.cltv_prediction(spark, sf0001, export=False).toPandas()
    assert len(got) == len(want) and got["cltv"].sum() == pytest.approx(want["cltv"].sum(), rel=1e-6)
    segments = jobs.rfm_segments(spark, sf0001).toPandas().set_index("master_id")["segment"]
    assert (got["segment"].fillna("") == got["customer_id"].map(segments).fillna("")).all()
    frame.drop(columns=["order_channel"]).to_csv(f"{out_dir}/short.csv", index=False)
    with pytest.raises(s.SnapshotSchemaError):
        s.read_csv_snapshot(spark, f"{out_dir}/short.csv")


def test_backtest_compares_customers_on_one_row_of_each_export(spark, sf0001):
    found = exports.cltv_backtest(spark, sf0001).toPandas().set_index("frequency").sort_index()
    rows = jobs.lifetime_features(spark, sf0001)
    bg, gg = jobs.bgnbd_fit(spark, sf0001).first(), jobs.gamma_gamma_fit(spark, sf0001).first()
    weeks = md.expected_purchases(md.BetaGeoParams(bg["r"], bg["alpha"], bg["a"], bg["b"]), 12.0)  # the exports are 84 days apart
    value = md.expected_order_value(md.GammaGammaParams(gg["p"], gg["q"], gg["v"]))
    want = rows.select(lt.CUSTOMER_ID, "frequency", weeks.alias("orders"), (weeks * value).alias("value")).toPandas()
    for name, side in (("shopper_profiles", "before"), ("later_profiles", "after")):
        t = pq.read_table(f"{sf0001}/{name}.parquet").to_pandas().drop_duplicates("master_id", keep=False).set_index("master_id")
        orders = t["order_num_total_ever_online"] + t["order_num_total_ever_offline"]
        spend = t["customer_value_total_ever_online"] + t["customer_value_total_ever_offline"]
        want = want.merge(orders.rename(f"orders_{side}"), left_on="customer_id", right_index=True)
        want = want.merge(spend.rename(f"spend_{side}"), left_on="customer_id", right_index=True)
    want = want[want["spend_after"].notna()]
    want["more_orders"], want["more_value"] = want["orders_after"] - want["orders_before"], want["spend_after"] - want["spend_before"]
    means = want.groupby("frequency")[["orders", "more_orders", "value", "more_value"]].mean()
    assert (found["customers"] == want.groupby("frequency").size()).all() and len(found) == len(means)
    for ours, theirs in zip(("mean_expected_orders", "mean_actual_orders", "mean_expected_value", "mean_actual_value"), means.columns):
        assert found[ours].to_numpy() == pytest.approx(means[theirs].to_numpy(), rel=1e-6, abs=1e-9)


def test_backtest_needs_a_later_export(spark, sf0001):
    typed = s.read_typed_snapshot(spark, f"{sf0001}/shopper_profiles.parquet")
    with pytest.raises(ValueError, match="must end after"):
        exports.backtest(typed, typed)


def test_a_saved_model_scores_its_own_export_as_the_full_job_does(spark, sf0001, out_dir):
    typed = s.read_typed_snapshot(spark, f"{sf0001}/shopper_profiles.parquet")
    learned = exports.learn_lifetime_model(typed)
    learned.save(spark, f"{out_dir}/model")
    model = exports.LifetimeModel.load(spark, f"{out_dir}/model")
    assert model == learned
    key = ["customer_id", "frequency", "monetary_cltv_avg", "T_weekly", "recency_cltv_weekly"]
    got = model.score(typed).toPandas().sort_values(key).reset_index(drop=True)
    want = jobs.cltv_prediction(spark, sf0001, export=False).toPandas().sort_values(key).reset_index(drop=True)
    assert got["cltv"].to_numpy() == pytest.approx(want["cltv"].to_numpy(), rel=1e-6) and (got["cltv_segment"] == want["cltv_segment"]).mean() > 0.999
    # Other rows do not matter as long as the analysis date stays.
    as_of = jobs.analysis_date(spark, sf0001).first()[0]
    part = model.score(typed.where("master_id < '8'"), as_of).toPandas().sort_values(key).reset_index(drop=True)
    assert part.equals(got[got["customer_id"] < "8"].reset_index(drop=True))


def test_campaign_patterns_match_alike_before_and_after_the_join(spark, sf0001, monkeypatch):
    rows = lambda: sorted(map(tuple, jobs.campaign_audiences(spark, sf0001, export=False).collect()))
    before = rows()
    monkeypatch.setattr(audiences, "MAX_PATTERNS", 0)
    assert before and rows() == before


def test_approximate_scores_and_fences_lie_within_their_rank_error(spark, sf0001):
    exact = jobs.rfm_scores(spark, sf0001).toPandas().set_index("master_id").sort_index()
    found = jobs.approx_rfm_scores(spark, sf0001).toPandas().set_index("master_id").sort_index()
    assert (found["frequency_score"] == exact["frequency_score"]).all()
    for score in ("recency_score", "monetary_score"):
        assert (found[score] != exact[score]).mean() <= 4 * 0.002 + 8 / len(exact)
    snapshot = pq.read_table(f"{sf0001}/shopper_profiles.parquet").to_pandas()
    for r in jobs.approx_outlier_fences(spark, sf0001).collect():
        values = snapshot[r["column_name"]].dropna()
        for name, p in (("p01", 0.01), ("p99", 0.99)):
            assert (values < r[name]).mean() - 0.002 <= p <= (values <= r[name]).mean() + 0.002
