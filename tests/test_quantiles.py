import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlens.operators import quantiles as qt
from custlens.operators import rfm
from custlens.operators.outliers import outlier_fences, cap_outliers


def frame(spark, values, name="v"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def numpy_quantile(values, p):
    arr = np.sort(np.array([v for v in values if v is not None and not np.isnan(v)], dtype=float))
    return float(np.quantile(arr, p, method="linear"))


@pytest.mark.parametrize("finish_rows", [200_000, 40])
def test_order_statistics_match_sorted_values(spark, finish_rows):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 50, 3000).astype(float)) + list(rng.normal(0, 10, 3000))
    values += [0.0] * 2000  # one value holding a quarter of the rows
    df = frame(spark, values).repartition(5)
    long = qt.long_values(df, ["v"])
    counts = qt.group_counts(long)
    ks = [0, 1, 17, 2500, 4000, 6999, len(values) - 1]
    got = qt.order_statistics(long, {"v": ks}, counts, finish_rows=finish_rows, accuracy=200)
    ordered = np.sort(values)
    for k in ks:
        assert got[("v", k)] == ordered[k]


def test_exact_quantiles_skip_null_and_nan(spark):
    values = [3.0, None, 1.0, float("nan"), 2.0, 10.0, 7.5]
    q, counts = qt.exact_quantiles(frame(spark, values), ["v"], [0.01, 0.25, 0.5, 0.99])
    assert counts["v"] == 5
    for p in (0.01, 0.25, 0.5, 0.99):
        assert q[("v", p)] == pytest.approx(numpy_quantile(values, p), rel=1e-12)


def test_bins_follow_qcut_not_ntile(spark):
    df = frame(spark, range(1, 8))
    edges = qt.quantile_edges(df, "v", 5)
    got = [r["b"] for r in df.orderBy("v").select(qt.bin_by_edges("v", edges).alias("b")).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_equal_edges_fail(spark):
    with pytest.raises(qt.EqualEdgesError):
        qt.quantile_edges(frame(spark, [1, 1, 1, 1, 2]), "v", 5)


def test_bins_match_pandas_qcut_on_random_samples(spark):
    rng = np.random.default_rng(3)
    for n in (11, 57, 400):
        values = np.round(rng.gamma(2.0, 50.0, n), 2)
        df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, v double")
        edges = qt.quantile_edges(df, "v", 5)
        got = df.orderBy("i").select(qt.bin_by_edges("v", edges).alias("b")).toPandas()["b"].tolist()
        want = pd.qcut(values, 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
        assert got == want


def test_frequency_ties_break_by_id(spark):
    metrics = spark.createDataFrame([(i, 3.0) for i in "edcba"], "master_id string, frequency double")
    ranked = rfm.frequency_rank(metrics)
    score = rfm.frequency_score(rfm.frequency_cuts(metrics, 5, dict.fromkeys(range(5), 3.0)))
    rows = ranked.select("master_id", rfm.FREQUENCY_RANK, score.alias("s")).collect()
    assert {r["master_id"]: (r[rfm.FREQUENCY_RANK], r["s"]) for r in rows} == {
        "a": (1, 1), "b": (2, 2), "c": (3, 3), "d": (4, 4), "e": (5, 5)}


def test_ordinal_rank_over_many_partitions(spark):
    rng = np.random.default_rng(11)
    data = [(f"id{i:05d}", float(rng.integers(1, 6))) for i in rng.permutation(2000)]
    df = spark.createDataFrame(data, "master_id string, frequency double").repartition(7)
    ranked = qt.ordinal_rank(df, ["frequency", "master_id"], "k", num_partitions=6).toPandas()
    want = sorted(data, key=lambda r: (r[1], r[0]))
    got = ranked.sort_values("k")
    assert got["k"].tolist() == list(range(1, 2001))
    assert got["master_id"].tolist() == [r[0] for r in want]


def test_rank_quintile_matches_qcut_of_ranks(spark):
    for n in list(range(2, 40)) + [101, 257]:
        df = spark.range(1, n + 1).select(F.format_string("c%04d", "id").alias("master_id"), F.lit(2.0).alias("frequency"))
        score = rfm.frequency_score(rfm.frequency_cuts(df, n, dict.fromkeys(range(n), 2.0)))
        got = [r["s"] for r in df.orderBy("master_id").select(score.alias("s")).collect()]
        want = pd.qcut(np.arange(1, n + 1), 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
        assert got == want, n


def test_fences_and_capping(spark):
    values = [0.0, 0.0] + [1.0] * 98 + [50.0, None]
    df = spark.createDataFrame([(f"c{i}", v, 1.0, 1.0, 1.0) for i, v in enumerate(values)],
                               "master_id string, order_num_total_ever_online double, "
                               "order_num_total_ever_offline double, customer_value_total_ever_offline double, "
                               "customer_value_total_ever_online double")
    fences = outlier_fences(df, ["order_num_total_ever_online"])
    assert fences["order_num_total_ever_online"][2:] == (-2, 2)
    capped = cap_outliers(df, fences).select("master_id", "order_num_total_ever_online").collect()
    by_id = {r["master_id"]: r["order_num_total_ever_online"] for r in capped}
    assert by_id["c100"] == 2 and by_id["c101"] is None and by_id["c0"] == 0


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(5)
    values = rng.lognormal(3, 1, 20000)
    df = frame(spark, values)
    probs = [0.01, 0.5, 0.99]
    got = qt.approx_quantiles(df, "v", probs, rank_error=0.001)
    ordered = np.sort(values)
    n = len(values)
    for p, v in zip(probs, got):
        ranks = np.nonzero(ordered == v)[0] + 1
        assert ranks.size and min(abs(ranks - p * n)) <= 0.001 * n + 1


@pytest.mark.parametrize("accuracy,finish_rows", [(10_000, 200_000), (100, 200_000), (50, 30)])
def test_exact_quantiles_on_every_path(spark, accuracy, finish_rows):
    rng = np.random.default_rng(19)
    values = list(np.round(rng.gamma(2.0, 40.0, 5000), 2)) + [0.0] * 1500 + [None] * 30
    df = frame(spark, values).repartition(6)
    probs = [0.0, 0.01, 0.2, 0.5, 0.77, 0.99, 1.0]
    q, counts = qt.exact_quantiles(df, ["v"], probs, accuracy=accuracy, finish_rows=finish_rows)
    for p in probs:
        assert q[("v", p)] == pytest.approx(numpy_quantile(values, p), rel=1e-12, abs=1e-12)


def test_interpolation_positions_are_exact_for_decimal_shares():
    from custlens.operators.quantiles import interpolation_positions

    assert interpolation_positions(91, 0.7) == (63, 63, 0.0)
    assert interpolation_positions(4, 1 / 3) == (1, 1, 0.0)
    assert interpolation_positions(6, 0.25) == (1, 2, 0.25)


@pytest.mark.parametrize("shared", ["", "a prefix of many bytes: "])
def test_frequency_scores_from_cut_points_equal_scores_from_ranks(spark, shared, monkeypatch):
    # Made-up customers: most tie on their frequency, so ids decide; some ids differ late or not in ASCII.
    rng = np.random.default_rng(11)
    ids = [f"{shared}{i:05x}" for i in rng.permutation(4000)] + [f"{shared}{i:03x}é" for i in range(300)] + [shared, shared + "0"]
    rows = [(c, int(i % 50), float(2 if i % 5 else 3 + i % 4), float(i + 1)) for i, c in enumerate(ids)]
    metrics = spark.createDataFrame(rows, "master_id string, recency long, frequency double, monetary double").repartition(5)
    monkeypatch.setattr(qt.texts_within_ties, "__kwdefaults__", {"last_rows": 7})
    got = rfm.rfm_scores(metrics).toPandas().set_index("master_id")["frequency_score"]
    order = pd.DataFrame(rows, columns=["id", "r", "f", "m"])
    order["bytes"] = order["id"].str.encode("utf-8")
    order = order.sort_values(["f", "bytes"])
    want = pd.qcut(np.arange(1, len(order) + 1), 5, labels=False) + 1
    assert (got.loc[order["id"]].to_numpy() == want).all()
