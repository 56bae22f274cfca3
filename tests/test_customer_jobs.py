"""Customer history, control groups, next categories, reorder chances and order logs, against plain Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custlens.operators.categories import categories_in, next_category
from custlens.operators.control_groups import hold_back
from custlens.operators.order_log import snapshot_from_orders, split_orders
from custlens.plans import exports, jobs
from custlens.sources import snapshot as s


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_control_groups_are_exact_tenths_and_depend_on_the_seed_alone(spark):
    members = spark.range(5_019).select((F.col("id") % 2).alias("campaign_id"), F.concat(F.lit("c"), F.floor(F.col("id") / 2)).alias("master_id"),
                                        F.when(F.col("id") < 19, "few").otherwise("many").alias("segment"))
    groups = hold_back(members, seed=1)
    sizes = groups.groupBy("campaign_id", "segment").agg(F.count("*").alias("n"), F.count_if("is_control").alias("held")).collect()
    assert len(sizes) == 4 and all(r["held"] == r["n"] // 10 for r in sizes)
    assert rows_of(groups) == rows_of(hold_back(members.repartition(7), seed=1))
    held = lambda df, campaign: {r[0] for r in df.where(F.col("is_control") & (F.col("campaign_id") == campaign)).select("master_id").collect()}
    expected = 250 / 10  # of the customers held back in one draw, those also held back in an independent one
    assert abs(len(held(groups, 0) & held(groups, 1)) - expected) < 25
    assert abs(len(held(groups, 0) & held(hold_back(members, seed=2), 0)) - expected) < 25


def test_campaign_test_groups_cover_each_audience(spark, sf0001, out_dir):
    groups = jobs.campaign_test_groups(spark, sf0001, out_dir)
    reached = jobs.campaign_audiences(spark, sf0001, export=False).select("campaign_id", "master_id").distinct()
    assert rows_of(groups.select("campaign_id", "master_id")) == rows_of(reached)
    lists = [spark.read.csv(f"{out_dir}/campaign_test_groups/{name}", header=True).where("master_id is not null") for name in ("contact", "held_back")]
    assert lists[1].count() == groups.where("is_control").count() and lists[0].count() + lists[1].count() == groups.count()


def test_categories_fold_spelling():
    # Made-up spellings: lower case, full-width letters, dotted capital I, other separators and non-values.
    assert categories_in("[çocuk; KADİN,\uff25\uff36 , nan, [null], COCUK]") == ["COCUK", "KADIN", "EV"]
    assert categories_in("[]") == []


def test_next_category_against_every_pair_of_customers(spark, odd):
    owned = {}
    for row in pq.read_table(f"{odd}/shopper_profiles.parquet", columns=["master_id", "interested_in_categories_12"]).to_pylist():
        owned.setdefault(row["master_id"], set()).update(categories_in(row["interested_in_categories_12"] or ""))
    sets = {}
    for mine in owned.values():
        if mine:
            sets[frozenset(mine)] = sets.get(frozenset(mine), 0) + 1
    advice = {}
    for mine in sets:
        counts = {}
        for other, n in sets.items():
            for category in (other - mine) | {""} if mine <= other else ():
                counts[category] = counts.get(category, 0) + n
        alike = counts.pop("")
        best = min(counts, key=lambda c: (-counts[c], c), default=None)
        advice[mine] = (best, counts.get(best, 0), alike, counts.get(best, 0) / alike)
    found = {r[0]: tuple(r)[1:] for r in next_category(s.read_typed_snapshot(spark, f"{odd}/shopper_profiles.parquet")).collect()}
    assert found == {customer: advice[frozenset(mine)] for customer, mine in owned.items() if mine}


def test_reorder_model_beats_the_date_of_the_latest_order(spark, sf001):
    found = exports.reorder_propensity(spark, sf001).toPandas().set_index("master_id")
    last = pq.read_table(f"{sf001}/shopper_profiles.parquet").to_pandas().groupby("master_id")["last_order_date"].max()
    yes = found["ordered_again"].astype(bool)

    def area(scores):
        ranks = scores.rank()
        return (ranks[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())

    assert area(found["p_reorder"]) > area(last.reindex(found.index)) + 0.03
    assert found["p_reorder"].between(0, 1).all() and found["p_reorder"].mean() == pytest.approx(yes.mean(), abs=0.02)


def test_snapshot_from_a_small_order_log(spark):
    day = lambda *ymd: dt.datetime(*ymd, 12)
    orders = spark.createDataFrame([(1, 7, day(2023, 1, 5), 10.0, "store"), (2, 7, day(2024, 3, 1), 2.5, "web_mobile"), (3, 8, day(2023, 3, 1), 4.0, "store"),
                                    (4, 8, None, 9.0, "store"), (5, 9, day(2024, 1, 1), float("nan"), "store"), (6, 9, day(2024, 1, 1), 1.0, None)],
                                   "order_id long, customer_id long, ordered_at timestamp_ntz, amount double, channel string")
    lines = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (2, 3), (3, 2)], "order_id long, product_id long")
    products = spark.createDataFrame([(1, "SHOES"), (2, "BAGS"), (3, None)], "product_id long, category string")
    usable, aside = split_orders(orders)
    assert {r[0] for r in aside.select("order_id").collect()} == {4, 5, 6}
    rows = {r["master_id"]: r for r in snapshot_from_orders(usable, lines, products).collect()}
    assert set(rows) == {"7", "8"} and rows["8"]["interested_in_categories_12"] == "[]"
    assert (rows["7"]["order_channel"], rows["7"]["last_order_channel"], rows["7"]["interested_in_categories_12"]) == ("store", "web_mobile", "[BAGS, SHOES]")
    assert (rows["7"]["customer_value_total_ever_offline"], rows["7"]["order_num_total_ever_online"], rows["8"]["last_order_date_online"]) == (10.0, 1.0, None)
