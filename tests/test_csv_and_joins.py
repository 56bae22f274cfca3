import datetime as dt
import tempfile

from pyspark.sql import functions as F

from custlens.operators.joins import attach_per_key, checked_broadcast_join, hot_keys
from custlens.sources import snapshot as s

from .frames import assert_same_rows


def odd_rows():
    """Rows made up for the test: zero-padded ids, quotes, commas, newlines, tabs, empty text."""
    base = dict(last_order_channel="store", first_order_date=dt.date(2020, 1, 1),
                last_order_date=dt.date(2021, 1, 1), last_order_date_online=None,
                last_order_date_offline=dt.date(2021, 1, 1), order_num_total_ever_online=0.0,
                order_num_total_ever_offline=2.0, customer_value_total_ever_offline=10.25,
                customer_value_total_ever_online=0.0,
                extracted_at=dt.datetime(2024, 6, 1, 12, 30, 45, 123456))
    texts = ["[KADIN, ERKEK]", 'say "x", y', "line one\nline two", "\ttab\t", "", None,
             "ÇOCUK, KADİN", "ＫＡＤＩＮ", "NA", "\\N-like? no", "\\N", "\\\\N"]
    rows = []
    for i, t in enumerate(texts):
        r = dict(base)
        r.update(master_id=f"00{i}" if i % 2 else f" id{i} ", order_channel=t if i < 6 else "web_mobile",
                 interested_in_categories_12=t)
        if i == 3:
            r["customer_value_total_ever_online"] = None
        rows.append(tuple(r[f.name] for f in s.TYPED_SCHEMA.fields))
    return rows


def test_csv_round_trip_keeps_everything(spark):
    df = spark.createDataFrame(odd_rows(), s.TYPED_SCHEMA)
    path = tempfile.mkdtemp(prefix="custlens-csv-") + "/out"
    s.write_csv(df, path)
    back = s.read_csv(spark, path, s.TYPED_SCHEMA)
    assert_same_rows(back.toPandas(), df.toPandas(), rel=0, abs_tol=0)


def test_attach_per_key_equals_plain_join(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(300)] + [("unscored", i) for i in range(200)]
                                 + [(f"k{i}", i) for i in range(50)] + [("missing", 1), (None, 2)], "id string, v long")
    keyed = rows.select("id").distinct().where("id not in ('missing', 'unscored')").withColumn("w", F.length("id"))
    for how in ("inner", "left"):
        want = rows.join(keyed, "id", how).toPandas()
        for hot_rows in (100, 1000):
            got = attach_per_key(rows, keyed, "id", how=how, hot_rows=hot_rows).toPandas()
            assert_same_rows(got[list(want.columns)], want)


def test_hot_keys_are_found_even_if_no_row_attaches_to_them(spark):
    # Made-up ids: one holds a third of the rows and is missing on the other side.
    rows = spark.range(30_000).selectExpr("IF(id % 3 = 0, 'unscored', CAST(id AS STRING)) AS id")
    keyed = rows.where("id <> 'unscored'").withColumn("w", F.lit(1))
    assert hot_keys(rows, "id", 5000) == ["unscored"]
    joined = attach_per_key(rows, keyed, "id", hot_rows=5000)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "= unscored" in plan and joined.count() == 20_000


def test_checked_broadcast_join_salts_beyond_the_limit(spark):
    big = spark.createDataFrame([(f"c{i}", f"s{i % 3}") for i in range(200)], "id string, seg string")
    small = spark.createDataFrame([(f"s{i % 3}", i) for i in range(12)], "seg string, campaign long")
    want = big.join(small, "seg").toPandas()
    for limit in (100, 5):
        got = checked_broadcast_join(big, small, "seg", max_rows=limit, salt_column="id",
                                     salt_buckets=4).toPandas()
        assert_same_rows(got[list(want.columns)], want)
