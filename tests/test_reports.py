import os
import re

import pytest
from pyspark.sql import functions as F

from custlens.operators import rfm
from custlens.plans import jobs
from custlens.session import run_concurrently


def test_run_concurrently_keeps_names_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setJobGroup("concurrency-test", "concurrency-test")
    try:
        results = run_concurrently({
            "small": lambda: spark.range(10).count(),
            "large": lambda: spark.range(1000).selectExpr("sum(id)").first()[0],
            "group": lambda: sc.getLocalProperty("spark.jobGroup.id")})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == {"small": 10, "large": 499500, "group": "concurrency-test"}

    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        run_concurrently({"ok": lambda: 1, "bad": fail})


def test_rfm_campaign_run_exports_every_table(spark, sf0001, out_dir):
    result = jobs.rfm_campaign_run(spark, sf0001, out_dir=out_dir)
    audiences = {r["audience"] for r in result.collect()}
    assert audiences <= {"new_brand", "discount"}
    expected = {"table_shape", "column_profile", "null_counts", "describe_numeric",
                "channel_summary", "top_by_spend", "top_by_orders", "rfm_segment_summary",
                "rfm_table", "audience_new_brand", "audience_discount"}
    assert set(os.listdir(out_dir)) == expected
    for name in expected:
        assert "_SUCCESS" in os.listdir(os.path.join(out_dir, name))
    rows = spark.read.option("header", True).csv(os.path.join(out_dir, "audience_discount")).count()
    assert rows == result.filter("audience = 'discount'").count()


def test_cltv_report_run_exports_every_table(spark, sf0001, out_dir):
    summary = jobs.cltv_report_run(spark, sf0001, out_dir=out_dir).collect()
    assert [r["cltv_segment"] for r in summary] == ["A", "B", "C", "D"]
    expected = {"table_shape", "column_profile", "describe_numeric", "null_counts", "outlier_fences",
                "cap_outliers", "top_expected_3m", "top_expected_6m", "top_expected_value", "top_cltv",
                "cltv_table", "cltv_tier_summary"}
    assert set(os.listdir(out_dir)) == expected
    table_rows = spark.read.option("header", True).csv(os.path.join(out_dir, "cltv_table")).count()
    assert table_rows == sum(r["customers"] for r in summary)


def test_segments_follow_the_rules_and_work_out_the_code_once(spark):
    codes = [f"{i}{j}" for i in range(7) for j in range(7)] + [None, "555"]
    found = spark.createDataFrame([(c,) for c in codes], "code string").select("code", rfm.segment_of("code")).collect()
    rule = lambda code: next((name for pattern, name in rfm.SEGMENT_RULES if code and re.fullmatch(pattern, code)), None)
    assert all(name == rule(code) for code, name in found)
    assert str(rfm.segment_of(F.concat(F.lit("5"), F.lit("5")))).count("concat") == 1
