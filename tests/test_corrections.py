"""Edge cases of tables, model versions, metrics and busy keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txrisk.operators.linear_model import LinearModel, predict
from txrisk.operators.selection import row_cap
from txrisk.operators.windows import find_hot_keys
from txrisk.plans import standard
from txrisk.plans.model_jobs import evaluate_versions
from txrisk.streaming.ingest import ingest_available


def test_model_with_300_000_categories(spark):
    rows = [("(intercept)", None, 0.5, None), *(("customer_id", str(i), i / 1e6, 0.0) for i in range(300_000))]
    model = LinearModel.from_rows(rows, "m", 1)
    df = spark.range(299_998, 300_002).selectExpr(
        "id AS tx_id", "current_timestamp() AS tx_ts", "id AS customer_id", "1L AS terminal_id", "1.0D AS tx_amount", "0L AS tx_fraud"
    )
    assert sorted(round(r.logit, 6) for r in predict(df, model).collect()) == [0.5, 0.5, 0.799998, 0.799999]


@pytest.mark.parametrize("n", [40, 5000])
def test_row_cap_takes_the_first_rows_by_hash(spark, n):
    df = spark.range(2000).selectExpr("IF(id % 100 = 0, NULL, id % 700) AS tx_id", "id AS x")
    order = [F.md5(F.col("tx_id").cast("string")).asc(), F.col("tx_id").asc_nulls_first(), F.col("x").asc()]
    assert Counter(row_cap(df, n).collect()) == Counter(df.orderBy(*order).limit(n).collect())


def test_runs_share_a_lasting_root(spark, small_dir, scratch):
    spark.conf.set("spark.txrisk.root", scratch)
    try:
        once = standard.scoring_job(spark, small_dir).count()
        standard.scoring_job(spark, small_dir)
        assert spark.read.parquet(f"{scratch}/scoring_job/model_scores").count() == 2 * once
        first = standard.incremental_ingest(spark, small_dir).count()
        assert standard.incremental_ingest(spark, small_dir).count() == first
    finally:
        spark.conf.unset("spark.txrisk.root")


def test_stray_time_does_not_widen_buckets(spark):
    usual = spark.range(4000).selectExpr("1L AS k", "timestamp_seconds(1750000000 + id * 60) AS ts")
    stray = spark.createDataFrame([(1, 0)], "k long, s long").selectExpr("k", "timestamp_seconds(s) AS ts")
    ((_, width),) = find_hot_keys(usual.union(stray), "k", "ts", hot_rows=400)
    assert width <= 2 * 100 * 60
