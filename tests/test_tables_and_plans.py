"""Sinks and re-runs, CSV and text loads, and the shape of the main physical plans."""

from __future__ import annotations

import os

import pytest

from txrisk.plans import features as feat
from txrisk.plans import standard as std
from txrisk.sources.feed import read_table
from txrisk.sources.tables import SchemaMismatch, append_checked, read, write_if_absent


def test_append_refuses_other_schema(spark, scratch):
    path = scratch + "/scores"
    good = spark.createDataFrame([(1, 0.5)], "tx_id bigint, probability double")
    append_checked(good, path)
    append_checked(good, path)
    with pytest.raises(SchemaMismatch):
        append_checked(spark.createDataFrame([(1, "x")], "tx_id bigint, probability string"), path)
    with pytest.raises(SchemaMismatch):
        append_checked(spark.createDataFrame([(0.5, 1)], "probability double, tx_id bigint"), path)
    assert read(spark, path).count() == 2


def test_write_if_absent_keeps_existing(spark, scratch):
    path = scratch + "/t"
    first, wrote = write_if_absent(spark.range(3), path)
    again, wrote_again = write_if_absent(spark.range(10), path)
    assert wrote and not wrote_again and again.count() == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shape(spark, mid_dir):
    plan = _plan(feat.training_features(read_table(spark, mid_dir, "tx_raw"), std.AS_OF))
    assert plan.count("Window [") == 1
    assert "PushedFilters: [IsNotNull(tx_ts), GreaterThanOrEqual(tx_ts" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_full_history_reads_one_horizon_back(spark, mid_dir):
    plan = _plan(feat.scoring_features(read_table(spark, mid_dir, "tx_raw"), history="full"))
    assert "GreaterThanOrEqual(tx_ts,2025-06-02" in plan
    assert plan.count("Window [") == 1


def test_keep_keys(spark):
    from txrisk.operators.selection import keep_keys

    big = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (1, "e")], "k bigint, v string")
    keys = spark.createDataFrame([(1,), (None,), (1,), (9,)], "k bigint")
    got = sorted(r["v"] for r in keep_keys(big, keys, "k").collect())
    assert got == ["a", "c", "e"]
