"""Fixed-weight scoring, explanations, metrics and the registry against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txrisk.operators.linear_model import rounded_size
from txrisk.plans import model_jobs_sql as msql
from txrisk.plans import standard as std


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "run, sql",
    [
        (std.predict_latest_day, msql.PREDICT_SQL),
        (std.explain_predict, msql.EXPLAIN_PREDICT_SQL),
        (std.evaluate_holdout, msql.EVALUATE_SQL),
        (std.threshold_metrics, msql.THRESHOLD_METRICS_SQL),
        (std.feature_importance_report, msql.FEATURE_IMPORTANCE_SQL),
        (std.evaluate_all_versions, msql.EVALUATE_ALL_VERSIONS_SQL),
        (std.metrics_log, msql.METRICS_LOG_SQL),
        (std.resolve_model_version, msql.RESOLVE_MODEL_VERSION_SQL),
        (std.register_model_version, msql.REGISTER_MODEL_VERSION_SQL),
        (std.encode_features, msql.ENCODE_FEATURES_SQL),
        (std.backfill_scoring, msql.BACKFILL_SCORING_SQL),
        (std.daily_model_metrics, msql.DAILY_MODEL_METRICS_SQL),
        (std.scoring_job, msql.SCORING_JOB_SQL),
        (std.scoring_job_full_history, msql.SCORING_JOB_FULL_HISTORY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_sql(spark, mid_dir, con, run, sql):
    assert_same(run(spark, mid_dir), con, sql)


def test_approx_auc_close_to_exact(spark, mid_dir, con):
    approx = std.approx_roc_auc(spark, mid_dir).collect()
    exact = dict(con.execute(msql.EVALUATE_SQL).fetchall())["roc_auc"]
    assert len(approx) == 1
    assert abs(approx[0]["roc_auc_approx"] - exact) <= 0.01
    assert approx[0]["rows"] > 0


def test_attributions_round_half_up(spark):
    """Sizes for ranking equal Spark's own rounding, also at halves, for large values and for none."""
    halves = (F.col("id") * 5e-7).alias("x")
    other = F.when(F.col("id") > 0, F.pow(F.lit(1.01), F.col("id"))).alias("x")
    values = spark.range(-3000, 3000).select(halves).union(spark.range(-1, 3000).select(other))
    assert values.where(~rounded_size(F.col("x")).eqNullSafe(F.abs(F.round("x", 6)))).count() == 0
