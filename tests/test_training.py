"""Encoding, the logistic fit and the training job: laws rather than fixed coefficients."""

from __future__ import annotations

import pytest
from txrisk.plans import features as feat
from txrisk.plans import standard as std
from txrisk.session import materialize
from txrisk.sources.feed import read_table


@pytest.fixture(scope="module")
def features(spark, mid_dir):
    return materialize(feat.training_features(read_table(spark, mid_dir, "tx_raw"), std.AS_OF))


def test_training_job(spark, mid_dir):
    metrics = {r["metric"]: r for r in std.training_job(spark, mid_dir).collect()}
    assert set(metrics) == {"precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc"}
    assert {r["model_version"] for r in metrics.values()} == {4}
    assert metrics["roc_auc"]["value"] > 0.5
