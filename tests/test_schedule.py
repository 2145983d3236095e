"""Scheduled runs over one store, and tables found by name."""

from __future__ import annotations

import pytest

from txrisk.plans import standard as std
from txrisk.plans.features import scoring_features


def test_lasting_root_shares_models(spark, small_dir, scratch):
    """Scoring uses the version that training has just registered."""
    spark.conf.set("spark.txrisk.root", scratch)
    try:
        trained = {r.model_version for r in std.training_job(spark, small_dir).collect()}
        assert {r.model_version for r in std.scoring_job(spark, small_dir).select("model_version").distinct().collect()} == trained
    finally:
        spark.conf.unset("spark.txrisk.root")


def test_half_written_table_is_redone(spark, scratch):
    """Files without a marker come from a write that never finished."""
    from txrisk.sources.tables import write_if_absent

    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t")
    stored, written = write_if_absent(spark.range(9).toDF("id"), f"{scratch}/t")
    assert written and stored.count() == 9
    assert write_if_absent(spark.range(3).toDF("id"), f"{scratch}/t")[1] is False
