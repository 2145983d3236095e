"""Laws of the feature tables on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txrisk.operators.windows import HORIZONS, trailing_windows, window_columns
from txrisk.plans import features as feat
from txrisk.sources.feed import read_table

AS_OF = "2026-03-20"
COUNTS = [f"count_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS]


@pytest.fixture(scope="module")
def feed(spark, mid_dir):
    return read_table(spark, mid_dir, "tx_raw")


def test_counts_never_fall_as_horizon_grows(feed):
    out = feat.velocity_features(feed)
    bad = out.where(" OR ".join(f"{a} > {b}" for a, b in zip(COUNTS, COUNTS[1:])))
    assert bad.count() == 0


def test_later_rows_never_change_earlier_rows(feed):
    cut = F.lit("2025-06-01").cast("timestamp")
    early = feed.where(F.col("tx_ts") < cut)
    cols = ["tx_id", "customer_id", "tx_ts", *window_columns("tx_amount", "customer_id")]
    alone = feat.velocity_features(early).select(*cols)
    within_all = feat.velocity_features(feed).where(F.col("tx_ts") < cut).select(*cols)
    assert alone.exceptAll(within_all).count() == 0 and within_all.exceptAll(alone).count() == 0


def test_full_history_dominates_and_agrees_after_90_days(feed):
    key = ["tx_id", "tx_ts", "tx_fraud"]
    plain = feat.training_features(feed, AS_OF).select(*key, *[F.col(c).alias("p_" + c) for c in COUNTS]).distinct()
    full = feat.training_features(feed, AS_OF, history="full").select(*key, *COUNTS).distinct()
    joined = full.join(plain, key)
    assert joined.where(" OR ".join(f"{c} < p_{c}" for c in COUNTS)).count() == 0
    late = joined.where(F.to_date("tx_ts") > F.lit("2025-06-18"))
    assert late.count() > 0
    assert late.where(" OR ".join(f"{c} != p_{c}" for c in COUNTS)).count() == 0


def test_snapshot_equals_window_of_a_probe_payment(spark, feed):
    at = "2025-09-01 00:00:00"
    snap = feat.customer_snapshot(feed, at)
    probes = feed.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().select(
        F.lit(-1).cast("bigint").alias("tx_id"), "customer_id", F.lit(at).cast("timestamp").alias("tx_ts"),
        F.lit(None).cast("decimal(18,2)").alias("tx_amount"), F.lit(False).alias("counted"),
    )
    rows = feed.select("tx_id", "customer_id", "tx_ts", "tx_amount", F.lit(True).alias("counted"))
    windows = trailing_windows(rows.unionByName(probes), "customer_id", "tx_ts", "tx_amount", counted="counted")
    probe_view = windows.where("tx_id = -1").select("customer_id", *window_columns("tx_amount", "customer_id"))
    assert probe_view.exceptAll(snap).count() == 0 and snap.exceptAll(probe_view).count() == 0
