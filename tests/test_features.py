"""Feature tables against their reference SQL, on the real tables and the odd copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import features as feat
from txrisk.plans import features_sql as sql
from txrisk.sources.feed import read_table

AS_OF = "2026-03-20"


@pytest.fixture(scope="module", params=["mid", "odd"])
def case(request, spark, mid_dir, odd_dir):
    d = mid_dir if request.param == "mid" else odd_dir
    return d, read_table(spark, d, "tx_raw"), duck(d)


@pytest.mark.parametrize("hot_rows", [None, 300])
def test_training_features(case, hot_rows):
    d, feed, con = case
    assert_same(feat.training_features(feed, AS_OF, hot_rows=hot_rows), con, sql.TRAINING_FEATURES_SQL)


@pytest.mark.parametrize("hot_rows", [None, 300])
def test_training_features_full_history(case, hot_rows):
    d, feed, con = case
    out = feat.training_features(feed, AS_OF, history="full", hot_rows=hot_rows)
    assert_same(out, con, sql.TRAINING_FEATURES_FULL_HISTORY_SQL)


def test_scoring_features(case):
    d, feed, con = case
    assert_same(feat.scoring_features(feed), con, sql.SCORING_FEATURES_SQL)
    assert_same(feat.scoring_features(feed, history="full"), con, sql.SCORING_FEATURES_FULL_HISTORY_SQL)


@pytest.mark.parametrize("hot_rows", [None, 200])
def test_velocity_features(case, hot_rows):
    d, feed, con = case
    assert_same(feat.velocity_features(feed, hot_rows=hot_rows), con, sql.VELOCITY_FEATURES_SQL)
    out = feat.velocity_features(feed, key="terminal_id", hot_rows=hot_rows)
    assert_same(out, con, sql.TERMINAL_VELOCITY_FEATURES_SQL)


def test_snapshot(case):
    d, feed, con = case
    out = feat.customer_snapshot(feed, "2025-09-01 00:00:00")
    assert_same(out, con, sql.CUSTOMER_FEATURE_SNAPSHOT_SQL)


def test_row_cap_matches_plain_ordered_limit(spark, mid_dir):
    from pyspark.sql import functions as F

    from txrisk.functions.hashing import id_md5
    from txrisk.operators.selection import row_cap

    rows = feat.training_features(read_table(spark, mid_dir, "tx_raw"), AS_OF)
    order = [id_md5("tx_id"), F.col("tx_id")] + [F.col(c).asc_nulls_first() for c in rows.columns if c != "tx_id"]
    for n in (1, 250, 10**7):
        want = [tuple(r) for r in rows.orderBy(*order).limit(n).collect()]
        got = [tuple(r) for r in row_cap(rows, n).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
