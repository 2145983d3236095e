"""Common purchase points, profile features, feature distributions and the monthly backtest."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txrisk.operators.distributions import RANGES, compare_columns, range_of
from txrisk.plans import fraud_signals, fraud_signals_sql
from txrisk.plans import standard as std


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job", ["common_purchase_points", "profile_features", "feature_skew"])
def test_jobs_equal_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(std, job)(spark, data_dir), duck(data_dir), getattr(fraud_signals_sql, f"{job.upper()}_SQL"))


def test_purchase_points_equal_brute_force(spark):
    """Dense made-up payments, many at the very edges of the 28 days."""
    pick, day = random.Random(4), 86_400
    rows = []
    for _ in range(1500):
        at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=pick.randint(0, 12) * 14 * day + pick.choice([-1, 0, 1]))
        rows.append((pick.choice([1, 1, *range(2, 40), None]), pick.choice([*range(6), None]), pick.choice([at, at, at, None]), pick.choice([0] * 12 + [None, 1])))
    feed = spark.createDataFrame(rows, "customer_id long, terminal_id long, tx_ts timestamp, tx_fraud long")
    known = {r for r in rows if None not in r[:3]}
    customers, victims = {}, {}
    for c, t, at, fraud in known:
        if fraud != 1:
            customers.setdefault(t, set()).add(c)
            if any(f == 1 and c == d and t != u and dt.timedelta(0) < then - at <= dt.timedelta(days=28) for d, u, then, f in known):
                victims.setdefault(t, set()).add(c)
    found = {r.terminal_id: (r.customers, r.victims) for r in fraud_signals.common_purchase_points(feed).collect()}
    assert found == {t: (len(who), len(victims.get(t, ()))) for t, who in customers.items()}
    assert fraud_signals.common_purchase_points(feed.limit(0)).count() == 0


def test_gaps_of_odd_columns(spark):
    a = spark.createDataFrame([(1.0, 1.0, None), (2.0, None, None)], "same double, apart double, missing double")
    b = spark.createDataFrame([(2.0, 5.0, 1.0), (1.0, 6.0, 2.0), (1.0, None, None), (2.0, 7.0, 3.0)], a.schema)
    found = {r.feature: r for r in compare_columns(a, b, a.columns, ("a", "b")).collect()}
    assert (found["same"].gap, found["apart"].gap, found["missing"].gap) == (0.0, 1.0, None)
    assert (found["missing"].a_mean, found["missing"].a_null_share, found["missing"].b_null_share) == (None, 1.0, 0.25)
    empty = {r.feature: r for r in compare_columns(a.limit(0), b, a.columns, ("a", "b")).collect()}
    assert len(empty) == 3 and all(r.a_null_share is None and r.gap is None for r in empty.values())


def test_range_of_a_value(spark):
    """The halving steps find as many lower cuts as a search through all of them."""
    cuts = sorted(random.Random(5).choices(range(90), k=RANGES - 1))
    found = spark.range(-2, 95).select("id", range_of(F.col("id"), F.array(*map(F.lit, cuts))).alias("range")).collect()
    assert [r.range for r in found] == [sum(cut < r.id for cut in cuts) for r in found]
