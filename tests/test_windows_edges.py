"""Trailing windows on hand-made rows: second boundaries, null amounts, null keys and times, busy keys."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txrisk.operators import windows
from txrisk.operators.windows import HORIZONS, trailing_windows
from txrisk.plans.features import scoring_features

UTC = dt.timezone.utc
SCHEMA = "tx_id string, customer_id string, tx_ts timestamp, tx_amount decimal(18,2)"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Input rows and expected (count, sum) at 2h, 6h, 6d and 28d; 90d equals 28d here.
EDGES = [
    ("t1", "A", "2024-01-01 00:00:00", "10.00", [(0, None)] * 4),
    ("t2", "A", "2024-01-01 00:00:00.900", "20.00", [(0, None)] * 4),
    ("t3", "A", "2024-01-01 00:00:01", None, [(2, 30.0)] * 4),
    ("t4", "A", "2024-01-01 02:00:00", "5.50", [(2, 30.0)] * 4),
    ("t5", "A", "2024-01-01 02:00:01", "1.25", [(1, 5.5), (3, 35.5), (3, 35.5), (3, 35.5)]),
    ("t6", "A", "2024-01-07 00:00:00", "100.00", [(0, None), (0, None), (4, 36.75), (4, 36.75)]),
    ("t7", "A", "2024-01-07 01:00:00", "7.00", [(1, 100.0), (1, 100.0), (3, 106.75), (5, 136.75)]),
    ("t8", "B", "2024-01-07 01:00:00", "300.00", [(0, None)] * 4),
]


def edge_frame(spark):
    rows = [(i, c, ts(t), Decimal(a) if a else None) for i, c, t, a, _ in EDGES]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("hot", [None, [("A", 3600)], [("A", 1), ("B", 7)]])
def test_second_boundaries(spark, hot):
    out = trailing_windows(edge_frame(spark), "customer_id", "tx_ts", "tx_amount", hot_keys=hot or [])
    got = {r["tx_id"]: r for r in out.collect()}
    for tx_id, _, _, _, expected in EDGES:
        row = got[tx_id]
        for (label, _), (count, total) in zip(HORIZONS[:4], expected):
            assert row[f"count_tx_amount_by_customer_id_{label}_1s"] == count, (tx_id, label)
            assert row[f"sum_tx_amount_by_customer_id_{label}_1s"] == total, (tx_id, label)
        assert row["count_tx_amount_by_customer_id_90d_1s"] == row["count_tx_amount_by_customer_id_28d_1s"]


def test_latest_day_filtered_history(spark):
    tx = edge_frame(spark).select(
        F.col("tx_id"), "tx_ts", "customer_id", F.lit(None).cast("string").alias("terminal_id"), "tx_amount",
        F.lit(None).cast("bigint").alias("tx_fraud"), F.col("tx_ts").alias("ingested_at"),
    )
    out = {r["tx_id"]: r for r in scoring_features(tx).collect()}
    assert sorted(out) == ["t6", "t7", "t8"]
    for label, _ in HORIZONS:
        assert out["t6"][f"count_tx_amount_by_customer_id_{label}_1s"] == 0
        assert out["t7"][f"count_tx_amount_by_customer_id_{label}_1s"] == 1
        assert out["t7"][f"sum_tx_amount_by_customer_id_{label}_1s"] == 100.0
    assert out["t6"]["day_of_the_week"] == "Sunday"


def brute(rows, n):
    """Count and exact sum of earlier amounts of the same key in [s - n, s - 1] (null time: own group)."""
    out = []
    for key, t, a in rows:
        if t is None:
            peers = [x for k, tt, x in rows if k == key and tt is None and x is not None]
        else:
            s = int(t.timestamp() // 1)
            peers = [x for k, tt, x in rows if k == key and tt is not None and x is not None
                     and s - n <= int(tt.timestamp() // 1) <= s - 1]
        out.append((len(peers), float(sum(peers)) if peers else None))
    return out


keys = st.sampled_from(["a", "b", None])
times = st.one_of(st.none(), st.integers(0, 40_000).map(lambda v: dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=v / 4)))
amounts = st.one_of(st.none(), st.integers(-500, 5000).map(lambda v: Decimal(v) / 100))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, times, amounts), min_size=1, max_size=40), st.booleans())
def test_matches_brute_force(spark, rows, split):
    horizons = (("a", 7), ("b", 600), ("c", 5000))
    df = spark.createDataFrame(
        [(str(i), k, t, a) for i, (k, t, a) in enumerate(rows)], SCHEMA
    )
    hot = [("a", 37), (None, 11)] if split else []
    out = trailing_windows(df, "customer_id", "tx_ts", "tx_amount", horizons, hot_keys=hot)
    got = {r["tx_id"]: r for r in out.collect()}
    for label, n in horizons:
        want = brute(rows, n)
        for i, (c, s) in enumerate(want):
            r = got[str(i)]
            assert r[f"count_tx_amount_by_customer_id_{label}_1s"] == c
            assert r[f"sum_tx_amount_by_customer_id_{label}_1s"] == (None if s is None else pytest.approx(s))


def test_busy_key_split_equals_plain(spark):
    rnd = random.Random(7)
    rows = [("k", dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=60 * i), Decimal(i % 100)) for i in range(3000)]
    rows += [(f"c{rnd.randint(0, 30)}", dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rnd.randint(0, 10**7)), Decimal(rnd.randint(1, 999)))
             for _ in range(2000)]
    df = spark.createDataFrame([(str(i), k, t, a) for i, (k, t, a) in enumerate(rows)], SCHEMA)
    plain = trailing_windows(df, "customer_id", "tx_ts", "tx_amount", hot_keys=[])
    split = trailing_windows(df, "customer_id", "tx_ts", "tx_amount", hot_rows=500)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
    total = split.where("customer_id = 'k'").agg(F.sum("sum_tx_amount_by_customer_id_90d_1s")).first()[0]
    assert total == sum(float(sum(Decimal(j % 100) for j in range(i))) for i in range(3000))


def test_only_busy_keys_are_split(spark, monkeypatch):
    """Other keys' rows skip the costlier plan, and a busy key's windows also hold for times before 1970."""
    start = dt.datetime(1969, 12, 31, 23, tzinfo=UTC)
    rows = [(str(i), k, start + dt.timedelta(seconds=60 * i), Decimal(i)) for i, k in enumerate(["busy", "busy", None, "calm"] * 40)]
    df = spark.createDataFrame([*rows, ("timeless", "busy", None, Decimal(7))], SCHEMA)
    split, seen = windows._split_windows, []
    monkeypatch.setattr(windows, "_split_windows", lambda part, *rest: seen.append(part) or split(part, *rest))
    got = trailing_windows(df, "customer_id", "tx_ts", "tx_amount", hot_keys=[("busy", 600), (None, 600)])
    assert {r.customer_id for r in seen[0].select("customer_id").distinct().collect()} == {"busy", None}
    assert sorted(map(repr, got.collect())) == sorted(map(repr, trailing_windows(df, "customer_id", "tx_ts", "tx_amount", hot_keys=[]).collect()))
