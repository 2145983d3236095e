"""Windows over what had arrived: exact sums of large amounts, and one row per delivery in the shuffle."""

from __future__ import annotations

from decimal import Decimal

from txrisk.operators.arrivals import arrival_windows

TIMES = ["customer_id", "timestamp_seconds(s) AS tx_ts", "timestamp_seconds(arrived) AS ingested_at", "CAST(amount AS decimal(18,2)) AS tx_amount"]


def test_rows_are_not_multiplied_and_sums_stay_exact(spark):
    large = 9_999_999_999_999_999
    events = spark.range(40).selectExpr("id % 2 AS customer_id", "id AS s", "id AS arrived", f"{large} AS amount").selectExpr(*TIMES)
    probes = spark.range(2).selectExpr("id AS tx_id", "id AS customer_id", "100L AS s", "30L AS arrived", "NULL AS amount").selectExpr("tx_id", *TIMES)
    found = arrival_windows(events, probes)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {r.tx_id: (r.c0, r.a4) for r in found.collect()}
    assert got == {0: (16, Decimal(16 * large)), 1: (15, Decimal(15 * large))}
