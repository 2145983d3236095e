"""Compromise windows and delayed fraud counts, on small made-up tables and against a plain count."""

from __future__ import annotations

import bisect
import collections

from pyspark.sql import functions as F

from txrisk.operators.compromises import flag_compromised, parse_windows
from txrisk.operators.windows import HORIZONS
from txrisk.plans.features import LABEL_LATENCY, terminal_fraud_features
from txrisk.sources.feed import read_table


def test_every_spelling_of_a_window(spark):
    lines = [
        "2025-03-01,customer,7,2",
        "  2025-03-01 ; CUSTOMER ; 007 ; 2 days ",
        "Terminal 9 compromised from 2025-03-05 06:30:00 for 1d",
        "2025-02-30,customer,1,2",
        "2025-03-01,customer,0,2",
        "2025-03-01,customer;1,2",
        "2025-03-01,card,1,2",
        "start,kind,id,days",
        "",
    ]
    rows = parse_windows(spark.createDataFrame([(x,) for x in lines], "line string")).selectExpr("kind", "id", "string(start)", "string(end)")
    assert sorted(map(tuple, rows.collect())) == [
        ("customer", 7, "2025-03-01 00:00:00", "2025-03-03 00:00:00"),
        ("terminal", 9, "2025-03-05 06:30:00", "2025-03-06 06:30:00"),
    ]


def test_flags_cover_the_start_but_not_the_end(spark):
    windows = parse_windows(spark.createDataFrame([("2025-03-01,customer,7,1",), ("2025-03-01,customer,7,2",)], "line string"))
    rows = [(1, "2025-03-01 00:00:00", 7), (2, "2025-03-02 23:59:59", 7), (3, "2025-03-03 00:00:00", 7), (4, None, 7), (5, "2025-03-01 00:00:00", None)]
    payments = spark.createDataFrame(rows, "tx_id long, ts string, customer_id long").selectExpr(
        "tx_id", "timestamp(ts) AS tx_ts", "customer_id", "7L AS terminal_id"
    )
    flagged = flag_compromised(payments, windows)
    assert flagged.count() == 5 and flagged.where("terminal_compromised").count() == 0
    assert {r.tx_id for r in flagged.where("customer_compromised").collect()} == {1, 2}


def test_fraud_counts_equal_a_plain_count(spark, small_dir):
    feed = read_table(spark, small_dir, "tx_raw")
    seconds = "unix_seconds(tx_ts) AS s"
    known = collections.defaultdict(list)
    for r in feed.where("tx_fraud = 1 AND tx_ts IS NOT NULL").selectExpr("terminal_id", seconds).collect():
        known[r.terminal_id].append(r.s)
    for times in known.values():
        times.sort()

    def count(terminal, s, n):
        times = known[terminal]
        at = s - LABEL_LATENCY
        return bisect.bisect_left(times, at) - bisect.bisect_left(times, at - n)

    expected = collections.Counter(
        (r.tx_id, r.terminal_id, r.s, *(count(r.terminal_id, r.s, n) if r.s is not None else 0 for _, n in HORIZONS))
        for r in feed.selectExpr("tx_id", "terminal_id", seconds).collect()
    )
    for hot_rows in (None, 50):
        found = terminal_fraud_features(feed, hot_rows=hot_rows).withColumn("tx_ts", F.unix_seconds("tx_ts"))
        assert collections.Counter(map(tuple, found.collect())) == expected


def test_very_long_compromises_end_with_the_calendar(spark):
    from txrisk.operators.compromises import parse_windows

    lines = ["2025-01-01,customer,5,200000000", "2025-01-01,customer,6,99999999999999999999", "2025-01-01,terminal,7,2"]
    found = {r.id: r.days for r in parse_windows(spark.createDataFrame([(x,) for x in lines], "line string")).selectExpr("id", "datediff(end, start) AS days").collect()}
    assert found[7] == 2 and found[5] == found[6] > 2_900_000
