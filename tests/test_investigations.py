"""Investigators' work lists, travel speeds, and SQL texts that call models or run as scripts."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from txrisk.operators.linear_model import  score
from txrisk.plans import investigations, standard
from txrisk.plans import investigations_sql as sql
from txrisk.plans.fraud_signals import travel_features


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (standard.daily_alerts, sql.DAILY_ALERTS_SQL),
        (standard.fraud_cases, sql.FRAUD_CASES_SQL),
        (standard.travel_features, sql.TRAVEL_FEATURES_SQL),
        (standard.sql_model_functions, sql.TERMINAL_LOSSES_SQL),
    ],
)
def test_jobs_equal_plain_sql(spark, request, folder, job, expected):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), duck(data), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_column_profile_equals_one_query_per_column(spark, request, folder):
    data = request.getfixturevalue(folder)
    con, parts = duck(data), []
    for table in ("tx_raw", "label_updates", "customer_profiles", "terminal_profiles", "customer_terminals"):
        for i, (name, kind, *_) in enumerate(con.execute(f"DESCRIBE {table}").fetchall(), 1):
            padded = f"count(*) FILTER (WHERE {name} LIKE ' %' OR {name} LIKE '% ')" if kind == "VARCHAR" else "NULL"
            parts.append(f"SELECT '{table}', '{name}', {i}, count(*), count(*) - count({name}), count(DISTINCT {name}), {padded} FROM {table}")
    assert_same(standard.profile_tables(spark, data), con, " UNION ALL ".join(parts))


def test_cases_open_after_more_than_seven_days(spark):
    rows = [(1, "2025-03-01 00:00:00", "10"), (2, "2025-03-08 00:00:00", None), (3, "2025-03-15 00:00:00.000001", "5"), (4, "2025-03-15 00:00:01", "-2")]
    payments = spark.createDataFrame(rows, "tx_id long, ts string, amount string").selectExpr(
        "tx_id", "7L AS customer_id", "tx_id % 2 AS terminal_id", "timestamp(ts) AS tx_ts", "CAST(amount AS decimal(18,2)) AS tx_amount"
    )
    labels = payments.selectExpr("tx_id", "1L AS tx_fraud")
    reports = spark.sql("SELECT 4L AS tx_id, 1L AS tx_fraud, timestamp'2025-03-15 00:00:00.5' AS reported_at")
    found = investigations.fraud_cases(payments, labels, reports).selectExpr(
        "string(first_ts)", "payments", "terminals", "string(loss)", "string(loss_after_report)"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("2025-03-01 00:00:00", 2, 2, "10.00", None),
        ("2025-03-15 00:00:00.000001", 2, 2, "3.00", "-2.00"),
    ]


def test_travel_over_midnight_takes_the_nearest_previous_terminal(spark):
    terminals = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 3.0, 5.0), (4, float("nan"), 0.0)], "terminal_id long, loc_x double, loc_y double")
    rows = [(1, "2025-03-01 23:59:50", 1), (2, "2025-03-01 23:59:50.9", 3), (3, "2025-03-02 23:59:59", 4), (4, "2025-03-03 00:00:00", 2)]
    feed = spark.createDataFrame(rows, "tx_id long, ts string, terminal_id long").selectExpr("tx_id", "7L AS customer_id", "terminal_id", "timestamp(ts) AS tx_ts")
    found = {r[0]: r[4:] for r in travel_features(feed, terminals).collect()}
    assert found == {1: (None,) * 3, 2: (None,) * 3, 3: (None,) * 3, 4: (86_410, 1.0, 1 / 86_410)}
