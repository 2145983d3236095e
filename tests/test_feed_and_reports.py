"""Feed quality, labels, monitoring and ingest queries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import feed_sql as fsql
from txrisk.plans import standard as std

CASES = [
    (std.validate_feed, fsql.VALIDATE_FEED_SQL),
    (std.dedupe_feed, fsql.DEDUPE_FEED_SQL),
    (std.label_join_fanout, fsql.LABEL_JOIN_FANOUT_SQL),
    (std.merge_label_updates, fsql.MERGE_LABEL_UPDATES_SQL),
    (std.label_disagreement, fsql.LABEL_DISAGREEMENT_SQL),
    (std.label_coverage, fsql.LABEL_COVERAGE_SQL),
    (std.daily_summary, fsql.DAILY_SUMMARY_SQL),
    (std.late_arrival_report, fsql.LATE_ARRIVAL_REPORT_SQL),
    (std.fraud_rate_by_weekday, fsql.FRAUD_RATE_BY_WEEKDAY_SQL),
    (std.customer_terminal_usage, fsql.CUSTOMER_TERMINAL_USAGE_SQL),
    (std.busy_customers, fsql.BUSY_CUSTOMERS_SQL),
    (std.ingest_job, fsql.INGEST_JOB_SQL),
    (std.ingest_labels, fsql.INGEST_LABELS_SQL),
    (std.ingest_dimensions, fsql.INGEST_DIMENSIONS_SQL),
    (std.sql_to_table, fsql.SQL_TO_TABLE_SQL),
]


@pytest.fixture(scope="module", params=["mid", "odd"])
def where(request, mid_dir, odd_dir):
    d = mid_dir if request.param == "mid" else odd_dir
    return d, duck(d)


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, where, run, sql):
    d, con = where
    assert_same(run(spark, d), con, sql)


def test_sql_dry_run_reports_schema(spark, mid_dir):
    rows = [tuple(r) for r in std.sql_dry_run(spark, mid_dir).collect()]
    assert rows == [
        (1, "tx_id", "bigint"),
        (2, "tx_ts", "timestamp"),
        (3, "customer_id", "bigint"),
        (4, "amount", "double"),
        (5, "tx_fraud", "bigint"),
    ]
