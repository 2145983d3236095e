"""Steps that large tables depend on: small tables are sent to the rows, ids are counted apart, and busy cards are cut by time."""

from __future__ import annotations
from txrisk.operators.linear_model import score
from txrisk.plans.fraud_signals import travel_features
from txrisk.plans.monitoring import daily_summary
from txrisk.session import materialize

FEED = (
    "id AS tx_id",
    "id % 3 AS customer_id",
    "id % 7 AS terminal_id",
    "timestamp_seconds(id * 40000 - id % 2) AS tx_ts",
    "CAST(id AS decimal(18,2)) AS tx_amount",
    "id % 2 AS tx_fraud",
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_counts_each_kind_of_id_apart(spark):
    found = daily_summary(spark.range(100).selectExpr(*FEED))
    assert "Expand" not in plan(found)
    days = found.collect()
    assert sum(r.rows for r in days) == sum(r.distinct_tx for r in days) == 100
    assert max(r.customers for r in days) == 3


def test_busy_cards_travel_like_others(spark):
    feed = spark.range(300).selectExpr(*FEED)
    terminals = spark.range(6).selectExpr("id AS terminal_id", "CAST(id AS double) AS loc_x", "CAST(id * id AS double) AS loc_y")
    plain, cut = ({tuple(r) for r in travel_features(feed, terminals, hot_rows=n).collect()} for n in (None, 20))
    assert len(plain) == 300
    assert plain == cut


def test_stored_rows_are_read_by_column(spark):
    stored = materialize(spark.range(10).selectExpr("id", "id * 2 AS twice"))
    assert "ReadSchema: struct<twice:bigint>" in plan(stored.select("twice"))
    assert materialize(stored.where("id < 0")).count() == 0
