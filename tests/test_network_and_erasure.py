"""Risk spread over cards and terminals, and card holders erased from a store."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import rows_of_spark
from txrisk.operators.feed_quality import first_deliveries
from txrisk.operators.network import network_risk
from txrisk.plans import erasure, standard
from txrisk.sources import tables
from txrisk.sources.feed import read_table


def solved(payments) -> dict:
    """The risks by solving all equations at once."""
    nodes = sorted({("customer", c) for c, _, _ in payments} | {("terminal", t) for _, t, _ in payments})
    at = {node: i for i, node in enumerate(nodes)}
    met, fraud = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for customer, terminal, label in payments:
        c, t = at["customer", customer], at["terminal", terminal]
        met[c, t] += 1
        met[t, c] += 1
        fraud[[c, t]] += label == 1
    n = met.sum(axis=1)
    risk = np.linalg.solve(np.eye(len(nodes)) - met / n[:, None] / 2, fraud / n / 2)
    exposure = met @ risk / n
    return {node: (n[i], fraud[i] / n[i], exposure[i], risk[i]) for node, i in at.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_network_risk_solves_its_equations(spark, request, folder):
    data = request.getfixturevalue(folder)
    payments = first_deliveries(read_table(spark, data, "tx_raw")).where("customer_id IS NOT NULL AND terminal_id IS NOT NULL")
    want = solved([tuple(r) for r in payments.select("customer_id", "terminal_id", "tx_fraud").collect()])
    got = {(r["kind"], r["id"]): tuple(r)[2:] for r in standard.network_risk(spark, data).collect()}
    assert got.keys() == want.keys()
    for node, values in want.items():
        assert got[node] == pytest.approx(values, rel=1e-3, abs=1e-6)


def test_network_risk_of_few_and_no_payments(spark):
    schema = "customer_id bigint, terminal_id bigint, tx_fraud bigint"
    rows = [(1, 1, 1), (1, 2, None), (2, 2, 0), (3, 3, 0), (None, 1, 1), (1, None, 1)]
    got = {(r["kind"], r["id"]): tuple(r)[2:] for r in network_risk(spark.createDataFrame(rows, schema)).collect()}
    assert got["customer", 3] == (1, 0.0, 0.0, 0.0)
    assert got["customer", 2][3] > 0
    for node, values in solved(rows[:4]).items():
        assert got[node] == pytest.approx(values, abs=1e-6)
    assert network_risk(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture()
def store(spark, scratch):
    """A small made-up store: customer 1 owns payments 1 and 2, and payment 2 also has a row of customer 2."""
    tx = [(1, 1, "2025-01-01"), (2, 1, "2025-01-02"), (2, 2, "2025-01-02"), (3, 2, "2025-01-03"), (3, 2, "2025-01-03"), (4, None, None), (5, 1, None)]
    payments = spark.createDataFrame(tx, "tx_id bigint, customer_id bigint, day string").selectExpr("tx_id", "customer_id", "date(day) AS tx_date")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 5, 9, None)], "tx_id bigint")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    for name, folder, key in erasure.STORED:
        if name in ("tx", "model_scores"):
            tables.overwrite(payments, f"{scratch}/{folder}", ["tx_date"])
        else:
            tables.overwrite(ids if key == "tx_id" else customers, f"{scratch}/{folder}")
    return scratch


LEFT = {"tx": [2, 3, 3, 4], "model_scores": [2, 3, 3, 4], "txlabels": [None, 3, 4, 9], "label_updates": [None, 3, 4, 9], "customer_profiles": [2], "customer_terminals": [2]}
REMOVED = {"tx": 3, "model_scores": 3, "txlabels": 4, "label_updates": 4, "customer_profiles": 1, "customer_terminals": 1}


def contents(spark, root):
    found = {name: [r[0] for r in tables.read(spark, f"{root}/{folder}").collect()] for name, folder, _ in erasure.STORED}
    return {name: sorted(ids, key=lambda i: i or 0) for name, ids in found.items()}


def files(spark, path):
    return sorted(r[0] for r in tables.read(spark, path).select("_metadata.file_path").distinct().collect())


def test_erasure_removes_only_their_rows(spark, store):
    untouched = files(spark, f"{store}/tx/tx/tx_date=2025-01-03")
    got = erasure.erase_customers(spark, store, [1, 77])
    assert rows_of_spark(got) == sorted((name, n, len(LEFT[name])) for name, n in REMOVED.items())
    assert contents(spark, store) == LEFT
    assert files(spark, f"{store}/tx/tx/tx_date=2025-01-03") == untouched
    before = files(spark, f"{store}/tx/txlabels")
    assert {r["rows_removed"] for r in erasure.erase_customers(spark, store, [1, 77]).collect()} == {0}
    assert files(spark, f"{store}/tx/txlabels") == before


def test_dates_are_rewritten_without_a_shuffle(spark, store, monkeypatch):
    plans, write = [], tables.overwrite

    def noting(df, path, *args):
        if path.endswith(("_erasure/tx", "_erasure/model_scores")):
            plans.append(df._jdf.queryExecution().toString())
        return write(df, path, *args)

    monkeypatch.setattr(tables, "overwrite", noting)
    erasure.erase_customers(spark, store, [1])
    assert plans and not any("Rebalance" in plan or "Exchange" in plan for plan in plans)
    assert contents(spark, store) == LEFT


@pytest.mark.parametrize("stop_at", (2, 3, 6, 8, 14, 15))
def test_stopped_erasure_is_completed_by_the_next(spark, store, monkeypatch, stop_at):
    writes = []

    def stopping(write):
        def run(df, path, *args):
            writes.append(path)
            if len(writes) == stop_at:
                raise InterruptedError(path)
            return write(df, path, *args)

        return run

    with monkeypatch.context() as patch:
        patch.setattr(tables, "overwrite", stopping(tables.overwrite))
        patch.setattr(tables, "overwrite_partitions", stopping(tables.overwrite_partitions))
        with pytest.raises(InterruptedError):
            erasure.erase_customers(spark, store, [1])
    erasure.erase_customers(spark, store, [1])
    assert contents(spark, store) == LEFT


def test_lost_tables_and_dates_are_restored(spark, store):
    # As if a run had stopped after taking the old files away.
    kept = f"{store}/_erasure/lost"
    rows = tables.read(spark, f"{store}/tx/tx").where("customer_id = 2 OR customer_id IS NULL")
    tables.overwrite(rows, kept, ["tx_date"])
    tables.overwrite(rows.where("tx_date = '2025-01-02'"), f"{store}/tx/part", ["tx_date"])
    erasure.remove_rows(spark, f"{store}/tx/part", kept, lambda df: df.selectExpr("*", "tx_id = 0 AS gone"))
    assert sorted(r["tx_id"] for r in tables.read(spark, f"{store}/tx/part").collect()) == [2, 3, 3, 4]

    tables.overwrite(rows.select("tx_id"), kept)
    removed, left = erasure.remove_rows(spark, f"{store}/tx/whole", kept, lambda df: df.selectExpr("*", "tx_id = 4 AS gone"))
    assert (removed, left) == (1, 3)
