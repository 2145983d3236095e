"""Fixed-weight scoring, explanations and metrics on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txrisk.operators.linear_model import LinearModel, explain, explain_ranked, predict

WEIGHTS = [
    ("(intercept)", None, -5.0, None),
    ("tx_amount", None, 0.03, 50.0),
    ("count_tx_amount_by_customer_id_2h_1s", None, 0.2, 0.25),
    ("sum_tx_amount_by_customer_id_6h_1s", None, 0.002, 65.0),
    ("day_of_the_week", "Sunday", 0.1, 0.125),
    ("terminal_id", "7", 2.0, 0.01),
    ("terminal_id", "42", 2.0, 0.01),
]
ROW_SCHEMA = (
    "tx_id bigint, tx_ts timestamp, customer_id bigint, terminal_id bigint, tx_amount decimal(18,2), tx_fraud bigint, "
    "day_of_the_week string, count_tx_amount_by_customer_id_2h_1s bigint, sum_tx_amount_by_customer_id_6h_1s double"
)


@pytest.fixture()
def model():
    return LinearModel.from_rows(WEIGHTS, "m", 1)


def one_row(spark, terminal=7, amount="300.00", count=0, total=None):
    from decimal import Decimal

    return spark.createDataFrame(
        [(8, None, 2, terminal, Decimal(amount) if amount else None, None, "Sunday", count, total)], ROW_SCHEMA
    )


def test_baseline_and_logit(spark, model):
    assert model.baseline() == pytest.approx(-3.2675)
    row = predict(one_row(spark), model).first()
    assert row["logit"] == pytest.approx(6.23)
    assert row["probability"] == pytest.approx(0.998034, abs=1e-6)
    assert row["predicted_tx_fraud"] == 1 and row["model_version"] == 1


def test_null_and_unlisted_values(spark, model):
    row = predict(one_row(spark, terminal=None, amount=None), model).first()
    # amount takes its mean (0.03 * 50), the 6h sum its mean, no terminal match.
    assert row["logit"] == pytest.approx(-5.0 + 1.5 + 0.13 + 0.1)


def test_explanation_top_three(spark, model):
    rows = explain(one_row(spark), model, top_k=3).orderBy("rank").collect()
    assert [r["feature"] for r in rows] == ["tx_amount", "terminal_id", "day_of_the_week"]
    assert [r["attribution"] for r in rows] == pytest.approx([7.5, 1.96, 0.0875])
    every = explain(one_row(spark), model, top_k=None).collect()
    assert every[0]["baseline"] + sum(r["attribution"] for r in every) == pytest.approx(every[0]["logit"])
    assert {r["feature"]: r["attribution"] for r in every}["sum_tx_amount_by_customer_id_6h_1s"] == pytest.approx(0.0)


METRIC_ROWS = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.2), (0, 0.1)]


def test_wide_categories_match_direct_sum(spark):
    import random

    rnd = random.Random(5)
    weights = [("(intercept)", None, -1.0, None), ("tx_amount", None, 0.01, 20.0)]
    weights += [("terminal_id", str(t), rnd.uniform(-2, 2), 0.001) for t in range(100, 300)]
    weights += [("day_of_the_week", "Monday", 0.5, 0.2)]
    model = LinearModel.from_rows(weights, "wide", 1)
    from decimal import Decimal

    rows = [(i, None, 1, rnd.choice([150, 299, 5, None]), Decimal("12.50"), None, rnd.choice(["Monday", "Friday"]), 0, None)
            for i in range(60)]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    table = {c: w for f, c, w, _ in weights if f == "terminal_id"}
    got = {r["tx_id"]: r["logit"] for r in predict(df, model).collect()}
    for tx_id, _, _, term, amount, _, day, _, _ in rows:
        want = -1.0 + 0.01 * float(amount) + table.get(str(term), 0.0) + (0.5 if day == "Monday" else 0.0)
        assert got[tx_id] == pytest.approx(want)
    every = explain(df, model, top_k=None).collect()
    by_row = {}
    for r in every:
        by_row.setdefault(r["tx_id"], [r["baseline"], r["logit"], 0.0])[2] += r["attribution"]
    assert all(b + a == pytest.approx(lg) for b, lg, a in by_row.values())


def test_explanations_compute_each_attribution_once(spark):
    rows = spark.range(4).select(F.col("id").alias("tx_id"), F.col("id").cast("double").alias("size"))
    model = LinearModel.from_rows([("(intercept)", None, 0.5, None), ("size", None, 2.0, 1234.5)])
    for explained in (explain(rows, model, keep=["tx_id"]), explain_ranked(rows, model, keep=["tx_id"])):
        plan = explained._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("- 1234.5)") == 1
        assert explained.count() == 4
