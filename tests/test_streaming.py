"""Streams: the final result equals the batch definition, also across stops, restarts and small batches."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txrisk.operators.linear_model import LinearModel
from txrisk.operators.registry import resolve_version
from txrisk.plans import standard as std
from txrisk.sources.feed import read_table
from txrisk.streaming import streaming_sql as ssql
from txrisk.streaming.ingest import ingest_available
from txrisk.streaming.labels import run_label_stream
from txrisk.streaming.scoring import run_scoring_stream


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "run, sql",
    [
        (std.incremental_ingest, ssql.INCREMENTAL_INGEST_SQL),
        (std.label_updates_stream, ssql.LABEL_UPDATES_STREAM_SQL),
        (std.incremental_scoring, ssql.INCREMENTAL_SCORING_SQL),
    ],
    ids=["ingest", "labels", "scoring"],
)
def test_stream_once(spark, mid_dir, con, run, sql):
    assert_same(run(spark, mid_dir), con, sql)


def _land(df, folder: str, order: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``, one file per folder, in arrival order."""
    ranked = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    ranked.write.parquet(folder + "/all")
    files = sorted(f for f in os.listdir(folder + "/all") if f.endswith(".parquet"))
    return [os.path.join(folder, "all", f) for f in files]


def _deliver(files: list[str], landing: str, upto: int) -> None:
    """Copy the first ``upto`` files into ``landing``, each landing later than the one before."""
    os.makedirs(landing, exist_ok=True)
    base = 1_700_000_000
    for i, path in enumerate(files[:upto]):
        target = os.path.join(landing, f"{i:04d}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(path, target)
            os.utime(target, (base + 60 * i, base + 60 * i))


def test_scoring_restarts_and_small_batches(spark, mid_dir, con, scratch):
    feed = read_table(spark, mid_dir, "tx_raw")
    files = _land(feed, scratch + "/files", "ingested_at", 6)
    landing = scratch + "/landing"
    model = LinearModel.from_table(
        read_table(spark, mid_dir, "model_weights"),
        "fraud_detector",
        resolve_version(read_table(spark, mid_dir, "model_registry"), "fraud_detector"),
    )
    _deliver(files, landing, 2)
    run_scoring_stream(spark, model, landing, scratch + "/out", max_files_per_trigger=1, hot_rows=300)
    _deliver(files, landing, len(files))
    out = run_scoring_stream(spark, model, landing, scratch + "/out", max_files_per_trigger=2, hot_rows=300)
    assert_same(out, con, ssql.INCREMENTAL_SCORING_SQL)


def test_ingest_and_labels_restart(spark, mid_dir, con, scratch):
    feed = read_table(spark, mid_dir, "tx_raw")
    files = _land(feed, scratch + "/feed", "ingested_at", 4)
    _deliver(files, scratch + "/feed_in", 1)
    ingest_available(spark, scratch + "/feed_in", scratch + "/tx", scratch + "/ck", max_files_per_trigger=1)
    _deliver(files, scratch + "/feed_in", 4)
    tx = ingest_available(spark, scratch + "/feed_in", scratch + "/tx", scratch + "/ck", max_files_per_trigger=1)
    assert_same(tx, con, ssql.INCREMENTAL_INGEST_SQL)

    reports = read_table(spark, mid_dir, "label_updates")
    rfiles = _land(reports, scratch + "/rep", "reported_at", 5)
    _deliver(rfiles, scratch + "/rep_in", 3)
    run_label_stream(spark, feed, scratch + "/rep_in", scratch + "/labels", max_files_per_trigger=2)
    _deliver(rfiles, scratch + "/rep_in", 5)
    labels = run_label_stream(spark, feed, scratch + "/rep_in", scratch + "/labels", max_files_per_trigger=1)
    assert_same(labels, con, ssql.LABEL_UPDATES_STREAM_SQL)


@pytest.mark.parametrize("hot_rows", [None, 40])
def test_arrival_windows_match_brute_force(spark, hot_rows):
    """Also for ids above 2^53, which floats can't hold apart."""
    import random

    from txrisk.operators.windows import HORIZONS
    from txrisk.streaming.scoring import arrival_windows

    pick = random.Random(11)
    events = [
        (pick.choice([1, 1, 1, 2, None]), pick.randint(0, 400) * 997 if pick.random() > 0.05 else None, pick.randint(0, 90), pick.choice([None, -5, 20, 300]))
        for _ in range(400)
    ]
    probes = [(2**60 + i, pick.choice([1, 2, None]), pick.randint(0, 400) * 997, pick.randint(0, 90)) for i in range(150)]
    times = ["timestamp_seconds(s) AS tx_ts", "timestamp_seconds(ing) AS ingested_at"]
    found = arrival_windows(
        spark.createDataFrame(events, "customer_id long, s long, ing long, amount long").selectExpr(
            "customer_id", *times, "CAST(amount AS decimal(18,2)) AS tx_amount"
        ),
        spark.createDataFrame(probes, "tx_id long, customer_id long, s long, ing long").selectExpr(
            "tx_id", "customer_id", *times, "CAST(NULL AS decimal(18,2)) AS tx_amount"
        ),
        hot_rows=hot_rows,
    )
    got = {r.tx_id: r for r in found.collect()}
    for tx_id, customer, s, ing in probes:
        for h, (_, n) in enumerate(HORIZONS):
            seen = [a for c, t, i, a in events if c == customer and t is not None and a is not None and i <= ing and s - n <= t <= s - 1]
            row = got.get(tx_id)
            assert (row[f"c{h}"] if row else 0) == len(seen)
            assert ((row[f"a{h}"] if row else 0) or 0) == sum(seen)
