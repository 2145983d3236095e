"""Reference SQL (DuckDB dialect) for the feature tables, used to test them.

Each constant states, as one plain query over the raw tables, what the
matching function in :mod:`txrisk.plans.features` returns with the standard
parameters (training ``as_of`` 2026-03-20, snapshot at 2025-09-01 00:00 UTC).
The windows are written as sliding range frames, the literal definition;
the Spark code computes the same numbers with running totals.
"""

from __future__ import annotations

from txrisk.operators.windows import HORIZONS


def _windows(key: str, order: str = "s") -> str:
    counts, sums = [], []
    for label, n in HORIZONS:
        frame = f"OVER (PARTITION BY {key} ORDER BY {order} RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        counts.append(f"COUNT(tx_amount) {frame} AS count_tx_amount_by_{key}_{label}_1s")
        sums.append(f"CAST(SUM(tx_amount) {frame} AS DOUBLE) AS sum_tx_amount_by_{key}_{label}_1s")
    return ",\n  ".join(counts + sums)


JOINED_SQL = """
  SELECT t.tx_ts, t.tx_id, t.customer_id, t.terminal_id, t.tx_amount, l.tx_fraud,
         epoch_us(t.tx_ts) // 1000000 AS s
  FROM tx_raw AS t LEFT JOIN (SELECT tx_id, tx_fraud FROM tx_raw) AS l ON t.tx_id = l.tx_id
"""

FEATURE_SELECT = (
    "tx_ts, tx_id, customer_id, terminal_id, tx_amount, tx_fraud,\n"
    "  dayname(timezone('UTC', tx_ts)) AS day_of_the_week,\n  " + _windows("customer_id")
)

FEATURE_NAMES = (
    "tx_ts, tx_id, customer_id, terminal_id, tx_amount, tx_fraud, day_of_the_week, "
    + ", ".join(f"count_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS)
    + ", "
    + ", ".join(f"sum_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS)
)

TRAINING_FEATURES_SQL = f"""
WITH joined AS ({JOINED_SQL}),
kept AS (SELECT * FROM joined WHERE CAST(timezone('UTC', tx_ts) AS DATE) > DATE '2025-03-20')
SELECT {FEATURE_SELECT}
FROM kept
"""

TRAINING_FEATURES_FULL_HISTORY_SQL = f"""
WITH joined AS ({JOINED_SQL}),
featured AS (SELECT {FEATURE_SELECT} FROM joined WHERE tx_ts IS NOT NULL)
SELECT * FROM featured WHERE CAST(timezone('UTC', tx_ts) AS DATE) > DATE '2025-03-20'
"""

LATEST_DAY_SQL = "(SELECT MAX(CAST(timezone('UTC', tx_ts) AS DATE)) FROM tx_raw)"

SCORING_FEATURES_SQL = f"""
WITH joined AS ({JOINED_SQL}),
kept AS (SELECT * FROM joined WHERE CAST(timezone('UTC', tx_ts) AS DATE) = {LATEST_DAY_SQL})
SELECT {FEATURE_SELECT}
FROM kept
"""

SCORING_FEATURES_FULL_HISTORY_SQL = f"""
WITH joined AS ({JOINED_SQL}),
featured AS (SELECT {FEATURE_SELECT} FROM joined WHERE tx_ts IS NOT NULL)
SELECT * FROM featured WHERE CAST(timezone('UTC', tx_ts) AS DATE) = {LATEST_DAY_SQL}
"""

ALL_HISTORY_FEATURES_SQL = f"""
WITH joined AS ({JOINED_SQL})
SELECT {FEATURE_SELECT} FROM joined WHERE tx_ts IS NOT NULL
"""


def _velocity_sql(key: str) -> str:
    outs = []
    for label, n in HORIZONS:
        frame = f"OVER (PARTITION BY {key} ORDER BY s RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        outs.append(
            f"CASE WHEN s IS NULL THEN COUNT(tx_amount) OVER (PARTITION BY {key}, s IS NULL) "
            f"ELSE COUNT(tx_amount) {frame} END AS count_tx_amount_by_{key}_{label}_1s"
        )
    for label, n in HORIZONS:
        frame = f"OVER (PARTITION BY {key} ORDER BY s RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        outs.append(
            f"CAST(CASE WHEN s IS NULL THEN SUM(tx_amount) OVER (PARTITION BY {key}, s IS NULL) "
            f"ELSE SUM(tx_amount) {frame} END AS DOUBLE) AS sum_tx_amount_by_{key}_{label}_1s"
        )
    body = ",\n  ".join(outs)
    return f"""
WITH r AS (SELECT tx_id, {key}, tx_ts, tx_amount, epoch_us(tx_ts) // 1000000 AS s FROM tx_raw)
SELECT tx_id, {key}, tx_ts,
  {body}
FROM r
"""


VELOCITY_FEATURES_SQL = _velocity_sql("customer_id")
TERMINAL_VELOCITY_FEATURES_SQL = _velocity_sql("terminal_id")


# Epoch seconds of the snapshot instant, 2025-09-01 00:00:00 UTC.
AT = "(epoch_us(TIMESTAMPTZ '2025-09-01 00:00:00+00') // 1000000)"


def _snapshot_sql() -> str:
    outs = []
    for label, n in HORIZONS:
        cond = f"tx_amount IS NOT NULL AND s BETWEEN {AT} - {n} AND {AT} - 1"
        outs.append(f"COUNT(CASE WHEN {cond} THEN 1 END) AS count_tx_amount_by_customer_id_{label}_1s")
    for label, n in HORIZONS:
        cond = f"tx_amount IS NOT NULL AND s BETWEEN {AT} - {n} AND {AT} - 1"
        outs.append(
            f"CASE WHEN COUNT(CASE WHEN {cond} THEN 1 END) > 0 "
            f"THEN CAST(SUM(CASE WHEN {cond} THEN tx_amount END) AS DOUBLE) END "
            f"AS sum_tx_amount_by_customer_id_{label}_1s"
        )
    body = ",\n  ".join(outs)
    return f"""
WITH r AS (SELECT customer_id, tx_amount, epoch_us(tx_ts) // 1000000 AS s FROM tx_raw WHERE customer_id IS NOT NULL)
SELECT customer_id,
  {body}
FROM r
GROUP BY customer_id
"""


CUSTOMER_FEATURE_SNAPSHOT_SQL = _snapshot_sql()

ROW_CAP_SQL = f"""
SELECT * FROM ({TRAINING_FEATURES_SQL}) AS f
ORDER BY md5(CAST(tx_id AS VARCHAR)), tx_id,
  {", ".join(c.strip() + " NULLS FIRST" for c in FEATURE_NAMES.split(",") if c.strip() != "tx_id")}
LIMIT 10000
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT tx_id, tx_fraud,
  CASE WHEN ('0x' || substr(md5(CAST(tx_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 20 THEN 'holdout' ELSE 'train' END AS split
FROM ({TRAINING_FEATURES_SQL}) AS f
WHERE tx_fraud IS NOT NULL
"""
