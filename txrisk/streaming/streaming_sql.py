"""Reference SQL (DuckDB dialect) for the streaming jobs' final results.

A stream's result after everything has arrived, across any stops, restarts
and batch sizes, is a plain function of the tables; these queries state it.
"""

from __future__ import annotations

from txrisk.operators.windows import HORIZONS
from txrisk.plans import feed_sql
from txrisk.plans.model_jobs_sql import scored_ctes

INCREMENTAL_INGEST_SQL = feed_sql.INGEST_JOB_SQL

LABEL_UPDATES_STREAM_SQL = feed_sql.MERGE_LABEL_UPDATES_SQL


def _arrival_features_sql() -> str:
    counts, sums = [], []
    for label, n in HORIZONS:
        inside = f"e.s BETWEEN p.s - {n} AND p.s - 1 AND e.tx_amount IS NOT NULL"
        counts.append(f"count(*) FILTER (WHERE {inside}) AS count_tx_amount_by_customer_id_{label}_1s")
        sums.append(
            f"CASE WHEN count(*) FILTER (WHERE {inside}) > 0 "
            f"THEN CAST(sum(e.tx_amount) FILTER (WHERE {inside}) AS DOUBLE) END AS sum_tx_amount_by_customer_id_{label}_1s"
        )
    longest = max(n for _, n in HORIZONS)
    return f"""
WITH r AS (SELECT *, epoch_us(tx_ts) // 1000000 AS s FROM tx_raw),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at, tx_ts NULLS LAST, customer_id NULLS LAST,
                                 terminal_id NULLS LAST, tx_amount NULLS LAST, tx_fraud NULLS LAST) AS rn
    FROM r WHERE tx_ts IS NOT NULL
  ) AS q WHERE rn = 1
)
SELECT p.tx_ts, p.tx_id, p.customer_id, p.terminal_id, p.tx_amount, NULL::BIGINT AS tx_fraud,
  dayname(timezone('UTC', p.tx_ts)) AS day_of_the_week,
  {", ".join(counts)},
  {", ".join(sums)}
FROM p LEFT JOIN r AS e
  ON e.customer_id IS NOT DISTINCT FROM p.customer_id AND e.ingested_at <= p.ingested_at
  AND e.s BETWEEN p.s - {longest} AND p.s - 1
GROUP BY p.tx_ts, p.tx_id, p.customer_id, p.terminal_id, p.tx_amount
"""


INCREMENTAL_SCORING_SQL = f"""
WITH {scored_ctes(_arrival_features_sql())}
SELECT tx_id, tx_ts, customer_id, terminal_id, tx_amount, logit, probability, predicted_tx_fraud,
  CAST(model_version AS BIGINT) AS model_version
FROM scored
"""
