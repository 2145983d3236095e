"""Reference SQL (DuckDB dialect) for the feed, label, ingest and monitoring queries.

Each constant states in plain SQL over the raw tables what the matching
function of :mod:`txrisk.plans.standard` returns; tests compare the two.
"""

from __future__ import annotations

from txrisk.plans import features_sql as fs

UTC_DATE = "CAST(timezone('UTC', tx_ts) AS DATE)"

VALIDATE_FEED_SQL = """
SELECT tx_id, tx_ts, customer_id, terminal_id, tx_amount, tx_fraud, ingested_at,
  CASE WHEN tx_ts IS NULL THEN 'null_tx_ts'
       WHEN customer_id IS NULL THEN 'null_customer_id'
       WHEN tx_amount IS NULL THEN 'null_tx_amount'
       WHEN tx_fraud IS NOT NULL AND tx_fraud NOT IN (0, 1) THEN 'bad_label' END AS reason
FROM tx_raw
"""

FIRST_DELIVERY_SQL = """
SELECT tx_id, tx_ts, customer_id, terminal_id, tx_amount, tx_fraud, ingested_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY tx_id) AS deliveries,
    row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at, tx_ts NULLS LAST, customer_id NULLS LAST,
                       terminal_id NULLS LAST, tx_amount NULLS LAST, tx_fraud NULLS LAST) AS rn
  FROM tx_raw
) AS q WHERE rn = 1
"""

DEDUPE_FEED_SQL = FIRST_DELIVERY_SQL

LABEL_JOIN_FANOUT_SQL = """
WITH k AS (SELECT tx_id, count(*) AS k FROM tx_raw GROUP BY tx_id HAVING count(*) > 1),
v AS (
  SELECT tx_id, count(*) AS versions
  FROM (SELECT DISTINCT tx_id, tx_ts, customer_id, terminal_id, tx_amount, tx_fraud FROM tx_raw) AS d
  GROUP BY tx_id
)
SELECT tx_id, k AS tx_copies, k AS label_copies, k * k AS joined_rows, k * k - 1 AS extra_rows, versions AS distinct_versions
FROM k JOIN v USING (tx_id)
"""

VALID_REPORTS_SQL = """
SELECT * FROM label_updates WHERE tx_fraud IN (0, 1) AND tx_id IN (SELECT tx_id FROM tx_raw)
"""

WINNERS_SQL = f"""
SELECT tx_id, tx_fraud, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY reported_at DESC, tx_fraud DESC) AS rn
  FROM ({VALID_REPORTS_SQL}) AS v
) AS q WHERE rn = 1
"""

MERGE_LABEL_UPDATES_SQL = f"""
WITH base AS ({FIRST_DELIVERY_SQL}), win AS ({WINNERS_SQL})
SELECT b.tx_id, COALESCE(w.tx_fraud, b.tx_fraud) AS tx_fraud,
  CASE WHEN w.tx_id IS NOT NULL THEN 'update' ELSE 'feed' END AS label_source,
  w.reported_at AS updated_at
FROM base AS b LEFT JOIN win AS w USING (tx_id)
"""

LABEL_DISAGREEMENT_SQL = f"""
WITH base AS ({FIRST_DELIVERY_SQL}), win AS ({WINNERS_SQL}),
n AS (SELECT tx_id, count(*) AS reports FROM (SELECT DISTINCT * FROM ({VALID_REPORTS_SQL}) AS v) AS d GROUP BY tx_id)
SELECT b.tx_id, b.tx_fraud AS feed_label, w.tx_fraud AS reported_label, w.reported_at, n.reports,
  CAST(timezone('UTC', b.tx_ts) AS DATE) AS tx_date
FROM base AS b JOIN win AS w USING (tx_id) JOIN n USING (tx_id)
WHERE b.tx_fraud IS NOT NULL AND b.tx_fraud <> w.tx_fraud
"""

LABEL_COVERAGE_SQL = """
SELECT lower(nfc_normalize(trim(report_source))) AS source,
  count(*) AS reports,
  count(DISTINCT tx_id) AS distinct_tx,
  count(*) FILTER (WHERE tx_fraud = 1) AS fraud_reports,
  count(*) FILTER (WHERE tx_fraud IS NULL OR tx_fraud NOT IN (0, 1)) AS invalid_reports,
  count(*) FILTER (WHERE tx_id NOT IN (SELECT tx_id FROM tx_raw)) AS orphan_reports,
  min(reported_at) AS first_reported_at,
  max(reported_at) AS last_reported_at
FROM label_updates
GROUP BY 1
"""

DAILY_SUMMARY_SQL = f"""
SELECT {UTC_DATE} AS tx_date, count(*) AS rows, count(DISTINCT tx_id) AS distinct_tx,
  count(DISTINCT customer_id) AS customers, count(DISTINCT terminal_id) AS terminals,
  CAST(sum(tx_amount) AS DECIMAL(28, 2)) AS amount_sum,
  count(*) FILTER (WHERE tx_amount IS NULL) AS null_amounts,
  count(tx_fraud) AS labelled, count(*) FILTER (WHERE tx_fraud = 1) AS fraud
FROM tx_raw GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT {UTC_DATE} AS tx_date,
    CAST(floor((epoch_us(ingested_at) - epoch_us(tx_ts)) / 1000000.0) AS BIGINT) AS lag, ingested_at
  FROM tx_raw WHERE tx_ts IS NOT NULL
),
fd AS (SELECT tx_date, min(ingested_at) AS first_in FROM r GROUP BY tx_date),
lf AS (SELECT a.tx_date, (SELECT min(b.first_in) FROM fd AS b WHERE b.tx_date > a.tx_date) AS later_first FROM fd AS a)
SELECT r.tx_date, count(*) AS rows,
  count(*) FILTER (WHERE lag > 3600) AS late_1h,
  count(*) FILTER (WHERE lag > 86400) AS late_1d,
  count(*) FILTER (WHERE lag < 0) AS early,
  max(lag) AS max_lag_seconds,
  count(*) FILTER (WHERE lf.later_first < r.ingested_at) AS missed_by_latest_day
FROM r JOIN lf USING (tx_date)
GROUP BY r.tx_date
"""

FRAUD_RATE_BY_WEEKDAY_SQL = f"""
SELECT day_of_the_week, count(*) AS rows, count(*) FILTER (WHERE tx_fraud = 1) AS fraud,
  (count(*) FILTER (WHERE tx_fraud = 1)) / count(*)::DOUBLE AS fraud_rate,
  avg(CAST(tx_amount AS DOUBLE)) AS mean_amount
FROM ({fs.TRAINING_FEATURES_SQL}) AS f
WHERE tx_fraud IS NOT NULL
GROUP BY day_of_the_week
"""

CUSTOMER_TERMINAL_USAGE_SQL = """
WITH p AS (
  SELECT customer_id, terminal_id, count(*) AS payments, min(tx_ts) AS first_ts, max(tx_ts) AS last_ts,
    CAST(sum(tx_amount) AS DECIMAL(28, 2)) AS amount_sum
  FROM tx_raw WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL
  GROUP BY customer_id, terminal_id
)
SELECT p.customer_id, p.terminal_id, p.payments, p.first_ts, p.last_ts, p.amount_sum,
  CASE WHEN ct.terminal_ids IS NULL THEN NULL ELSE COALESCE(list_contains(ct.terminal_ids, p.terminal_id), false) END
    AS listed
FROM p LEFT JOIN customer_terminals AS ct USING (customer_id)
"""

BUSY_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, count(*) AS payments FROM tx_raw GROUP BY customer_id),
top AS (SELECT *, row_number() OVER (ORDER BY payments DESC, customer_id ASC NULLS LAST) AS rank FROM c),
ps AS (
  SELECT customer_id, epoch_us(tx_ts) // 1000000 AS s, count(*) AS n FROM tx_raw
  WHERE tx_ts IS NOT NULL GROUP BY customer_id, s
),
mx AS (SELECT customer_id, max(n) AS m FROM ps GROUP BY customer_id)
SELECT CAST(top.rank AS INTEGER) AS rank, top.customer_id, top.payments,
  top.payments / (SELECT count(*) FROM tx_raw)::DOUBLE AS share,
  COALESCE(mx.m, 0) AS max_per_second
FROM top LEFT JOIN mx ON top.customer_id IS NOT DISTINCT FROM mx.customer_id
WHERE top.rank <= 20
"""

INGEST_JOB_SQL = f"""
SELECT tx_id, tx_ts, customer_id, terminal_id, tx_amount, {UTC_DATE} AS tx_date FROM tx_raw
"""

INGEST_LABELS_SQL = "SELECT tx_id, tx_fraud FROM tx_raw"

INGEST_DIMENSIONS_SQL = """
SELECT 'customer_profiles' AS table_name, count(*) AS row_count FROM customer_profiles
UNION ALL SELECT 'terminal_profiles', count(*) FROM terminal_profiles
UNION ALL SELECT 'customer_terminals', count(*) FROM customer_terminals
"""

SQL_TO_TABLE_SQL = f"""
SELECT {UTC_DATE} AS tx_date, count(*) AS payments, sum(tx_amount) AS amount
FROM tx_raw WHERE tx_fraud = 1 AND tx_ts IS NOT NULL
GROUP BY 1
"""
