"""DuckDB SQL that states what the investigators' work lists and the SQL-driven reports return."""

from __future__ import annotations

from txrisk.plans import features_sql as fs
from txrisk.plans.feed_sql import FIRST_DELIVERY_SQL, MERGE_LABEL_UPDATES_SQL
from txrisk.plans.model_jobs_sql import BACKFILL_SCORING_SQL, scored_ctes

DAILY_ALERTS_SQL = f"""
WITH rows AS (SELECT *, round(logit, 8) AS r FROM ({BACKFILL_SCORING_SQL}) WHERE customer_id IS NOT NULL),
labelled AS (
  SELECT tx_date, customer_id, CASE WHEN bool_or(tx_fraud = 1) THEN true WHEN bool_or(tx_fraud = 0) THEN false END AS fraud
  FROM rows GROUP BY ALL
), best AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY tx_date, customer_id ORDER BY r DESC, tx_id, logit DESC) = 1
)
SELECT tx_date, CAST(row_number() OVER (PARTITION BY tx_date ORDER BY r DESC, customer_id) AS INTEGER) AS rank,
  customer_id, tx_id, probability, fraud
FROM best JOIN labelled USING (tx_date, customer_id) QUALIFY rank <= 100
"""

FRAUD_CASES_SQL = f"""
WITH reported AS (SELECT tx_id, min(reported_at) AS reported_at FROM label_updates WHERE tx_fraud = 1 GROUP BY tx_id),
frauds AS (
  SELECT p.*, reported_at FROM ({FIRST_DELIVERY_SQL}) AS p JOIN ({MERGE_LABEL_UPDATES_SQL}) AS l USING (tx_id) LEFT JOIN reported USING (tx_id)
  WHERE l.tx_fraud = 1 AND customer_id IS NOT NULL AND tx_ts IS NOT NULL
), marked AS (
  SELECT *, coalesce(epoch_us(tx_ts) - epoch_us(lag(tx_ts) OVER (PARTITION BY customer_id ORDER BY tx_ts)) > 604800000000, true) AS opens
  FROM frauds
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY tx_ts ROWS UNBOUNDED PRECEDING) AS n FROM marked
), cases AS (SELECT *, min(reported_at) OVER (PARTITION BY customer_id, n) AS first_report FROM numbered)
SELECT customer_id, min(tx_ts) AS first_ts, max(tx_ts) AS last_ts, count(*) AS payments, count(DISTINCT terminal_id) AS terminals,
  sum(coalesce(tx_amount, 0)) AS loss, any_value(first_report) AS first_reported_at,
  CASE WHEN any_value(first_report) IS NOT NULL
    THEN sum(CASE WHEN tx_ts > first_report THEN coalesce(tx_amount, 0) ELSE 0 END) END AS loss_after_report
FROM cases GROUP BY customer_id, n
"""

TRAVEL_FEATURES_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS rid, t.*, loc_x, loc_y,
    CASE WHEN customer_id IS NOT NULL AND isfinite(loc_x) AND isfinite(loc_y) THEN epoch_us(tx_ts) // 1000000 END AS s
  FROM tx_raw t LEFT JOIN terminal_profiles USING (terminal_id)
), seconds AS (
  SELECT customer_id, s, lag(s) OVER (PARTITION BY customer_id ORDER BY s) AS p
  FROM (SELECT DISTINCT customer_id, s FROM rows WHERE s IS NOT NULL)
), places AS (SELECT DISTINCT customer_id, s, loc_x, loc_y FROM rows WHERE s IS NOT NULL),
near AS (
  SELECT r.rid, any_value(r.s - q.p) AS passed, min(sqrt((r.loc_x - b.loc_x) ** 2 + (r.loc_y - b.loc_y) ** 2)) AS distance
  FROM rows r JOIN seconds q USING (customer_id, s) JOIN places b ON b.customer_id = r.customer_id AND b.s = q.p GROUP BY r.rid
)
SELECT tx_id, customer_id, terminal_id, tx_ts, passed, distance, distance / passed AS speed FROM rows LEFT JOIN near USING (rid)
"""

TERMINAL_LOSSES_SQL = f"""
WITH {scored_ctes(fs.SCORING_FEATURES_FULL_HISTORY_SQL, versions="all")},
current AS (
  SELECT model_name, max(version) AS version FROM model_registry WHERE list_contains(aliases, 'experimental') GROUP BY model_name
), losses AS (
  SELECT terminal_id, count(*) FILTER (WHERE s.model_name = 'fraud_detector') AS payments,
    sum(probability * tx_amount) FILTER (WHERE s.model_name = 'fraud_detector') AS expected_loss,
    sum(probability * tx_amount) FILTER (WHERE s.model_name = 'fraud_detector_shadow') AS shadow_loss
  FROM scored s JOIN current c ON s.model_name = c.model_name AND s.model_version = c.version GROUP BY terminal_id
), reasons AS (
  SELECT terminal_id, feature, sum(attribution) AS total
  FROM terms t JOIN current c USING (model_name, version) JOIN feats USING (rid) WHERE model_name = 'fraud_detector' GROUP BY ALL
), top AS (SELECT * FROM reasons QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY round(total, 6) DESC, feature) = 1)
SELECT l.*, feature AS top_feature FROM losses l JOIN top ON l.terminal_id IS NOT DISTINCT FROM top.terminal_id
"""
