"""DuckDB SQL that states what the jobs on fraud signals and feature distributions return."""

from __future__ import annotations

from txrisk.operators.windows import window_columns
from txrisk.plans.features_sql import SCORING_FEATURES_SQL, TRAINING_FEATURES_SQL

COMMON_PURCHASE_POINTS_SQL = """
WITH rows AS (
  SELECT DISTINCT customer_id, terminal_id, tx_ts, coalesce(tx_fraud = 1, false) AS fraud
  FROM tx_raw WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_ts IS NOT NULL
), visits AS (
  SELECT v.terminal_id, v.customer_id, EXISTS (
    SELECT 1 FROM rows f WHERE f.fraud AND f.customer_id = v.customer_id AND f.terminal_id <> v.terminal_id
      AND f.tx_ts > v.tx_ts AND f.tx_ts <= v.tx_ts + INTERVAL 2419200 SECOND
  ) AS followed
  FROM rows v WHERE NOT v.fraud
)
SELECT terminal_id, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_id) FILTER (WHERE followed) AS victims,
  count(DISTINCT customer_id) FILTER (WHERE followed) / count(DISTINCT customer_id) AS victim_share
FROM visits GROUP BY terminal_id
"""

PROFILE_FEATURES_SQL = """
SELECT t.tx_id, t.customer_id, t.terminal_id, t.tx_ts,
  CASE WHEN isfinite(home_x) AND isfinite(home_y) AND isfinite(loc_x) AND isfinite(loc_y)
    THEN sqrt((home_x - loc_x) ** 2 + (home_y - loc_y) ** 2) END AS home_distance,
  CASE WHEN isfinite(mean_amount) AND isfinite(std_amount) AND std_amount <> 0
    THEN (CAST(tx_amount AS DOUBLE) - mean_amount) / std_amount END AS amount_deviation,
  CAST(floor((epoch_us(tx_ts) - epoch_us(opened_at)) / 86400000000) AS BIGINT) AS terminal_age_days
FROM tx_raw t LEFT JOIN customer_profiles USING (customer_id) LEFT JOIN terminal_profiles p ON p.terminal_id = t.terminal_id
"""

SKEW_FEATURES = ("tx_amount", *window_columns("tx_amount", "customer_id"))


def _long(side: str) -> str:
    parts = (f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, '{side}' AS side FROM {side}" for f in SKEW_FEATURES)
    return " UNION ALL ".join(parts)


FEATURE_SKEW_SQL = f"""
WITH training AS ({TRAINING_FEATURES_SQL}), scoring AS ({SCORING_FEATURES_SQL}),
long AS ({_long("training")} UNION ALL {_long("scoring")}),
stats AS (
  SELECT feature, avg(value) FILTER (WHERE side = 'training') AS training_mean, avg(value) FILTER (WHERE side = 'scoring') AS scoring_mean,
    count(*) FILTER (WHERE side = 'training' AND value IS NULL) / count(*) FILTER (WHERE side = 'training') AS training_null_share,
    count(*) FILTER (WHERE side = 'scoring' AND value IS NULL) / count(*) FILTER (WHERE side = 'scoring') AS scoring_null_share,
    count(value) FILTER (WHERE side = 'training') AS n_training, count(value) FILTER (WHERE side = 'scoring') AS n_scoring
  FROM long GROUP BY feature
), steps AS (
  SELECT feature, sum(count(*) FILTER (WHERE side = 'training')) OVER w AS a, sum(count(*) FILTER (WHERE side = 'scoring')) OVER w AS b
  FROM long WHERE value IS NOT NULL GROUP BY feature, value WINDOW w AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, any_value(training_mean), any_value(scoring_mean), any_value(training_null_share), any_value(scoring_null_share),
  max(abs(a / n_training - b / n_scoring)) AS gap
FROM stats JOIN steps USING (feature) GROUP BY feature
"""
