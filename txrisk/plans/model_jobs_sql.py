"""Reference SQL (DuckDB dialect) for the scoring, explanation and evaluation jobs.

The model is read from ``model_weights`` and ``model_registry``; the current
version is the highest ``fraud_detector`` version whose aliases contain
``experimental``. Feature rows are numbered, unpivoted to one row per
``(row, feature)`` and joined with the weights, which states the scoring rule
of :mod:`txrisk.operators.linear_model` without compiling it. A missing
``mean`` counts as 0. Sums run in a fixed order, so identical rows get
bit-identical scores and tie exactly, as they do in Spark.
"""

from __future__ import annotations

from txrisk.operators.windows import HORIZONS
from txrisk.plans import features_sql as fs

MODEL_FEATURES = (
    "customer_id",
    "terminal_id",
    "tx_amount",
    "day_of_the_week",
    *[f"count_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS],
    *[f"sum_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS],
)

CURRENT_VERSION_SQL = (
    "(SELECT max(version) FROM model_registry "
    "WHERE model_name = 'fraud_detector' AND list_contains(aliases, 'experimental'))"
)

HOLDOUT_SQL = "('0x' || substr(md5(CAST(tx_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 20"


def _long(source: str) -> str:
    parts = [
        f"SELECT rid, '{f}' AS feature, TRY_CAST({f} AS DOUBLE) AS x, CAST({f} AS VARCHAR) AS txt FROM {source}"
        for f in MODEL_FEATURES
    ]
    return "\n    UNION ALL ".join(parts)


def scored_ctes(features_sql: str, versions: str = "current", where: str = "TRUE") -> str:
    """CTEs ``feats`` (numbered rows), ``w`` (weights per version) and ``scored`` (rows with logit).

    ``versions='current'`` scores with the current experimental version;
    ``'all'`` scores with every version in the weights table.
    """
    if versions == "current":
        w = (
            "SELECT model_name, version, feature, category, weight, mean FROM model_weights "
            f"WHERE model_name = 'fraud_detector' AND version = {CURRENT_VERSION_SQL}"
        )
    else:
        w = "SELECT DISTINCT model_name, version, feature, category, weight, mean FROM model_weights"
    return f"""
feats AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({features_sql}) AS src WHERE {where}),
w AS ({w}),
mv AS (SELECT DISTINCT model_name, version FROM w),
long AS ({_long("feats")}),
terms AS (
  SELECT l.rid, w.model_name, w.version, w.feature,
    SUM(CASE WHEN w.category IS NULL THEN w.weight * COALESCE(l.x, w.mean, 0)
             WHEN l.txt = w.category THEN w.weight ELSE 0 END ORDER BY w.category) AS term,
    SUM(CASE WHEN w.category IS NULL THEN w.weight * (COALESCE(l.x, w.mean, 0) - COALESCE(w.mean, 0))
             WHEN l.txt = w.category THEN w.weight * (1 - COALESCE(w.mean, 0))
             ELSE -w.weight * COALESCE(w.mean, 0) END ORDER BY w.category) AS attribution
  FROM long AS l JOIN w ON l.feature = w.feature
  GROUP BY l.rid, w.model_name, w.version, w.feature
),
sums AS (SELECT rid, model_name, version, SUM(term ORDER BY feature) AS s FROM terms GROUP BY rid, model_name, version),
icpt AS (SELECT model_name, version, SUM(weight) AS b0 FROM w WHERE feature = '(intercept)' GROUP BY model_name, version),
base AS (
  SELECT model_name, version, SUM(CASE WHEN feature = '(intercept)' THEN weight ELSE weight * COALESCE(mean, 0) END) AS baseline
  FROM w GROUP BY model_name, version
),
scored AS (
  SELECT f.*, mv.model_name, mv.version AS model_version,
    COALESCE(i.b0, 0) + COALESCE(s.s, 0) AS logit,
    1 / (1 + exp(-(COALESCE(i.b0, 0) + COALESCE(s.s, 0)))) AS probability,
    CAST(CASE WHEN 1 / (1 + exp(-(COALESCE(i.b0, 0) + COALESCE(s.s, 0)))) > 0.5 THEN 1 ELSE 0 END AS BIGINT)
      AS predicted_tx_fraud,
    b.baseline
  FROM feats AS f
  JOIN mv ON TRUE
  LEFT JOIN icpt AS i ON i.model_name = mv.model_name AND i.version = mv.version
  LEFT JOIN base AS b ON b.model_name = mv.model_name AND b.version = mv.version
  LEFT JOIN sums AS s ON s.rid = f.rid AND s.model_name = mv.model_name AND s.version = mv.version
)"""


PREDICT_SELECT = (
    "tx_id, tx_ts, customer_id, terminal_id, tx_amount, tx_fraud, logit, probability, predicted_tx_fraud, "
    "CAST(model_version AS BIGINT) AS model_version"
)

PREDICT_SQL = f"WITH {scored_ctes(fs.SCORING_FEATURES_SQL)}\nSELECT {PREDICT_SELECT} FROM scored"

SCORING_JOB_SQL = (
    f"WITH {scored_ctes(fs.SCORING_FEATURES_SQL)}\n"
    f"SELECT {PREDICT_SELECT}, 'score_2025_09_01T01' AS run_id FROM scored"
)

SCORING_JOB_FULL_HISTORY_SQL = (
    f"WITH {scored_ctes(fs.SCORING_FEATURES_FULL_HISTORY_SQL)}\n"
    f"SELECT {PREDICT_SELECT}, 'score_full_2025_09_01T01' AS run_id FROM scored"
)

BACKFILL_SCORING_SQL = (
    f"WITH {scored_ctes(fs.ALL_HISTORY_FEATURES_SQL)}\n"
    f"SELECT CAST(timezone('UTC', tx_ts) AS DATE) AS tx_date, {PREDICT_SELECT} FROM scored"
)

EXPLAIN_PREDICT_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL)},
ranked AS (
  SELECT t.rid, t.feature, t.attribution,
    row_number() OVER (PARTITION BY t.rid ORDER BY abs(round(t.attribution, 6)) DESC, t.feature ASC) AS rnk
  FROM terms AS t
)
SELECT s.tx_id, s.tx_ts, s.customer_id, s.logit, s.probability, s.baseline,
  CAST(r.rnk AS INTEGER) AS rank, r.feature, r.attribution
FROM scored AS s JOIN ranked AS r ON r.rid = s.rid
WHERE r.rnk <= 5
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL)},
agg AS (
  SELECT feature, avg(abs(attribution)) AS mean_abs_attribution, avg(attribution) AS mean_attribution,
    CAST(count(*) AS BIGINT) AS rows
  FROM terms GROUP BY feature
)
SELECT feature, mean_abs_attribution, mean_attribution, rows,
  CAST(row_number() OVER (ORDER BY mean_abs_attribution DESC, feature ASC) AS INTEGER) AS rank
FROM agg
"""


def _metrics_from(scored: str, group: str = "") -> str:
    """Metric rows from a relation with tx_fraud and probability, per ``group`` columns."""
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    part = f"PARTITION BY {group}" if group else ""
    ties = f"PARTITION BY {group}, probability" if group else "PARTITION BY probability"
    return f"""
c AS (
  SELECT {g}
    count(*) FILTER (WHERE probability > 0.5 AND tx_fraud = 1) AS tp,
    count(*) FILTER (WHERE probability > 0.5 AND tx_fraud = 0) AS fp,
    count(*) FILTER (WHERE probability <= 0.5 AND tx_fraud = 1) AS fn,
    count(*) FILTER (WHERE probability <= 0.5 AND tx_fraud = 0) AS tn,
    avg(-(tx_fraud * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
        + (1 - tx_fraud) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM {scored} {by}
),
rk AS (
  SELECT {g} tx_fraud,
    rank() OVER ({part} ORDER BY probability) + (count(*) OVER ({ties}) - 1) / 2.0 AS r
  FROM {scored}
),
a AS (
  SELECT {g}
    CASE WHEN count(*) FILTER (WHERE tx_fraud = 1) > 0 AND count(*) FILTER (WHERE tx_fraud = 0) > 0 THEN
      (sum(r) FILTER (WHERE tx_fraud = 1)
        - count(*) FILTER (WHERE tx_fraud = 1) * (count(*) FILTER (WHERE tx_fraud = 1) + 1) / 2.0)
      / (count(*) FILTER (WHERE tx_fraud = 1) * count(*) FILTER (WHERE tx_fraud = 0)) END AS roc_auc
  FROM rk {by}
),
m AS (SELECT * FROM c {"JOIN a USING (" + group + ")" if group else "JOIN a ON TRUE"})
"""


def _metric_union(group: str = "") -> str:
    g = f"{group}, " if group else ""
    rows = [
        ("precision", "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END"),
        ("recall", "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END"),
        ("accuracy", "CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END"),
        ("f1_score", "CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END"),
        ("log_loss", "log_loss"),
        ("roc_auc", "roc_auc"),
    ]
    return "\nUNION ALL ".join(f"SELECT {g}'{name}' AS metric, CAST({expr} AS DOUBLE) AS value FROM m" for name, expr in rows)


HOLDOUT_SCORED = f"""
hs AS (SELECT * FROM scored WHERE tx_fraud IS NOT NULL AND {HOLDOUT_SQL})"""

EVALUATE_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL)},{HOLDOUT_SCORED},{_metrics_from("hs")}
{_metric_union()}
"""

METRICS_LOG_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL)},{HOLDOUT_SCORED},{_metrics_from("hs")},
ev AS ({_metric_union()})
SELECT 'run_2025_09_01' AS run_id, 'dummy-predictor-exp' AS experiment, MAP {{'team': 'team_name'}} AS labels,
  CAST({CURRENT_VERSION_SQL} AS BIGINT) AS model_version, metric, value
FROM ev
"""

EVALUATE_ALL_VERSIONS_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL, versions="all")},{HOLDOUT_SCORED},
{_metrics_from("hs", "model_name, model_version")}
SELECT model_name, CAST(model_version AS BIGINT) AS version, metric, value FROM (
{_metric_union("model_name, model_version")}
) AS u
"""

THRESHOLD_METRICS_SQL = f"""
WITH {scored_ctes(fs.TRAINING_FEATURES_SQL)},{HOLDOUT_SCORED},
t AS (SELECT round(0.05 * i, 2)::DOUBLE AS threshold FROM range(1, 20) AS r(i)),
c AS (
  SELECT t.threshold,
    count(*) FILTER (WHERE hs.probability > t.threshold AND hs.tx_fraud = 1) AS tp,
    count(*) FILTER (WHERE hs.probability > t.threshold AND hs.tx_fraud = 0) AS fp,
    count(*) FILTER (WHERE hs.probability <= t.threshold AND hs.tx_fraud = 1) AS fn,
    count(*) FILTER (WHERE hs.probability <= t.threshold AND hs.tx_fraud = 0) AS tn
  FROM t LEFT JOIN hs ON TRUE GROUP BY t.threshold
)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END::DOUBLE AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END::DOUBLE AS recall
FROM c
"""

DAILY_MODEL_METRICS_SQL = f"""
WITH {scored_ctes(fs.ALL_HISTORY_FEATURES_SQL)},
d AS (SELECT CAST(timezone('UTC', tx_ts) AS DATE) AS tx_date, * FROM scored WHERE tx_fraud IS NOT NULL),
dbase AS (
  SELECT tx_date, count(*) AS rows, count(*) FILTER (WHERE tx_fraud = 1) AS positives,
    count(*) FILTER (WHERE predicted_tx_fraud = 1) AS predicted_positives,
    count(*) FILTER (WHERE predicted_tx_fraud = 1 AND tx_fraud = 1) AS tp,
    avg(probability) AS mean_probability
  FROM d GROUP BY tx_date
),
rk AS (
  SELECT tx_date, tx_fraud,
    rank() OVER (PARTITION BY tx_date ORDER BY probability)
      + (count(*) OVER (PARTITION BY tx_date, probability) - 1) / 2.0 AS r
  FROM d
),
a AS (
  SELECT tx_date,
    CASE WHEN count(*) FILTER (WHERE tx_fraud = 1) > 0 AND count(*) FILTER (WHERE tx_fraud = 0) > 0 THEN
      (sum(r) FILTER (WHERE tx_fraud = 1)
        - count(*) FILTER (WHERE tx_fraud = 1) * (count(*) FILTER (WHERE tx_fraud = 1) + 1) / 2.0)
      / (count(*) FILTER (WHERE tx_fraud = 1) * count(*) FILTER (WHERE tx_fraud = 0)) END AS roc_auc
  FROM rk GROUP BY tx_date
)
SELECT b.tx_date, CAST(b.rows AS BIGINT) AS rows, CAST(b.positives AS BIGINT) AS positives,
  CAST(b.predicted_positives AS BIGINT) AS predicted_positives,
  CASE WHEN b.predicted_positives > 0 THEN b.tp / b.predicted_positives END::DOUBLE AS precision,
  CASE WHEN b.positives > 0 THEN b.tp / b.positives END::DOUBLE AS recall,
  a.roc_auc::DOUBLE AS roc_auc, b.mean_probability::DOUBLE AS mean_probability
FROM dbase AS b JOIN a USING (tx_date)
"""

RESOLVE_MODEL_VERSION_SQL = """
WITH pairs AS (SELECT model_name, version, created_at, unnest(aliases) AS alias FROM model_registry),
best AS (SELECT model_name, alias, max(version) AS version FROM pairs GROUP BY model_name, alias)
SELECT DISTINCT b.model_name, b.alias, b.version, p.created_at
FROM best AS b JOIN pairs AS p ON p.model_name = b.model_name AND p.alias = b.alias AND p.version = b.version
"""

REGISTER_MODEL_VERSION_SQL = """
SELECT model_name, version, aliases, created_at FROM model_registry
UNION ALL
SELECT 'fraud_detector', COALESCE((SELECT max(version) FROM model_registry WHERE model_name = 'fraud_detector'), 0) + 1,
  ['experimental', '2025_09_01'], TIMESTAMPTZ '2025-09-01 01:00:00+00'
"""


def _encode_sql() -> str:
    numbers = ["tx_amount", *[f"count_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS],
               *[f"sum_tx_amount_by_customer_id_{h}_1s" for h, _ in HORIZONS]]
    order = ["customer_id", "terminal_id", "tx_amount", "day_of_the_week", *numbers[1:]]
    num_rows = "\n  UNION ALL ".join(
        f"SELECT '{f}' AS feature, NULL AS category, COALESCE(avg(CAST({f} AS DOUBLE)), 0) AS mean FROM tr"
        for f in numbers
    )
    cats = []
    for f, cap in (("customer_id", 1000), ("terminal_id", 1000), ("day_of_the_week", None)):
        ranked = (
            f"SELECT {f} AS v, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {f} ASC) AS k "
            f"FROM tr WHERE {f} IS NOT NULL GROUP BY {f}"
        )
        keep = f"WHERE k <= {cap}" if cap else ""
        cats.append(
            f"SELECT '{f}' AS feature, CAST(v AS VARCHAR) AS category, n / (SELECT count(*) FROM tr) AS mean "
            f"FROM ({ranked}) AS q {keep}"
        )
    pos = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(order))
    return f"""
WITH tr AS MATERIALIZED (SELECT * FROM ({fs.TRAINING_FEATURES_SQL}) AS f WHERE tx_fraud IS NOT NULL AND NOT ({HOLDOUT_SQL})),
e AS (
  {num_rows}
  UNION ALL {cats[0]}
  UNION ALL {cats[1]}
  UNION ALL {cats[2]}
)
SELECT feature, category, CAST(mean AS DOUBLE) AS mean,
  CAST(row_number() OVER (ORDER BY CASE feature {pos} END, category) - 1 AS INTEGER) AS slot
FROM e
"""


ENCODE_FEATURES_SQL = _encode_sql()
